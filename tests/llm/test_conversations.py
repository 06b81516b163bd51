"""Conversation repair against a search through all edits, and on odd turns."""

import itertools
import random

from tillstar.llm.conversations import STEPS, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit int"


def least_by_relaxation(turns):
    """Cost and least audit from the end of the conversation, relaxed until nothing improves."""
    count, after = len(turns) // 2, {(before, initial): then for before, initial, then in STEPS}
    best = {(count, ""): (0, ""), (count, "a"): (0, "")}
    changed = True
    while changed:
        changed = False
        for at, last in itertools.product(range(count, -1, -1), ("", "s", "u", "a")):
            ways = [((at, after[last, r]), 2, "I") for r in "ua" if (last, r) in after]
            if at < count:
                role, fault = turns[2 * at], turns[2 * at + 1]
                extra = int(fault == "t")
                ways.append(((at + 1, last), 3, "D"))
                if fault != "x":
                    ways += [((at + 1, after[last, r]), 2 + extra, "R") for r in "ua" if (last, r) in after]
                    ways += [((at + 1, after[last, role]), extra, "K")] if (last, role) in after else []
            found = [(best[n][0] + cost, edit + best[n][1]) for n, cost, edit in ways if n in best]
            found += [best[at, last]] if (at, last) in best else []
            if found and best.get((at, last)) != min(found):
                best[at, last], changed = min(found), True
    return best[0, ""]


def test_cheapest_edits_equal_a_full_search():
    draw = random.Random(3)
    cases = ["".join(c) for n in range(3) for c in itertools.product([r + f for r in "sua " for f in "xt."], repeat=n)]
    cases += ["".join(draw.choice("suuaa?") + draw.choice("xtt..") for _ in range(draw.randint(3, 12))) for _ in range(500)]
    for turns in cases:
        assert cheapest_edits(turns) == least_by_relaxation(turns), turns


def test_odd_turns(spark):
    # Made-up turns for the test, damaged on purpose.
    rows = [(1, 0, "system", "Be kind.", 0), (1, 1, "user", "Hello?", 0), (1, 2, "assistant", "Hi there.", 0),
            (2, 0, "user", "Same.", 0), (2, 0, "user", "Same.", 0), (2, 4, "user", "cut off", 0),
            (3, None, None, None, 0), (3, None, "user", " \n\t", 0),
            (None, 7, "assistant", "Alone!", 0),
            (4, 0, "user", "long " * 300_000 + ".", 0), (4, 1, "assistant", "ok.", 0)]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1].cost, got[1].audit, got[1].illegal, len(got[1].repaired)) == (0, "KKK", 0, 3)
    assert (got[2].gaps, got[2].duplicate, got[2].truncated, got[2].illegal) == (3, 1, 1, 2)
    assert (got[2].cost, got[2].audit) == (6, "KDR")
    assert [t.role for t in got[2].repaired] == ["user", "assistant"]
    assert (got[3].blank, got[3].gaps, got[3].audit, got[3].repaired) == (2, 0, "DD", [])
    assert (got[None].cost, got[None].audit) == (2, "IK")
    assert len(got[4].repaired[0].text) > 1_000_000
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
