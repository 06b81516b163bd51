"""Shared lines against a brute-force version, and the levels of the runs."""

import random
from collections import defaultdict

from tillstar.llm.line_dedup import FANOUT, LineRuns, drop_shared_lines

WHITE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, n_lines string"


def brute_force(rows):
    def key(line):
        return line.strip(WHITE).translate(LOWER)

    held = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(-1 if doc_id is None else doc_id)
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(held[key(x)]) < 3
                or max(held[key(x)]) == (-1 if doc_id is None else doc_id)]
        result.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(result, key=str)


def test_equals_brute_force(spark):
    draw = random.Random(5)
    shared = [f"A line number {i} that many texts share É" for i in range(12)] + ["short", "", " " * 20]
    rows = [(i, "\n".join(draw.choice(["", " ", "\r\t"]) + draw.choice([str.upper, str])(draw.choice(shared))
                          + draw.choice(["", "\r", "  "]) for _ in range(draw.randint(0, 8)))) for i in range(60)]
    rows += [(None, shared[0]), (None, shared[0] + "\n" + shared[1]), (7, shared[2]), (7, shared[2]), (70, None), (71, ""),
             (72, "\n\n"), (73, "\n".join(["One very common line of text"] * 5000)), (74, "one very common line of TEXT"),
             (75, " One very common line of text")]
    got = drop_shared_lines(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped", "kept_text"]
    assert sorted(((r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in got.collect()), key=str) == brute_force(rows)


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_runs_hold_each_line_once_on_few_levels(spark):
    runs = LineRuns(spark, 2)
    for batch in range(FANOUT + 1):
        lines = spark.range(batch * 5, batch * 5 + 10).selectExpr("unhex(md5(string(id))) as line", "id as last_doc")
        assert runs.add(lines).count() == (5 if batch else 10)
    assert [len(level) for level in runs.levels] == [1, 1]
    assert sum(run.count() for run in runs.runs()) == 5 * FANOUT + 10
