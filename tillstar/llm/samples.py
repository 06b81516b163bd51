"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Rows of each label that a sample holds at least, if there are so many.
LEAST_PER_LABEL = 1_000
_HASHES = 1 << 48


def id_remainder(id_col: str, divisor: int) -> Column:
    """CRC-32 of the ID as text, modulo `divisor`; -1 for a null ID. Splits rows into stable folds."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % divisor, F.lit(-1)).cast("int")


def by_hash(rows: DataFrame, id_cols: list[str], bound: int, group: str, least: int) -> DataFrame:
    """About `bound` rows, chosen by a hash of `id_cols`, so that reruns agree.

    Groups too rare for that share give about `least` rows each all the same, or all they have.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(group).count().collect()}
    share = bound / max(1, sum(sizes.values()))
    rare = {value: least / size for value, size in sizes.items() if size * share < least}
    limits = [F.lit(x) for value, part in rare.items() for x in (value, int(min(1.0, max(share, part)) * _HASHES))]
    usual = F.lit(int(min(1.0, share) * _HASHES))
    limit = F.coalesce(F.try_element_at(F.create_map(*limits), F.col(group)), usual) if rare else usual
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), *id_cols), F.lit(_HASHES)) < limit)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, fold: Column, bound: int) -> DataFrame:
    """`text` and `label` (0 or 1) of about `bound` labelled documents at most, within `fold`.

    A document with contradictory labels or without a text is left out. The
    chosen IDs are broadcast: `bound` and the floor for rare labels limit their number.
    """
    known = (labels.where(fold & F.col(label).isin(0, 1)).groupBy("doc_id")
             .agg(F.min(label).alias("label"), F.max(label).alias("_most")).where("label = _most"))
    chosen = by_hash(known, ["doc_id"], bound, "label", LEAST_PER_LABEL).select("doc_id", "label")
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")


def logistic_weights(inputs: np.ndarray, target: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method with squared weights as penalty; zeros without rows."""
    at = np.zeros(inputs.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ at, -30, 30)))
        curve = inputs.T @ (inputs * (chance * (1 - chance))[:, None]) + penalty * np.eye(len(at))
        at = at - np.linalg.solve(curve, inputs.T @ (chance - target) + penalty * at)
    return at
