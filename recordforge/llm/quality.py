"""Grade text quality by ordinal regression on hashed byte sequences.

A cumulative-link model has one weight for each hash of four successive bytes, shared by all grades, and
ordered thresholds between grades. A text's mean weight thus gives the probability of every grade: their mean
is the expected grade, and the share above a threshold serves to select texts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordforge.llm.text_arrays import PIECE_BYTES, text_buffers

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRAM, BITS = 4, 18


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray  # ascending; one fewer than grades


def _hashed(raw: np.ndarray) -> np.ndarray:
    """A hash of BITS bits for every start of GRAM bytes."""
    n = len(raw) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    packed = np.zeros(n, np.uint32)
    for k in range(GRAM):
        packed |= raw[k : k + n].astype(np.uint32) << np.uint32(8 * k)
    return (packed * np.uint32(2654435761) >> np.uint32(32 - BITS)).astype(np.int64)


def text_means(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The mean weight of each text; 0 for texts of fewer than GRAM bytes and nulls."""
    off, raw = text_buffers(column)
    starts, ends = off[:-1], np.maximum(off[1:] - GRAM + 1, off[:-1])
    sums = np.zeros(len(starts))
    for at in range(int(off[0]), int(off[-1]), PIECE_BYTES):
        part = np.concatenate([[0.0], np.cumsum(weights[_hashed(raw[at : min(at + PIECE_BYTES, int(off[-1])) + GRAM - 1])])])
        sums += part[np.clip(ends - at, 0, len(part) - 1)] - part[np.clip(starts - at, 0, len(part) - 1)]
    return sums / np.maximum(ends - starts, 1)


def fit(rated: DataFrame, grades: int, per_grade: int = 1500, steps: int = 150, rate: float = 0.05, decay: float = 1e-5) -> GradeModel:
    """Fit to at most ``per_grade`` texts of each grade, chosen by hash from ``rated`` (text, grade: 0 to grades - 1).

    The sample is bounded, so its counts are fitted in one place. Null grades are left out; without rated texts, all get the middle grade.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, shares = [], []
            for text in batch.column(0).to_pylist():
                found, n = np.unique(_hashed(np.frombuffer((text or "").encode(), np.uint8)), return_counts=True)
                ids.append(found.astype("<i4").tobytes())
                shares.append((n / max(1, n.sum())).astype("<f4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(ids, pa.binary()), pa.array(shares, pa.binary())], ["grade", "ids", "shares"])

    keyed = rated.select("text", F.col("grade").cast("int").alias("grade"), F.xxhash64("text").alias("h")).where("grade IS NOT NULL")
    rows = []
    for grade in range(grades):
        own = keyed.where(F.col("grade") == grade)
        n = own.count()
        near = own.where(F.pmod("h", F.lit(1 << 20)) < int((1 << 20) * min(1.0, 1.3 * per_grade / max(n, 1))))
        rows += near.select("text", "grade").mapInArrow(counted, "grade int, ids binary, shares binary").limit(per_grade).collect()
    weights, thresholds = np.zeros(1 << BITS, np.float32), np.linspace(-1, 1, grades - 1) if grades > 2 else np.zeros(1)
    if not rows:
        return GradeModel(weights, thresholds)
    y = np.array([r["grade"] for r in rows])
    ids = [np.frombuffer(r["ids"], "<i4") for r in rows]
    row = np.repeat(np.arange(len(rows)), [len(i) for i in ids])
    ids, shares = np.concatenate(ids), np.concatenate([np.frombuffer(r["shares"], "<f4") for r in rows])
    above = y[:, None] > np.arange(grades - 1)  # one yes-or-no question for each threshold
    rank = np.bincount(y, minlength=grades)[y]
    each = len(y) / (len(np.unique(y)) * rank)  # grades count alike
    m, v, m_t, v_t = np.zeros(1 << BITS), np.zeros(1 << BITS), np.zeros(grades - 1), np.zeros(grades - 1)
    for step in range(1, steps + 1):
        s = np.bincount(row, weights=weights[ids] * shares, minlength=len(y)) * 100
        off = (1 / (1 + np.exp(-np.clip(s[:, None] - thresholds, -30, 30))) - above) * each[:, None] / len(y)
        g = np.bincount(ids, weights=off.sum(axis=1)[row] * shares * 100, minlength=1 << BITS) + decay * weights
        for x, grad, a, b in ((weights, g, m, v), (thresholds, -off.sum(axis=0), m_t, v_t)):
            a += 0.1 * (grad - a)
            b += 0.01 * (grad * grad - b)
            x -= (rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)).astype(x.dtype)
        thresholds.sort()
    return GradeModel(weights * 100, thresholds)


def grade(docs: DataFrame, model: GradeModel, tail: int = 1) -> DataFrame:
    """All columns of ``docs`` with expected_grade and tail_probability (of grade ``tail`` or better).

    Columns of these names are replaced. Null, empty and very short texts have a mean weight of 0.
    """
    docs = docs.drop("expected_grade", "tail_probability")
    kept = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = shared.value
        for batch in batches:
            score = text_means(batch.column(kept.index("text")), weights)
            above = 1 / (1 + np.exp(-np.clip(score[:, None] - thresholds, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(above.sum(axis=1)), pa.array(above[:, tail - 1])], [*kept, "expected_grade", "tail_probability"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(judge, f"{fields}, expected_grade double, tail_probability double")
