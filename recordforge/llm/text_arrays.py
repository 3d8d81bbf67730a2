"""Words and shingles of Arrow text columns as numpy arrays.

Python string objects are never made: a word is a run of bytes in the column's
own UTF-8 buffer, and its 64-bit hash comes from prefix sums over that buffer.
Texts of any length are read in pieces of bounded size. They are cut between words where
possible; a word longer than a piece is hashed across pieces.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BYTES = 1 << 20
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_M64 = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_STATE: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a uint64 array over all 64 bits (one-to-one)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _tables() -> dict[str, np.ndarray]:
    if not _STATE:
        code = mix(np.arange(1, 257, dtype=np.uint64))
        code[65:91] = code[97:123]  # A-Z count as a-z
        space = np.zeros(256, bool)
        space[[32, 9, 10, 11, 12, 13]] = True
        n = PIECE_BYTES + 1
        up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _STATE.update(code=code, space=space, up=np.multiply.accumulate(up), down=np.multiply.accumulate(down))
    return _STATE


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with its session set to hand rows to Python in batches of about 4 MB, or of one longer row.

    By default Spark counts only the rows of a batch, so its memory grows with the length of texts. A limit
    that the session has already is kept.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_LIMIT, None) is None:
        conf.set(BATCH_LIMIT, "4000k")  # just under the size that ``slices`` cuts at
    return docs


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than rows) and bytes of a text column; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    off = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return off, raw


def _pieces(off: np.ndarray, raw: np.ndarray):
    """(first byte, end byte) of runs of at most PIECE_BYTES that cut no word, except one longer than that."""
    space, at, end = _tables()["space"], int(off[0]), int(off[-1])
    while at < end:
        to = min(at + PIECE_BYTES, end)
        if to < end:
            row_start = int(off[np.searchsorted(off, to, side="right") - 1])
            if row_start > at:
                to = row_start
            else:
                for back in range(1 << 12, PIECE_BYTES + (1 << 12), 1 << 12):
                    low = max(at, to - back)
                    gaps = np.flatnonzero(space[raw[low:to]])
                    if gaps.size:
                        to = low + int(gaps[-1]) + 1
                        break
                    if low == at:
                        break
        yield at, to
        at = to


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each row's number of words.

    Words are runs of bytes other than space and \\t\\n\\v\\f\\r, with A-Z taken as
    a-z, and may have any length.
    """
    off, raw = text_buffers(column)
    t, hashes, starts = _tables(), [], []
    begun, length = np.zeros(1, np.uint64), 0  # sum and bytes of a word that the last piece ended in
    for a, b in _pieces(off, raw):
        piece = raw[a:b]
        word = ~t["space"][piece]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        edges = off[np.searchsorted(off, a) : np.searchsorted(off, b)] - a  # rows that start in this piece
        edges = edges[(edges >= 0) & (edges < b - a)]
        first[edges] = word[edges]
        inner = edges[edges > 0]
        last[inner - 1] = word[inner - 1]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(t["code"][piece] * t["up"][: b - a], out=sums[1:])
        h = (sums[e] - sums[s]) * t["down"][s]
        n, s = e - s, s + a
        if length:
            h[:1] = begun + h[:1] * np.uint64(pow(_BASE, length, 1 << 64))
            n[0] += length
            s[0] -= length
        length = 0
        if off[np.searchsorted(off, b)] != b and not t["space"][raw[b - 1 : b + 1]].any():
            begun, length = h[-1:], int(n[-1])
            h, n, s = h[:-1], n[:-1], s[:-1]
        hashes.append(mix(h + n.astype(np.uint64)))
        starts.append(s)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(off) - 1, np.int64)
    cuts = np.searchsorted(np.concatenate(starts), off)
    return np.concatenate(hashes), np.diff(cuts)


def shingles(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes and their row numbers, ordered by hash, then row.

    A row of fewer words than ``words``, but not none, has its whole sequence as
    its one shingle; a row without words has none.
    """
    h, counts = word_hashes(column)
    ends = np.cumsum(counts)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(h)) - np.repeat(ends - counts, counts)
    acc = np.full(len(h), words, np.uint64)
    alive = np.ones(len(h), bool)
    for k in range(words):
        if k:
            alive[len(h) - k :] = False
            alive[: len(h) - k] &= row[k:] == row[: len(h) - k]
        nxt = np.zeros(len(h), np.uint64)
        nxt[: max(0, len(h) - k)] = h[k:]
        acc = np.where(alive, mix(acc * np.uint64(_BASE) + nxt), acc)
    size = np.repeat(counts, counts)
    keep = alive | ((place == 0) & (size < words))
    acc, row = acc[keep], row[keep]
    order = np.lexsort((row, acc))
    acc, row = acc[order], row[order]
    new = np.ones(len(acc), bool)
    new[1:] = (acc[1:] != acc[:-1]) | (row[1:] != row[:-1])
    return acc[new], row[new]


def slices(batch: pa.RecordBatch, text: int, most_bytes: int = 4 << 20, most_rows: int = 1 << 15):
    """Cut a batch into runs of rows of at most ``most_bytes`` of text in column ``text``, or one longer row."""
    off, _ = text_buffers(batch.column(text))
    at = 0
    while at < len(off) - 1:
        to = int(np.searchsorted(off, off[at] + most_bytes, side="right")) - 1
        to = min(max(to, at + 1), at + most_rows, len(off) - 1)
        yield batch.slice(at, to - at)
        at = to
