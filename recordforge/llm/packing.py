"""Pack tokenized documents into fixed-length training sequences.

Documents become pieces of at most ``capacity`` tokens. Every task packs its own
pieces by bounded-space best fit: of a fixed number of open bins, a piece goes
into the one with the least free space that still holds it. A bitset keyed by free space
finds that bin in one step; when all bins are taken, the fullest closes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordforge.llm.byte_tokens import ByteTokenizer
from recordforge.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids (little-endian uint32).

    A document is its text's ids, then ``separator``; null text is empty, so every
    row has a piece. Only documents of over ``capacity`` ids are cut. Their first piece takes
    what is left over, so all others are full. Repeated rows each get pieces; columns other than
    doc_id and text are ignored. ``vocabulary`` is a file of a byte-level tokenizer.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteTokenizer(vocabulary)
        out: list[tuple] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.asarray([*encoder.encode(text.as_py() or "", special=True), separator], "<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for k, (at, to) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[at:to]
                    out.append((doc_id.as_py(), k, at, len(part), part.tobytes()))
                    held += part.nbytes
                    if held > 1 << 23:
                        yield _rows(out)
                        out, held = [], 0
        if out:
            yield _rows(out)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids binary"
    )


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids"])


class OpenBins:
    """At most ``limit`` open bins of ``capacity``; ``place`` gives (bin, offset)."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.filled = 0  # bit f is set while a bin with f free tokens is open
        self.open = self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        fits = self.filled >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            number = self._take(room)
        else:
            if self.open == self.limit:
                self._take((self.filled & -self.filled).bit_length() - 1)  # the fullest closes
            number, room = self.made, self.capacity
            self.made += 1
        if room > length:
            self.free[room - length].append(number)
            self.filled |= 1 << (room - length)
            self.open += 1
        return number, self.capacity - room

    def _take(self, room: int) -> int:
        number = self.free[room].pop()
        self.open -= 1
        if not self.free[room]:
            self.filled ^= 1 << room
        return number


def pack(pieces: DataFrame, capacity: int = 2048, open_bins: int = 4096) -> DataFrame:
    """Add sequence_id and offset to rows that have a ``length`` of 1 to ``capacity``.

    Each task takes its pieces longest first, so short ones fill the gaps that long ones
    leave. A sequence's offsets have no gaps. Sequence ids are unique, not consecutive.
    Other columns pass through, except ones named sequence_id or offset, which are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    kept = pieces.columns

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = OpenBins(capacity, open_bins), TaskContext.get().partitionId() << 36
        for batch in batches:
            put = [bins.place(n) for n in batch.column(kept.index("length")).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + b for b, _ in put], pa.int64()), pa.array([o for _, o in put], pa.int64())],
                [*kept, "sequence_id", "offset"],
            )

    ordered = pieces.sortWithinPartitions(F.desc("length"), *(c for c in ("doc_id", "piece") if c in kept))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ordered.mapInArrow(fill, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document lies, with the CRC-32 of its ids.

    Only these small rows are dealt out again, into tasks that AQE sizes, so that few
    sequences are left part-filled at the end of a task.
    """
    pieces = token_pieces(docs, vocabulary, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    dealt = cut_lineage(pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(65536)))).hint("rebalance", "deal")
    return pack(dealt.drop("deal"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """sequence_id and ids (binary, little-endian uint32) of packed rows that carry ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda acc, p: F.concat(acc, p["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
