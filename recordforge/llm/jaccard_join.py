"""Group documents whose sets of word shingles have a Jaccard similarity of at least 0.8.

The join treats sets by size. A small set lists all subsets that a similar set would have to share, and
equal subsets meet in a plain grouping. Large sets are put in blocks with inverted lists, which are scanned for every
set that could have a partner there. The boundary is where listing subsets starts to cost more than scanning.

Before that, most documents are ruled out exactly: a document with a partner shares four
fifths of its shingles with others, so in any sample of them at most a fifth of its size is missing elsewhere.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordforge.llm.components import connected_components
from recordforge.llm.text_arrays import mix, shingles, slices
from recordforge.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEVERAL = (1 << 16) - 1  # in place of a row's number: rows of one slice share this shingle
SMALL_SAMPLE = 160  # sets up to this size are compared with blocks by all shingles, larger ones by three in eight


def overlap(a: int, b: int) -> int:
    """The fewest common shingles that make sets of these sizes similar: c >= 0.8 (a + b - c)."""
    return -(-4 * (a + b) // 9)


def missing(size: np.ndarray) -> np.ndarray:
    """How many shingles of a set may be absent from a similar one."""
    return size - -(-4 * size // 5)


def linked(common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 100 * common >= 80 * (a + b - common)


def signatures(h: np.ndarray, row: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A hash of each row's shingles, equal for equal sets; ``n`` is their number per row."""
    order = np.argsort(row, kind="stable")
    sums = np.zeros(len(h) + 1, np.uint64)
    np.cumsum(mix(h[order] ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
    ends = np.cumsum(n)
    return mix(sums[ends] - sums[ends - n] + n.astype(np.uint64)).view(np.int64)


def set_sizes(texts: DataFrame, words: int, bucket_rows: int = 2_000_000) -> DataFrame:
    """doc_id, n_shingles, signature (equal for equal sets) and ``shared``: whether the document may have a partner."""
    total = texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)))).first()[0] or 0
    buckets = int(total // 16 // bucket_rows) + 1
    abouts = 1009 + buckets  # groups of rows about texts; they grow with the input too

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in slices(batch, 1):
                h, row = shingles(piece.column(1), words)
                n = np.bincount(row, minlength=len(piece))
                signature = signatures(h, row, n)
                sampled = (h & np.uint64(7)) < 3
                h, row = h[sampled], row[sampled]
                asked = np.bincount(row, minlength=len(piece))
                same = h[1:] == h[:-1]
                together = np.concatenate([same, [False]]) | np.concatenate([[False], same])
                here = np.bincount(row[together], minlength=len(piece))
                lead = np.concatenate([[True], ~same])[: len(h)]
                h, row = mix(h[lead]), np.where(together, SEVERAL, row)[lead].astype(np.uint16)
                bucket = ((h >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                h, row = h[order].astype(np.uint32), row[order]
                held, cuts = np.unique(bucket[order], return_index=True)
                out = [(k, part, h[a:b].tobytes(), row[a:b].tobytes(), None) for k, a, b in zip(held.tolist(), cuts, [*cuts[1:], len(h)])]
                about = pa.record_batch([piece.column(0), pa.array(n), pa.array(signature), pa.array(asked - here)], names=["doc_id", "n_shingles", "signature", "open"])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, about.schema) as writer:
                    writer.write_batch(about)
                out.append((-1 - part % abouts, part, None, None, sink.getvalue().to_pybytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()])], ["bucket", "part", "prints", "rows", "about"])
                part += 1

    def meet(group: pa.Table) -> pa.Table:
        """Count for each text its shingles that other texts hold too."""
        if group["bucket"][0].as_py() < 0:
            return group.select(["part", "rows", "about"])
        rows = [np.frombuffer(r.as_buffer(), np.uint16) for r in group["rows"]]
        prints = np.concatenate([np.frombuffer(p.as_buffer(), np.uint32) for p in group["prints"]])
        order = np.argsort(prints, kind="stable")
        same = prints[order][1:] == prints[order][:-1]
        shared = np.zeros(len(prints), bool)
        shared[order] = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        found, at = [], 0
        for r in rows:
            found.append(r[shared[at : at + len(r)] & (r != SEVERAL)].tobytes())
            at += len(r)
        return pa.table({"part": group["part"], "rows": pa.array(found, pa.binary()), "about": pa.nulls(len(group), pa.binary())})

    def add_up(group: pa.Table) -> pa.Table:
        texts = pa.ipc.open_stream(next(x for x in group["about"] if x.is_valid).as_buffer()).read_all()
        still_open = texts["open"].to_numpy().copy()
        for r in group["rows"]:
            if r.is_valid:
                still_open -= np.bincount(np.frombuffer(r.as_buffer(), np.uint16), minlength=len(texts))
        n = texts["n_shingles"].to_numpy()
        return texts.drop_columns(["open"]).append_column("shared", pa.array((still_open <= missing(n)) & (n > 0)))

    dealt = texts.mapInArrow(deal, "bucket long, part long, prints binary, rows binary, about binary")
    met = dealt.groupBy("bucket").applyInArrow(meet, "part long, rows binary, about binary")
    return met.groupBy("part").applyInArrow(add_up, "doc_id long, n_shingles long, signature long, shared boolean")


def shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    """signature, n and the shingles, rising, of each text."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, 1):
                h, row = shingles(piece.column(1), words)
                n = np.bincount(row, minlength=len(piece))
                signature, h, ends = signatures(h, row, n), h.view(np.int64), np.cumsum(n)
                order = np.lexsort((h, row))
                sets = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(h[order]))
                yield pa.RecordBatch.from_arrays([pa.array(signature), pa.array(n), sets], ["signature", "n", "shingles"])

    return texts.mapInArrow(collect, "signature long, n long, shingles array<bigint>")


def subset_count(n: int) -> int:
    """How many subsets a set of ``n`` lists for partners of all sizes."""
    return sum(comb(n, overlap(n, b)) for b in range(-(-4 * n // 5), 5 * n // 4 + 1))


def small_links(sets: DataFrame) -> DataFrame:
    """(a, b) links that join all similar small sets: two sets that share a subset of the size they need are similar."""

    def subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for set_id, n, own in zip(*(batch.column(k).to_pylist() for k in range(3))):
                for b in range(-(-4 * n // 5), 5 * n // 4 + 1):
                    picked = np.array(list(combinations(own, overlap(n, b))), np.int64).view(np.uint64)
                    key = np.full(len(picked), min(n, b) << 8 | max(n, b), np.uint64)
                    for column in picked.T:
                        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(np.full(len(key), set_id)), pa.array(np.full(len(key), n)), pa.array(np.full(len(key), b == n))], ["key", "set_id", "n", "level"])

    keys = sets.mapInArrow(subsets, "key long, set_id long, n long, level boolean")
    met = keys.groupBy("key").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last"), (F.first("level") | (F.min("n") != F.max("n"))).alias("similar"))
    return keys.join(met.where("similar AND first != last").select("key", "first"), "key").select(F.col("first").alias("a"), F.col("set_id").alias("b")).where("a != b").distinct()


class InvertedLists:
    """Shingle to sets, for one block of sets."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, values: np.ndarray, owner: np.ndarray):
        order = np.argsort(values, kind="stable")
        self.ids, self.sizes, self.values, self.owner = ids, sizes, values[order], owner[order]

    def similar(self, own: np.ndarray) -> np.ndarray:
        """Places of all sets that are similar to the given one."""
        low, high = np.searchsorted(self.values, own, "left"), np.searchsorted(self.values, own, "right")
        n = high - low
        at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(self.owner[at], minlength=len(self.sizes))
        return np.flatnonzero(linked(common, len(own), self.sizes))

    def without(self, done: np.ndarray) -> InvertedLists:
        keep = ~done[self.owner]
        lists = InvertedLists.__new__(InvertedLists)
        lists.ids, lists.sizes, lists.values, lists.owner = self.ids, self.sizes, self.values[keep], self.owner[keep]
        return lists

    def groups(self, sets: list[np.ndarray]) -> np.ndarray:
        """The number of each set's component in this block; a set is only compared with ones not reached yet."""
        group, lists, left = np.full(len(sets), -1), self, len(sets)
        reached = 0
        for first in range(len(sets)):
            if group[first] >= 0:
                continue
            group[first], queue = first, [first]
            reached += 1
            while queue:
                near = lists.similar(sets[queue.pop()])
                near = near[group[near] < 0]
                group[near] = first
                reached += len(near)
                queue += near.tolist()
                if reached > left // 2 and left > 64:
                    lists, left, reached = lists.without(group >= 0), int((group < 0).sum()), 0
        return group


def large_links(sets: DataFrame, block_shingles: int = 1_000_000, placings: int = 3) -> DataFrame:
    """(a, b) links that join all similar sets, found by scanning inverted lists block by block.

    Sets with the same smallest shingle are mostly copies and share a block, or several where they would overfill one. Placing
    all sets anew, each time by another order of shingles, joins nearly all of a group. What is left is found exactly: of two similar sets
    in different components, that of the smaller component visits the other's block. Only sets that have enough shingles in larger components do so.
    """
    blocks = int((sets.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]) // block_shingles) + 1

    def placed(turn: int) -> DataFrame:
        order = F.lit(turn * 0x1E3779B97F4A7C15 % (1 << 63))
        keyed = sets.withColumn("least", F.array_min(F.transform("shingles", lambda h: h.bitwiseXOR(order))))
        many = keyed.groupBy("least").agg(F.ceil(F.sum("n") / block_shingles).alias("ways")).where("ways > 1")  # fewer than blocks
        spread = F.xxhash64("least", F.pmod(F.xxhash64("set_id", F.lit(turn)), F.coalesce("ways", F.lit(1))))
        return keyed.join(many, "least", "left").select("set_id", "n", "shingles", F.pmod(spread, F.lit(blocks)).alias("block"))

    turns = [placed(turn).repartition("block").sortWithinPartitions("block", "set_id").select("block", "set_id", "shingles").mapInArrow(_links_within, "a long, b long") for turn in range(placings if blocks > 1 else 1)]
    links = cut_lineage(reduce(DataFrame.unionAll, turns))
    return links if blocks == 1 else links.unionAll(_links_between(placed(0), links))


def _links_between(placed: DataFrame, links: DataFrame) -> DataFrame:
    """(a, b) links between sets of different blocks that ``links`` doesn't join yet.

    Only shingles that several components hold can join two of them. A set with too few of those is done. Each other set
    orders its shingles from those of one component over rare to common ones: similar sets share one within the first fifth, plus one, of each.
    """
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    ranks = groups.join(sizes, "component").select(F.col("node").alias("set_id"), F.struct("members", "component").alias("rank"))
    alone = F.struct(F.lit(1).cast("long").alias("members"), F.col("set_id").alias("component"))
    spare = (F.col("n") - F.ceil(F.col("n") * 4 / 5)).alias("spare")
    ranked = cut_lineage(placed.join(ranks, "set_id", "left").select("set_id", "block", "n", spare, F.coalesce("rank", alone).alias("rank"), "shingles"))
    several = lambda held: held.groupBy("h").agg(F.count("*").alias("holders"), F.min("rank").alias("low"), F.max("rank").alias("high")).where("low != high").select("h", "holders")
    # Both sides of a pair must be sampled alike: partners of sets up to SMALL_SAMPLE are up to a quarter larger.
    some = F.filter("shingles", lambda h: h.bitwiseAND(F.lit(7)) < 3)
    held = ranked.select("rank", F.explode(F.when(F.col("n") <= SMALL_SAMPLE * 5 // 4, F.col("shingles")).otherwise(some)).alias("h"))
    asking = ranked.select("set_id", F.when(F.col("n") <= SMALL_SAMPLE, F.col("shingles")).otherwise(some).alias("asked"), "spare").withColumn("least", F.size("asked") - F.col("spare"))
    enough = asking.select("set_id", "least", F.explode("asked").alias("h")).join(several(held), "h").groupBy("set_id").agg(F.count("*").alias("c"), F.first("least").alias("least")).where("c >= least")
    waiting = cut_lineage(ranked.join(enough.select("set_id").unionAll(asking.where("least <= 0").select("set_id")).distinct(), "set_id", "left_semi"))
    held = waiting.select("set_id", "rank", F.explode("shingles").alias("h"))
    common = held.join(several(held), "h").groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("holders", "h"))).alias("common"))
    first = F.col("spare") + 1 - F.col("n") + F.size("common")
    leads = cut_lineage(waiting.drop("shingles").join(common, "set_id").where(first > 0).select("set_id", "block", "rank", F.explode(F.slice("common", F.lit(1), first.cast("int"))).alias("lead")).select("set_id", F.col("block").alias("own"), F.col("rank").alias("own_rank"), "lead.h"))
    hosts = leads.groupBy("h", F.col("own").alias("block")).agg(F.max("own_rank").alias("rank"))
    visits = cut_lineage(leads.join(hosts, "h").where("rank > own_rank AND block != own").select("set_id", "block").distinct())
    guests = visits.join(placed.drop("block"), "set_id").select("block", F.lit(1).alias("guest"), "set_id", "shingles")
    hosts = placed.join(visits.select("block").distinct(), "block", "left_semi").select("block", F.lit(0).alias("guest"), "set_id", "shingles")
    return hosts.unionAll(guests).repartition("block").sortWithinPartitions("block", "guest", "set_id").mapInArrow(_links_of_guests, "a long, b long")


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x for x, _ in links], pa.int64()), pa.array([y for _, y in links], pa.int64())], ["a", "b"])


def _links_within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the similar sets of each block; rows come block by block."""
    block, ids, sets = None, [], []
    for batch in batches:
        for b, set_id, own in zip(*(batch.column(k) for k in range(3))):
            if b.as_py() != block:
                if ids:
                    yield _link_batch(_own_links(ids, sets)[2])
                block, ids, sets = b.as_py(), [], []
            ids.append(set_id.as_py())
            sets.append(own.values.to_numpy().copy())
    if ids:
        yield _link_batch(_own_links(ids, sets)[2])


def _links_of_guests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from each block's guests to its groups; a block's own sets come first."""
    block, ids, sets, lists, group = None, [], [], None, None
    for batch in batches:
        links: list[tuple[int, int]] = []
        for b, guest, set_id, own in zip(*(batch.column(k) for k in range(4))):
            if b.as_py() != block:
                block, ids, sets, lists = b.as_py(), [], [], None
            if not guest.as_py():
                ids.append(set_id.as_py())
                sets.append(own.values.to_numpy().copy())
                continue
            if lists is None:
                lists, group, _ = _own_links(ids, sets)
            links += [(ids[g], set_id.as_py()) for g in np.unique(group[lists.similar(own.values.to_numpy())])]
        yield _link_batch(links)


def _own_links(ids: list[int], sets: list[np.ndarray]) -> tuple[InvertedLists, np.ndarray, list[tuple[int, int]]]:
    sizes = np.array([len(s) for s in sets])
    lists = InvertedLists(np.array(ids), sizes, np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes))
    group = lists.groups(sets)
    return lists, group, [(ids[g], ids[k]) for k, g in enumerate(group) if g != k]


def boundary(sets: DataFrame) -> int:
    """The largest size at which a set lists fewer subsets than it would scan list entries."""
    entries, distinct = sets.select(F.explode("shingles").alias("h")).agg(F.count("*"), F.approx_count_distinct("h")).first()
    scanned = 1 + entries / max(1, distinct)
    size = 1
    while subset_count(size + 1) <= (size + 1) * scanned:
        size += 1
    return size


def similar_groups(docs: DataFrame, words: int = 5) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable over similar pairs) for every row of ``docs``.

    Texts of fewer words than ``words`` have one shingle; null and wordless texts have none, and are alone. Rows with one doc_id
    are judged by their own texts. Columns other than doc_id and text are ignored. Shingles are compared by 64-bit hashes.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = cut_lineage(set_sizes(texts, words))
    first = rows.where("n_shingles > 0").groupBy("signature").agg(F.min("doc_id").alias("least"), F.max("shared").alias("shared"))
    first = cut_lineage(first.withColumn("set_id", F.monotonically_increasing_id()))  # small numbers take less room than signatures
    asked = first.where("shared")
    found = shingle_sets(texts.join(asked.select(F.col("least").alias("doc_id")).distinct(), "doc_id", "left_semi"), words).where("n > 0").dropDuplicates(["signature"])
    sets = cut_lineage(found.join(asked, "signature").select("set_id", "n", "shingles"))
    small = boundary(sets)
    links = cut_lineage(small_links(sets.where(F.col("n") <= small)).unionAll(large_links(sets.where(F.col("n") >= -(-4 * (small + 1) // 5)))))
    groups = first.join(connected_components(links).toDF("set_id", "group"), "set_id").select("signature", "group", "least")
    joined = groups.join(groups.groupBy("group").agg(F.min("least").alias("component")), "group").select("signature", "component")
    named = first.join(joined, "signature", "left").select("signature", F.coalesce("component", "least").alias("component"))
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component"))
    return rows.join(named, "signature", "left").select("doc_id", "n_shingles", alone.alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = 5) -> DataFrame:
    """The rows of ``docs`` without all but one document of each group of similar ones: that of the smallest doc_id.

    Rows equal in doc_id and text count as one. Texts without words are alone, so they stay, as do rows without a doc_id.
    """
    kept = similar_groups(docs, words).where("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))  # no name of a column can clash
    chosen = rows.join(kept, rows["id"] == kept["_kept"], "left").where("_kept IS NOT NULL OR id IS NULL")
    return chosen.dropDuplicates(["id", "text"]).select("row.*")
