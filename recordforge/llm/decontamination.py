"""Find and remove benchmark passages in documents, with built-in Spark functions only.

Windows of consecutive benchmark words are the broadcast side of a hash join: every
window of a document is probed by a hash of a few of its words, and a hit counts
only when all its words are equal. A benchmark of more windows than one broadcast should hold
is scanned for block by block.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordforge.session import cut_lineage

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """A-Z as a-z, all else as it is; ``lower`` does that for plain ASCII texts, and faster."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words(text: Column) -> Column:
    """Runs of a-z, 0-9 and non-ASCII characters, in order; null has none."""
    return F.filter(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), lambda w: w != "")


def _anchor(w: Column, size: int) -> Callable[[Column], Column]:
    """From where a window starts in ``w`` to a hash of its first, middle and last word."""
    picks = sorted({0, size // 2, size - 1})
    return lambda i: F.xxhash64(*(F.get(w, i + p) for p in picks))


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """window (words), length, item_ids: an item of fewer words than ``size``, but not none, is one window."""
    items = benchmark.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - size, F.lit(0)))
    cut = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i + 1, size))).alias("window"))
    return cut.groupBy("window").agg(F.size("window").alias("length"), F.collect_set("item_id").alias("item_ids"))


def find_hits(docs: DataFrame, windows: DataFrame, size: int = 10, block_windows: int = 500_000) -> DataFrame:
    """(doc_id, row_hash, spans, item_ids) of documents that hold a window; spans are word ranges [start, end).

    ``row_hash`` tells apart rows that share a doc_id. ``windows`` is what ``benchmark_windows`` returns.
    """
    windows = cut_lineage(windows)
    found = {r["length"]: r["n"] for r in windows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    rows = docs.select("doc_id", F.xxhash64("text").alias("row_hash"), words(F.col("text")).alias("w"))
    hits = []
    for length, count in sorted(found.items()):
        blocks = -(-count // block_windows)
        starts = F.when(F.size("w") >= length, F.sequence(F.lit(0), F.size("w") - length))
        anchors = F.transform(starts, _anchor(F.col("w"), length))
        probes = rows.select("doc_id", "row_hash", "w", F.posexplode(anchors).alias("at", "anchor"))
        own = windows.where(F.col("length") == length).withColumn("anchor", _anchor(F.col("window"), length)(F.lit(0)))
        for block in range(blocks):
            part = own.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
            hits.append(
                probes.join(F.broadcast(part), "anchor")
                .where(F.slice("w", F.col("at") + 1, length) == F.col("window"))
                .select("doc_id", "row_hash", F.struct(F.col("at").alias("start"), (F.col("at") + length).alias("end")).alias("span"), "item_ids")
            )
    if not hits:
        return rows.select("doc_id", "row_hash", F.expr("array(struct(0 AS start, 0 AS end))").alias("spans"), F.expr("array(0L)").alias("item_ids")).where(F.lit(False))
    return reduce(DataFrame.unionAll, hits).groupBy("doc_id", "row_hash").agg(
        F.array_sort(F.collect_set("span")).alias("spans"), F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids")
    )


def covered(spans: Column) -> Column:
    """Number of words in any of the sorted spans."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        spans, start,
        lambda a, s: F.struct((a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["end"]), F.lit(0))).alias("n"), F.greatest(a["end"], s["end"]).alias("end")),
        lambda a: a["n"],
    )


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per document row: doc_id, row_hash, n_words, n_hit, spans, item_ids.

    Null or wordless texts have no words and no hits; repeated rows are each returned; an
    empty benchmark hits nothing; columns other than doc_id and text are ignored.
    """
    docs = docs.select("doc_id", "text")
    hits = find_hits(docs, benchmark_windows(benchmark.select("item_id", "text"), size), size)
    hits = hits.select(F.col("doc_id").alias("hit_id"), F.col("row_hash").alias("hit_hash"), "spans", "item_ids")
    counted = docs.select("doc_id", F.xxhash64("text").alias("row_hash"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("row_hash") == F.col("hit_hash"))
    return counted.join(hits, same, "left").select(
        "doc_id", "row_hash", "n_words", F.coalesce(covered(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"), "spans", "item_ids"
    )


def remove_spans(docs: DataFrame, benchmark: DataFrame, size: int = 10, drop_share: float = 0.5) -> DataFrame:
    """``docs`` without benchmark words: a document with a larger share of them than ``drop_share`` goes,
    others lose just the hit words (with the separators after them). Columns and clean rows stay as they are."""
    hits = find_hits(docs, benchmark_windows(benchmark.select("item_id", "text"), size), size)
    hits = hits.select(F.col("doc_id").alias("_hit_id"), F.col("row_hash").alias("_hit_hash"), F.col("spans").alias("_spans"))
    same = F.col("doc_id").eqNullSafe(F.col("_hit_id")) & (F.xxhash64("text") == F.col("_hit_hash"))
    joined = docs.join(hits, same, "left")
    # Each part is one word with what follows it, so parts and words have the same numbers.
    lead = F.regexp_extract("text", r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0)
    parts = F.regexp_extract_all("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"), F.lit(0))
    kept = F.filter(parts, lambda p, i: ~F.exists("_spans", lambda s: (i >= s["start"]) & (i < s["end"])))
    cleaned = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.concat(lead, F.array_join(kept, "")))
    few = F.col("_spans").isNull() | (covered(F.col("_spans")) <= drop_share * F.size(parts))
    changed = {"text": cleaned} | ({"n_chars": F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.char_length(cleaned).cast(docs.schema["n_chars"].dataType))} if "n_chars" in docs.columns else {})
    return joined.where(few).select(*(changed.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns))
