"""Shuffle documents into shards in two passes that never sort the whole corpus.

The first pass scatters rows by seeded hashes into buckets small enough for memory; the second
shuffles each bucket by Fisher-Yates and writes it. A document's shard follows from its
key alone, and with one more shard rows move only into the new one.
"""

from __future__ import annotations

import sys
import uuid
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def shard_of(key: str, shards: int, seed: int = 0) -> Column:
    """The shard of 0 to shards - 1 whose seeded hash with the key is the highest."""
    scores = (F.struct(F.xxhash64(key, F.lit(seed), F.lit(k)).alias("score"), F.lit(k).alias("shard")) for k in range(shards))
    return reduce(lambda a, b: F.greatest(a, b), scores)["shard"] if shards > 1 else F.lit(0)


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id", text: str = "text", seed: int = 0, bucket_bytes: int = 24 << 20) -> DataFrame:
    """Write ``docs`` to a new folder under ``path``, one folder per shard, and return what was written with its ``slot``.

    All columns are kept, but ones named shard, bucket, place or slot are replaced. Slots run from 0 in every
    shard without gaps. Null keys share a shard; null texts take no space. The buckets of rows also depend on
    the input's partitions, so that copies of one row spread; the order repeats with the same files and settings.
    """
    docs, path = docs.drop("shard", "bucket", "place", "slot"), f"{path.rstrip('/')}/{uuid.uuid4().hex}"
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    spot = F.xxhash64(*(F.col(f"`{c}`") for c in (key, text)), F.spark_partition_id(), F.lit(seed + 1))
    scattered = docs.select("*", shard_of(key, shards, seed).alias("shard"), F.pmod(spot, F.lit(buckets)).cast("int").alias("bucket"), spot.alias("place"))

    def fisher_yates(group: pa.Table) -> pa.Table:
        rng = np.random.default_rng([seed, group["shard"][0].as_py(), group["bucket"][0].as_py()])
        order = np.argsort(group["place"].to_numpy(), kind="stable")
        rng.shuffle(order)
        mixed = group.take(pa.array(order))
        return mixed.set_column(mixed.column_names.index("place"), "place", pa.array(np.arange(len(order))))

    scattered.groupBy("shard", "bucket").applyInArrow(fisher_yates, scattered.schema).write.partitionBy("shard").parquet(path)
    written = docs.sparkSession.read.schema(scattered.schema).parquet(path)
    sizes = written.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return written.join(offsets, ["shard", "bucket"]).withColumn("slot", F.col("first") + F.col("place")).drop("bucket", "place", "first")
