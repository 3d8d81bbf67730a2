"""Running totals and derived rows over file streams.

Totals never expire: there is no watermark, late rows always count, and the
state store keeps one entry per key and one per distinct input row seen
(the de-duplication state that makes an exact re-sent row count once, even
across micro-batches and restarts).

Each micro-batch of changed totals is written with ``foreachBatch`` to its
own folder named after the batch id, in overwrite mode, carrying *absolute*
totals. Replaying a batch after a failure rewrites the same folder with the
same rows, so nothing is counted twice; the current table is the newest
total per key over all batch folders. Every so many batches the newest totals
are written together as a snapshot, and readers skip the folders it covers, so
reading doesn't slow down as batches add up. Progress lives in the checkpoint
folder, so a stopped job resumes where it stopped.

State is kept in RocksDB on the executors' disks, so it may outgrow their
memory; a state store that the session names itself is respected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordforge.sources import read_table

UPDATES = "updates"
SNAPSHOTS = "snapshots"
FINISHED = "finished_snapshots"
BATCH = "_batch"
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, unless the session names a state store.

    A stream copies the session's settings when it starts, so they are put
    back afterwards. One that resumes stays with the store it began with.
    """
    changed = {} if next(iter(STATE_ON_DISK)) in spark.conf.getAll else STATE_ON_DISK
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in changed:
            spark.conf.unset(name)


def _if_present(table: Callable[[], DataFrame]) -> DataFrame | None:
    """The table, or None when its folder doesn't exist yet; other errors are raised."""
    try:
        return table()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def newest_rows(spark: SparkSession, out: str, key: str, upto: int | None = None) -> DataFrame:
    """The newest stored row per key, from the last finished snapshot and the batches after it.

    With ``upto``, later batches are left out, as is a snapshot of that batch itself.
    """
    updates = read_table(spark, f"{out}/{UPDATES}")
    finished = _if_present(lambda: read_table(spark, f"{out}/{FINISHED}"))
    if upto is not None:
        updates = updates.where(F.col(BATCH) <= upto)
        finished = finished.where(F.col(BATCH) < upto) if finished else None
    last = finished.agg(F.max(BATCH)).first()[0] if finished else None
    if last is not None:
        snapshot = read_table(spark, f"{out}/{SNAPSHOTS}/{last}").withColumn(BATCH, F.lit(last))
        updates = updates.where(F.col(BATCH) > last).unionByName(snapshot)
    values = [c for c in updates.columns if c not in (key, BATCH)]
    return updates.groupBy(key).agg(F.max_by(F.struct(*values), BATCH).alias("_row")).select(key, "_row.*")


def _write_batch(out: str, key: str, finish: Callable[[DataFrame], DataFrame] | None, snapshot_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = finish(batch) if finish else batch
        rows.write.mode("overwrite").parquet(f"{out}/{UPDATES}/{BATCH}={batch_id}")
        if (batch_id + 1) % snapshot_every == 0:
            spark = batch.sparkSession
            newest_rows(spark, out, key, batch_id).write.mode("overwrite").parquet(f"{out}/{SNAPSHOTS}/{batch_id}")
            done = spark.range(1).select(F.lit(True).alias("finished"))  # written last: readers trust only snapshots named here
            done.write.mode("overwrite").parquet(f"{out}/{FINISHED}/{BATCH}={batch_id}")

    return write


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed everything and stopped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def keep_totals(
    stream: DataFrame,
    key: str,
    amount: Column,
    out: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    trigger_once: bool = True,
    copies_share: str | None = None,
    snapshot_every: int = 50,
) -> StreamingQuery:
    """Maintain ``total = SUM(amount)`` per non-NULL ``key`` over distinct stream rows.

    ``finish`` may turn a batch of changed totals into the rows to store
    (for example, subtract them from an opening balance). When rows sharing
    ``copies_share`` are known to be copies, the de-duplication state keeps
    only that column instead of whole rows. Every ``snapshot_every`` batches
    all newest rows are written together.
    """
    deduped = stream.dropDuplicates([copies_share]) if copies_share else stream.dropDuplicates()
    totals = (
        deduped
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum(amount).alias("total"))
    )
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_batch(out, key, finish, snapshot_every))
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    with state_on_disk(stream.sparkSession):
        return writer.start()


def current_totals(spark: SparkSession, out: str, key: str, columns: list[str]) -> DataFrame:
    """The newest stored row per key across all written batches."""
    return newest_rows(spark, out, key).select(key, *columns)


def emit_once(
    stream: DataFrame, key: str, rows: Callable[[DataFrame], DataFrame], out: str, checkpoint: str
) -> StreamingQuery:
    """Append ``rows(stream)`` to a Parquet sink, at most one row per ``key`` ever.

    The de-duplication state and the file sink's commit log together make
    each key appear once across micro-batches and restarts.
    """
    derived = rows(stream).dropDuplicates([key])
    writer = (
        derived.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    with state_on_disk(stream.sparkSession):
        return writer.start()


def emit_numbered(
    stream: DataFrame,
    rows: Callable[[DataFrame], DataFrame],
    order: list[str],
    id_col: str,
    out: str,
    checkpoint: str,
) -> StreamingQuery:
    """Append ``rows(batch)`` numbered with fresh, increasing ids across micro-batches.

    Distinct stream rows are kept once (de-duplication state without expiry).
    Micro-batch ``n`` is written to its own folder; its ids continue from the
    highest id stored by earlier batches, numbered in ``order`` within the
    batch. A replayed batch overwrites its folder with the same ids.
    """
    from recordforge.operators.ordering import dense_ids

    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        log = _if_present(lambda: read_table(spark, f"{out}/{UPDATES}"))
        base = (log.where(F.col(BATCH) < batch_id).agg(F.max(id_col)).first()[0] if log else None) or 0
        numbered = dense_ids(rows(batch), [F.col(c).asc() for c in order], base, id_col)
        numbered.write.mode("overwrite").parquet(f"{out}/{UPDATES}/{BATCH}={batch_id}")

    writer = (
        stream.dropDuplicates().writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
    )
    with state_on_disk(spark):
        return writer.start()
