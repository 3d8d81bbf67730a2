"""Session helpers: where a job may write, and how to cut long lineage."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

_WORK_DIR_CONF = "spark.recordforge.work.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. The folder is stable
    across sessions (the context adds a per-session subfolder for its own
    RDD checkpoints), so jobs that resume from saved progress find it again.
    When only the context's checkpoint folder is set, its parent is used;
    when nothing is set, as in a local test session, a folder in the
    session's warehouse directory is registered as the checkpoint dir.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if not root and current:
        root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/recordforge-checkpoints"
    if not current:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, source: str = "") -> str:
    """Output folder of ``job`` for input folder ``source``.

    ``spark.recordforge.work.dir`` overrides the root; otherwise outputs live
    under the shared checkpoint folder. The same job over the same input
    always maps to the same folder, so a rerun replaces its own outputs.
    """
    root = spark.conf.get(_WORK_DIR_CONF, None) or (shared_dir(spark) + "/recordforge")
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10] if source else "default"
    return f"{root.rstrip('/')}/{job}/{tag}"


def cut_lineage(df: DataFrame, compression: str = "zstd") -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared folder and read it back.

    The plan runs once; what follows reads columnar files with statistics,
    and survives the loss of any executor (nothing lives only in executor
    memory or on executor-local disks). Each call writes a new folder under
    ``<shared>/recordforge/lineage/``.

    Spark takes the size of the files for that of the rows when it decides what to
    broadcast. Ids compress so well that millions of them look small; see :func:`store_keys`.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/recordforge/lineage/{uuid.uuid4().hex}"
    df.write.mode("overwrite").option("compression", compression).parquet(path)
    return spark.read.parquet(path)


def store_keys(df: DataFrame) -> DataFrame:
    """:func:`cut_lineage` for a set of keys to join with, whose files are as large as its values.

    Spark then broadcasts the set only while it is small in memory too.
    """
    return cut_lineage(df, compression="none")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
