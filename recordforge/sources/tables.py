"""Table scans and sinks over Parquet.

Every read passes an explicit schema so nothing is inferred and Catalyst can
prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder`` (one ``<name>.parquet`` each)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan one table; with ``schema`` the declared types are used as given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_tables(
    spark: SparkSession, folder: str, schemas: dict[str, T.StructType | None]
) -> dict[str, DataFrame]:
    """Scan several tables of one folder, keyed by table name."""
    return {name: read_table(spark, table_path(folder, name), s) for name, s in schemas.items()}


def stream_table(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a table as a file stream.

    ``path`` may be a folder of Parquet files or a single ``.parquet`` file;
    a single file is streamed from its folder with a name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


MISFITS = "_misfits"


def typed_rows(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Coerce ``df`` to ``schema`` by column name, keeping the text of values that don't fit.

    Columns absent from ``df`` become NULL, and so do values that are not of their type or too large for it; ``_misfits`` then lists
    their ``(column, value)`` pairs, and is NULL where all fit. Surplus decimals are rounded half away from zero. Columns that have the
    declared type already are read as they are.
    """
    given = {f.name: f.dataType for f in df.schema.fields}
    columns: list[Column] = []
    misfits: list[Column] = []
    for f in schema.fields:
        if given.get(f.name) == f.dataType:
            columns.append(F.col(f.name))
        elif f.name in given:
            cast = F.col(f.name).try_cast(f.dataType)
            columns.append(cast.alias(f.name))
            pair = F.struct(F.lit(f.name).alias("column"), F.col(f.name).cast("string").alias("value"))
            misfits.append(F.when(F.col(f.name).isNotNull() & cast.isNull(), pair))
        else:
            columns.append(F.lit(None).cast(f.dataType).alias(f.name))
    found = F.filter(F.array(*misfits), lambda x: x.isNotNull()) if misfits else F.array()
    kept = F.when(F.size(found) > 0, found) if misfits else F.lit(None)
    return df.select(*columns, kept.cast("array<struct<column: string, value: string>>").alias(MISFITS))


def typed_load(df: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """``(typed, bad_casts)``: the rows under ``schema``, and the ``(column, value)`` pairs that didn't fit it."""
    typed = typed_rows(df, schema)
    return typed.drop(MISFITS), typed.select(F.explode(MISFITS).alias("b")).select("b.column", "b.value")


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` as Parquet, compressed with zstd; ``overwrite`` makes a rerun replace, never append twice."""
    writer = df.write.mode(mode).option("compression", "zstd")
    if options:
        writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_batch(rows: DataFrame, path: str, batch: str) -> str:
    """Add ``rows`` to the table at ``path`` as one batch; writing a batch again replaces it and nothing else."""
    return write_table(rows, f"{path}/batch={batch}")


def with_batches(table: DataFrame, path: str, without: str | None = None) -> DataFrame:
    """``table`` and the batches that were appended to it at ``path``, except the batch named ``without``."""
    schema = T.StructType([*table.schema.fields, T.StructField("batch", T.StringType())])
    try:
        added = table.sparkSession.read.schema(schema).option("basePath", path).parquet(f"{path}/batch=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return table
    return table.unionByName((added.where(F.col("batch") != without) if without else added).drop("batch"))


def clustered_write(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str | Column] = (),
    files: int | None = None,
    bloom_filter_on: Sequence[str] = (),
    range_by: Sequence[str | Column] = (),
) -> str:
    """Lay a table out so that lookups skip data.

    Rows are range-partitioned on ``partition_by + sort_by`` and sorted within
    each file, so every file covers a narrow key range and its Parquet
    min/max statistics let equality and range filters skip it. Low-cardinality
    ``partition_by`` columns also become folders, which prunes whole folders.
    ``range_by`` deals rows to files by other keys than the order within files, such as a
    ``z_order``. Without ``files``, adaptive execution sizes them.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in (*partition_by, *sort_by)]
    ranges = [*partition_by, *(range_by or sort_by)]
    laid = df.repartitionByRange(*([files] if files else []), *ranges).sortWithinPartitions(*keys) if keys else df
    options = {f"parquet.bloom.filter.enabled#{c}": "true" for c in bloom_filter_on}
    return write_table(laid, path, "overwrite", partition_by, options)


def z_order(source: DataFrame, columns: Sequence[str], bits: int = 6, sample_rows: int = 20_000) -> Column:
    """A number that is near for rows near in every one of ``columns``, so files of a narrow range of it are narrow in each.

    Each column is cut into 2^bits ranges of about equal numbers of rows, and the bits of the range numbers are interleaved. The cuts
    come from a sample of about ``sample_rows`` rows of ``source``; they only affect where rows are stored. NULL comes first.
    """
    share = min(1.0, sample_rows / max(1, source.count()))
    sample = source.select(*columns).sample(share, seed=1) if share < 1 else source.select(*columns)
    cuts = lambda c: F.transform(
        F.sequence(F.lit(1), F.lit((1 << bits) - 1)),
        lambda i: F.get(F.array_sort(F.array_agg(c)), F.floor(F.size(F.array_agg(c)) * i / (1 << bits)).cast("int")).cast("string"),
    )
    found = sample.agg(*[cuts(c).alias(c) for c in columns]).first()
    place = F.lit(0).cast("bigint")
    for k, c in enumerate(columns):
        bounds = F.array(*[F.lit(v) for v in found[c]]).cast(T.ArrayType(source.schema[c].dataType))
        value = F.col(c)
        number = F.size(F.filter(bounds, lambda b: b <= value))
        for bit in range(bits):
            place = place + F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)).cast("bigint"), bit * len(columns) + k)
    return place


def named_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view so SQL and other jobs can read it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def distinct_rows(df: DataFrame, columns: Sequence[str] = (), copies_share: str | None = None) -> DataFrame:
    """Collapse exact repeated rows, reading only ``columns``.

    For tables where rows that share ``copies_share`` are known to be copies
    of each other, the distinct rows of the projection ``copies_share +
    columns`` are exactly the projections of the distinct full rows, so only
    the needed columns are scanned and shuffled. Without that knowledge every
    column takes part.
    """
    if copies_share and columns:
        keep = [copies_share] + [c for c in columns if c != copies_share]
        return df.select(*keep).dropDuplicates()
    return df.dropDuplicates()


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
