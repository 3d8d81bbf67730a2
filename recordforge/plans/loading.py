"""Load the tables of one domain together: fit types, check rules parents first, and write what is accepted and what isn't."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.operators.integrity import accept_self_references, validate
from recordforge.schemas import TableSpec
from recordforge.sources import MISFITS, read_table, table_path, typed_rows, union_all, write_table

COUNTS = "table_name string, input_rows bigint, accepted_rows bigint, rejected_rows bigint"


def raw_tables(spark: SparkSession, folder: str, specs: Mapping[str, TableSpec]) -> dict[str, DataFrame]:
    """The files of a folder under their declared types; values that don't fit are kept for the quarantine."""
    return {name: typed_rows(read_table(spark, table_path(folder, name)), spec.schema) for name, spec in specs.items()}


def load_tables(
    tables: Mapping[str, DataFrame],
    specs: Mapping[str, TableSpec],
    out: str,
    self_references: Mapping[str, str] | None = None,
    finish: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> DataFrame:
    """Write each table's accepted rows to ``out/<table>`` and all rejected rows to ``out/quarantine``; count both.

    ``specs`` lists parents before the tables that refer to them. Each table is finished before its children are checked
    against what was written. ``self_references`` names columns that refer to the table itself; ``finish`` completes accepted rows
    before they are stored. Outputs are overwritten, so a rerun after a stop replaces them.
    """
    spark = next(iter(tables.values())).sparkSession
    accepted: dict[str, DataFrame] = {}
    quarantines, counts = [], []
    for name, spec in specs.items():
        parents = {column: (accepted[parent], specs[parent].key) for column, parent in spec.references.items()}
        checked = validate(tables[name], spec, parents)
        if self_references and name in self_references:
            checked = accept_self_references(checked.checkpointed(), self_references[name])
        checked = checked.checkpointed()
        rows = checked.accepted().select(*(c for c in tables[name].columns if c != MISFITS))
        if finish and name in finish:
            rows = finish[name](rows)
        accepted[name] = read_table(spark, write_table(rows, f"{out}/{name}"))
        quarantines.append(checked.quarantine())
        # Counts of whole Parquet tables come from their footers.
        passed = accepted[name].count()
        counts.append((name, tables[name].count(), passed, checked.rows.count() - passed))
    write_table(union_all(quarantines), f"{out}/quarantine")
    return spark.createDataFrame(counts, COUNTS)


def accepted_tables(spark: SparkSession, out: str, specs: Mapping[str, TableSpec]) -> dict[str, DataFrame]:
    """The accepted tables that an earlier load wrote to ``out``."""
    return {name: read_table(spark, f"{out}/{name}") for name in specs}


def rejected(spark: SparkSession, out: str, spec: TableSpec) -> DataFrame:
    """(key, reason) of the rows of one table that an earlier load rejected."""
    bad = read_table(spark, f"{out}/quarantine").where(F.col("table_name") == spec.name)
    return bad.select(F.col("row_key").alias(spec.key), F.explode("reasons").alias("reason")).distinct()
