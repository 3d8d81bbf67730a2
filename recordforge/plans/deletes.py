"""Delete rows of one domain with everything that depends on them, in one pass over each table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from recordforge.operators.changes import delete_keys, matching_keys, set_null_where_deleted
from recordforge.schemas import struct
from recordforge.sources import read_table, write_table

References = Mapping[str, Mapping[str, str]]


def delete_with_references(
    tables: Mapping[str, DataFrame], doomed: Mapping[str, DataFrame], out: str, cascade: References | None = None, clear: References | None = None
) -> DataFrame:
    """Write all ``tables`` (distinct rows) after a delete; report rows_removed, rows_left and rows_changed for each.

    ``doomed`` holds the keys to delete by table, in one column named like the table's key. ``cascade`` and ``clear`` say for a table
    which of its columns refer to which table: rows that name a deleted key go with it in the first case, and lose the reference in
    the second. A row that several deleted keys reach counts once. NULL and unknown references stay.
    """
    keys = {name: ids.columns[0] for name, ids in doomed.items()}
    counts = []
    for name, given in tables.items():
        rows = given.dropDuplicates()
        kept = delete_keys(rows, keys[name], doomed[name], keys[name]) if name in doomed else rows
        for column, parent in (cascade or {}).get(name, {}).items():
            kept = delete_keys(kept, column, doomed[parent], keys[parent])
        changed = 0
        cleared = kept
        for column, parent in (clear or {}).get(name, {}).items():
            changed += matching_keys(kept, column, doomed[parent].distinct(), keys[parent]).count()
            cleared = set_null_where_deleted(cleared, column, doomed[parent], keys[parent])
        path = write_table(cleared.select(*given.columns), f"{out}/{name}")
        left = read_table(given.sparkSession, path).count()
        counts.append((name, rows.count() - left, left, changed))
    return given.sparkSession.createDataFrame(counts, struct("table_name string", "rows_removed bigint", "rows_left bigint", "rows_changed bigint"))
