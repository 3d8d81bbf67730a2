"""Reading and writing tables: typed scans, typed loads, writes and layouts."""

from recordforge.sources.tables import (
    MISFITS,
    append_batch,
    clustered_write,
    distinct_rows,
    named_view,
    read_table,
    read_tables,
    stream_table,
    table_path,
    typed_load,
    typed_rows,
    union_all,
    with_batches,
    write_table,
    z_order,
)

__all__ = [
    "MISFITS", "append_batch", "clustered_write", "distinct_rows", "named_view", "read_table", "read_tables",
    "stream_table", "table_path", "typed_load", "typed_rows", "union_all", "with_batches", "write_table", "z_order",
]
