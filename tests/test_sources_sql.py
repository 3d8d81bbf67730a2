"""Typed loads, views, SQL functions, strict validation and clustered layouts."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import rows
from helpers import customers
from recordforge.operators.integrity import validate
from recordforge.plans import commerce_reports as CR
from recordforge.plans import hospital_reports as HR
from recordforge.plans.shop_changes import cluster_orders
from recordforge.plans.sql_functions import register_functions, register_views
from recordforge.plans.tables import raw
from recordforge.schemas import SHOP_SPECS, struct
from recordforge.sources import clustered_write, read_table, typed_load


def test_typed_load_reports_values_that_do_not_fit(spark):
    raw_rows = spark.createDataFrame([("1", "12.5", "2024-02-30"), ("x", "123456789012.00", "2024-01-01")],
                                     "id string, amount string, day string")
    schema = struct("id bigint", "amount decimal(10,2)", "day date", "note string")
    typed, bad = typed_load(raw_rows, schema)
    assert typed.columns == ["id", "amount", "day", "note"]
    assert rows(typed) == sorted([(1, Decimal("12.50"), None, None), (None, None, date(2024, 1, 1), None)], key=repr)
    assert rows(bad) == [("amount", "123456789012.00"), ("day", "2024-02-30"), ("id", "x")]


def test_sql_functions_equal_dataframe_jobs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    register_views(spark, folder)
    register_functions(spark)
    spend = CR.customer_total_spend(raw(spark, folder, "customers"), raw(spark, folder, "shop_orders"))
    some = [r["customer_id"] for r in spend.orderBy("customer_id").limit(5).collect()]
    for cid in some:
        want = spend.where(F.col("customer_id") == cid).first()["total_spend"]
        assert spark.sql(f"SELECT rf_customer_total_spend({cid})").first()[0] == want
    rev = HR.doctor_revenue(raw(spark, folder, "doctors"), raw(spark, folder, "appointments"), raw(spark, folder, "billing"))
    did = rev.orderBy(F.col("revenue").desc()).first()
    assert spark.sql(f"SELECT rf_doctor_revenue({did['doctor_id']})").first()[0] == did["revenue"]
    hist = HR.patient_history(raw(spark, folder, "appointments"), raw(spark, folder, "doctors"),
                              raw(spark, folder, "billing"), raw(spark, folder, "patients"))
    pid = hist.first()["patient_id"]
    via_sql = spark.sql(f"SELECT * FROM rf_patient_history({pid})")
    assert rows(via_sql) == rows(hist.where(F.col("patient_id") == pid).drop("patient_id"))


def test_strict_validation_raises_on_any_reject(spark):
    # Made-up customers for the test.
    c = customers(spark, [(1, None, "a@example.test", None, None, None)])
    with pytest.raises(ValueError, match="null:full_name"):
        validate(c, SHOP_SPECS["customers"], strict=True)


def test_clustered_orders_keep_each_status_in_few_files(spark, data_dir, tmp_path):
    orders = raw(spark, f"{data_dir}/sf0.01", "shop_orders")
    path = clustered_write(orders, str(tmp_path / "o"), sort_by=[F.col("status"), F.col("order_date")], files=8,
                           bloom_filter_on=["customer_id"])
    back = read_table(spark, path)
    assert rows(back) == rows(orders)
    files_all = back.select(F.input_file_name()).distinct().count()
    files_pending = back.where(F.col("status") == "Pending").select(F.input_file_name()).distinct().count()
    assert files_pending < files_all


def test_status_date_and_buyer_each_skip_files(spark, data_dir, tmp_path):
    orders = raw(spark, f"{data_dir}/sf0.01", "shop_orders")
    cluster_orders(orders, str(tmp_path / "o"), rows_per_file=orders.count() // 100)
    assert rows(read_table(spark, str(tmp_path / "o"))) == rows(orders.dropDuplicates())
    files = [pq.ParquetFile(f) for f in (tmp_path / "o").glob("*.parquet")]
    assert 80 <= len(files) <= 101
    one = orders.where("status IS NOT NULL AND order_date IS NOT NULL AND customer_id IS NOT NULL").orderBy("order_id").first()

    def read(column: str) -> int:
        """Files whose statistics allow the value."""
        at = files[0].schema_arrow.get_field_index(column)
        spans = [f.metadata.row_group(g).column(at).statistics for f in files for g in range(f.num_row_groups)]
        return sum(s is not None and s.has_min_max and s.min <= one[column] <= s.max for s in spans)

    for column in ("status", "order_date", "customer_id"):
        assert 0 < read(column) <= len(files) // 2, column
