"""Results follow their input, and small clauses that the stored tables don't exercise."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from millwright.plans import maintenance, models
from millwright.sources.readers import read_csv_table
from millwright.sources.schemas import SCHEMAS


def test_split_follows_a_changed_table(spark, data_root, tmp_path):
    small = os.path.join(data_root, "sf0.001")
    for name in ("outcomes", "sensor_events", "alert_readings", "inspections", "work_orders"):
        shutil.copyfile(f"{small}/{name}.parquet", tmp_path / f"{name}.parquet")
    before = models.chronological_split(spark, str(tmp_path)).count()
    rows = spark.read.parquet(f"{small}/outcomes.parquet").limit(20).toPandas()
    rows.to_parquet(tmp_path / "outcomes.parquet")
    assert before > 20
    assert models.chronological_split(spark, str(tmp_path)).count() == 20


def test_nan_text_in_csv_numbers_is_missing(spark, tmp_path):
    columns = [f.name for f in SCHEMAS["outcomes"].fields]
    cells = ["nan" if name == "downtime_minutes" else "1.5" if name == "defect_rate_pct" else "x" for name in columns]
    (tmp_path / "outcomes.csv").write_text(",".join(columns) + "\n" + ",".join(cells) + "\n")
    row = read_csv_table(spark, str(tmp_path / "outcomes.csv"), "outcomes").first()
    assert row["downtime_minutes"] is None and row["defect_rate_pct"] == 1.5


def test_current_work_orders_do_not_depend_on_row_order(spark, odd, tmp_path):
    orders = spark.read.parquet(f"{odd}/work_orders.parquet")
    digests = set()
    for direction in (F.asc, F.desc):
        folder = tmp_path / direction.__name__
        orders.coalesce(1).sortWithinPartitions(direction(F.xxhash64(*orders.columns))).write.parquet(str(folder / "work_orders.parquet"))
        current = maintenance.work_order_current_state(spark, str(folder))
        digests.add(current.select(F.sum(F.xxhash64(*current.columns).cast("decimal(38,0)"))).first()[0])
    assert len(digests) == 1
