import os
import tempfile

import pytest

from millwright.plans import health
from millwright.sources.readers import MissingColumnsError, read_table


def test_health_report_csv_round_trip(spark, sf001):
    out = tempfile.mkdtemp(prefix="report-")
    written = health.health_report(spark, sf001, out=out)
    runs = [p for p in os.listdir(out) if p.startswith("health_report-")]
    assert len(runs) == 1
    folder = os.path.join(out, runs[0])
    direct = health.build_health_report(health.Feeds.open(spark, sf001))
    assert sorted(map(tuple, written.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)
    # Sorted by machine_id in part-file order, header first, null confidence as an empty field.
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    lines = []
    for p in parts:
        with open(os.path.join(folder, p)) as fh:
            body = fh.read().splitlines()
            assert body[0].startswith("machine_id,plant_id")
            lines += body[1:]
    ids = [line.split(",")[0] for line in lines]
    assert ids == sorted(ids)
    # A second run writes a new report folder and leaves the first untouched.
    rows = written.count()
    again = health.health_report(spark, sf001, out=out)
    assert again.count() == rows == written.count()
    assert len([p for p in os.listdir(out) if p.startswith("health_report-")]) == 2
    assert health.latest_health_report(spark, f"file://{out}").inputFiles() == again.inputFiles()


def test_missing_required_column_is_rejected(spark, sf001):
    out = tempfile.mkdtemp(prefix="tables-")
    read_table(spark, sf001, "asset_register").drop("rated_max_temp_c").write.parquet(
        os.path.join(out, "asset_register.parquet")
    )
    with pytest.raises(MissingColumnsError):
        read_table(spark, out, "asset_register")


def test_csv_source_converts_by_name(spark):
    out = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(out, "work_orders.csv")
    # Made-up work orders for the test; columns are out of order and one note spans lines.
    with open(path, "w") as fh:
        fh.write(
            "notes,work_order_id,plant_id,machine_id,line_id,opened_at,closed_at,maintenance_type,trigger_source,"
            "status,downtime_minutes,parts_replaced,technician_confidence,post_maintenance_check\n"
            '"two\nlines",WO-1,P1,M1,L1,2026-01-01T00:00:00Z,,corrective,op,open,12.5,none,low,pending\n'
            "x,WO-2,P1,M2,L1,2026-01-02T00:00:00Z,,preventive,op,open,bad,none ,low,pending\n"
        )
    df = read_table(spark, out, "work_orders", fmt="csv")
    rows = {r.work_order_id: r for r in df.collect()}
    assert rows["WO-1"].downtime_minutes == 12.5 and rows["WO-1"].notes == "two\nlines"
    assert rows["WO-2"].downtime_minutes is None and rows["WO-2"].parts_replaced == "none "


def test_every_table_reads_the_same_from_csv(spark, odd):
    from millwright.plans.common import Feeds
    from millwright.plans.health import build_health_report
    from millwright.sources.schemas import SCHEMAS

    out = tempfile.mkdtemp(prefix="csv-tables-")
    for name in SCHEMAS:
        df = read_table(spark, odd, name)
        (
            df.write.option("header", True).option("escape", '"').option("nullValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(os.path.join(out, f"{name}.csv"))
        )
    # In CSV an empty text field reads as missing, so empty strings compare as nulls.
    for name in SCHEMAS:
        from_parquet = _blank_to_null(read_table(spark, odd, name))
        from_csv = read_table(spark, out, name, fmt="csv")
        assert from_csv.schema == from_parquet.schema
        assert from_csv.exceptAll(from_parquet).count() == 0 and from_parquet.exceptAll(from_csv).count() == 0, name
    # The whole health report runs the same from CSV sources.
    csv_report = build_health_report(Feeds.open(spark, out, fmt="csv"))
    parquet_report = _blank_to_null(build_health_report(Feeds.open(spark, odd)))
    assert csv_report.exceptAll(parquet_report).count() == 0 and parquet_report.exceptAll(csv_report).count() == 0


def _blank_to_null(df):
    from pyspark.sql import functions as F

    return df.select(
        *[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes]
    )
