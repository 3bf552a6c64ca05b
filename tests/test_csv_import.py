"""Import of CSV exports. All cells are made up for the test."""

from __future__ import annotations

import csv
import datetime as dt

import pytest

from millwright.sources.csv_import import import_table
from millwright.sources.readers import MissingColumnsError
from millwright.sources.schemas import SCHEMAS

COLUMNS = [field.name for field in SCHEMAS["work_orders"].fields]


def write(path, rows, columns):
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(columns)
        writer.writerows([row.get(column, "") for column in columns] for row in rows)


@pytest.fixture(scope="module")
def imported(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("import")
    notes = ['said "stop", twice', "two\nlines", "  padded\t", "one, two", "none", "None", "é\r\nü", " NA"]
    rows = [{"work_order_id": f"WO-{i}", "notes": note, "status": "open"} for i, note in enumerate(notes)]
    rows[0] |= {"downtime_minutes": "12.5", "opened_at": "2026-01-01 10:00:00", "closed_at": "soon"}
    rows[1] |= {"downtime_minutes": "12,5", "opened_at": "2026-01-01T10:00:00+02:00", "closed_at": "#N/A N/A"}
    rows[2] |= {"downtime_minutes": "nan", "opened_at": "NaT"}
    write(folder / "orders.csv", [*rows, rows[1]], ["extra", *reversed(COLUMNS)])
    account = import_table(spark, str(folder / "orders.csv"), "work_orders", str(folder / "orders.parquet"))
    return notes, account, spark.read.parquet(str(folder / "orders.parquet"))


def test_text_survives_and_repeats_stay(imported):
    notes, _, table = imported
    assert table.columns == COLUMNS
    found = sorted((row["work_order_id"], row["notes"]) for row in table.select("work_order_id", "notes").collect() if row["notes"] is not None)
    kept = [(f"WO-{i}", note) for i, note in enumerate(notes) if note != "None"]
    assert found == sorted([*kept, kept[1]])


def test_missing_and_invalid_cells_are_told_apart(imported):
    _, account, table = imported
    counts = {column: tuple(numbers) for _, column, *numbers in account}
    assert counts["downtime_minutes"] == (9, 6, 2)
    assert counts["opened_at"] == (9, 5, 1)
    assert counts["closed_at"] == (9, 8, 1)
    assert counts["notes"] == (9, 1, 0)
    assert counts["work_order_id"] == (9, 0, 0)
    times = {row["work_order_id"]: row["opened_at"] for row in table.collect()}
    assert times["WO-0"] == dt.datetime(2026, 1, 1, 10) and times["WO-1"] == dt.datetime(2026, 1, 1, 8) and times["WO-2"] is None


def test_a_file_without_a_column_or_rows(spark, tmp_path):
    write(tmp_path / "short.csv", [], COLUMNS[1:])
    with pytest.raises(MissingColumnsError):
        import_table(spark, str(tmp_path / "short.csv"), "work_orders", str(tmp_path / "a"))
    write(tmp_path / "none.csv", [], COLUMNS)
    assert {tuple(row[2:]) for row in import_table(spark, str(tmp_path / "none.csv"), "work_orders", str(tmp_path / "b"))} == {(0, 0, 0)}
