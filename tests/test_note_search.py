import duckdb

from millwright.plans.maintenance import note_keyword_search


def _brute(sf_dir, keyword):
    con = duckdb.connect()
    folded = keyword.casefold()
    out = {}
    for source, table, key, col in (
        ("inspection", "inspections", "machine_ref", "technician_note"),
        ("work_order", "work_orders", "machine_id", "notes"),
    ):
        rows = con.execute(f"SELECT DISTINCT * FROM read_parquet('{sf_dir}/{table}.parquet')").df()
        for k, note in zip(rows[key], rows[col]):
            if note is None or note != note:
                continue
            k = None if k != k else k
            m, n = out.get((source, k), (0, 0))
            out[(source, k)] = (m + (folded in note.casefold()), n + 1)
    return {k: v for k, v in out.items() if v[0] > 0}


def test_keyword_search_matches_casefold_brute_force(spark, sf001):
    for keyword in ("bearing", "BEARING", "Noise"):
        got = {(r.source, r.machine_key): (r.matches, r.notes) for r in note_keyword_search(spark, sf001, keyword).collect()}
        assert got == _brute(sf001, keyword)


def test_keyword_search_on_odd_rows(spark, odd):
    got = {(r.source, r.machine_key): (r.matches, r.notes) for r in note_keyword_search(spark, odd).collect()}
    assert got == _brute(odd, "bearing")


def test_casefold_matches_beyond_lower_casing(spark):
    import os
    import tempfile

    from millwright.sources.schemas import SCHEMAS

    root = tempfile.mkdtemp(prefix="notes-")
    # Made-up notes for the test: ASCII, German sharp s, Greek final sigma, null.
    inspections = [
        ("I1", "M1", "L1", "2026-01-01T00:00:00Z", "inspection", "pass", "done", "3", "Checked STRASSE side", "high"),
        ("I2", "M1", "L1", "2026-01-01T00:00:00Z", "inspection", "pass", "done", "3", "Lager an der Straße", "high"),
        ("I3", "M2", "L1", "2026-01-01T00:00:00Z", "inspection", "pass", "done", "3", "ΟΔΟΣ check", "low"),
        ("I4", "M2", "L1", "2026-01-01T00:00:00Z", "inspection", "pass", "done", "3", None, "low"),
    ]
    work = [("W1", "P1", "M1", "L1", "2026-01-01T00:00:00Z", None, "corrective", "op", "open", 1.0, "none", "low",
             "pending", "strasse noise")]
    spark.createDataFrame(inspections, SCHEMAS["inspections"]).write.parquet(os.path.join(root, "inspections.parquet"))
    spark.createDataFrame(work, SCHEMAS["work_orders"]).write.parquet(os.path.join(root, "work_orders.parquet"))
    got = {(r.source, r.machine_key): (r.matches, r.notes) for r in note_keyword_search(spark, root, "Strasse").collect()}
    assert got == {("inspection", "M1"): (2, 2), ("work_order", "M1"): (1, 1)}
    greek = {(r.source, r.machine_key): r.matches for r in note_keyword_search(spark, root, "οδος").collect()}
    assert greek == {("inspection", "M2"): 1}
