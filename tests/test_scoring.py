from millwright.operators import features as FE
from millwright.operators import scoring as SC

FEATURE_COLUMNS = [
    "machine_id", "service_interval_days", "rated_max_temp_c", "rated_max_vibration_mm_s",
    *FE.SENSOR_FEATURES, *FE.ALERT_FEATURES, *FE.INSPECTION_FEATURES, *FE.MAINTENANCE_FEATURES,
]
SCHEMA = ", ".join(
    f"{c} {'string' if c == 'machine_id' else 'long' if c.endswith('count') else 'double'}" for c in FEATURE_COLUMNS
)


def _row(**values):
    """A made-up feature row for the test; unnamed features are null."""
    return tuple(values.get(c) for c in FEATURE_COLUMNS)


def _score(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    scored = SC.score_machines(df)
    breakdown = SC.penalty_breakdown(df)
    return {r.machine_id: r for r in scored.collect()}, {r.machine_id: r for r in breakdown.collect()}


def test_machine_without_data_is_healthy(spark):
    scored, _ = _score(spark, [_row(machine_id="m0", rated_max_temp_c=80.0)])
    r = scored["m0"]
    assert (r.health_score, r.confidence_score, r.readiness_score, r.status) == (100, None, 0, "Healthy")


def test_strict_tiers_and_zero_limits(spark):
    rows = [
        _row(machine_id="at_105", avg_temperature_c=105.0, rated_max_temp_c=100.0),
        _row(machine_id="above_105", avg_temperature_c=105.5, rated_max_temp_c=100.0),
        _row(machine_id="zero_limit", avg_temperature_c=105.5, rated_max_temp_c=0.0),
        _row(machine_id="vib", avg_vibration_mm_s=9.0, rated_max_vibration_mm_s=10.0, max_vibration_mm_s=13.5),
        _row(machine_id="service", max_days_since_service=46.0, service_interval_days=30.0),
        _row(machine_id="downtime", total_downtime_minutes=1500.0),
    ]
    _, b = _score(spark, rows)
    assert b["at_105"].avg_temperature_penalty == 15
    assert b["above_105"].avg_temperature_penalty == 25
    assert b["zero_limit"].avg_temperature_penalty == 0
    assert (b["vib"].avg_vibration_penalty, b["vib"].vibration_spike_penalty) == (10, 10)
    assert b["service"].service_overdue_penalty == 15
    assert b["downtime"].downtime_penalty == 6


def test_confidence_and_readiness(spark):
    rows = [
        # Mean of 90 and 20 is 55: tier 10; rounded confidence 55.0.
        _row(machine_id="two", avg_sensor_confidence=90.0, avg_manual_confidence=20.0, vendor_a_event_count=3,
             vendor_c_record_count=1, avg_temperature_c=1.0, max_days_since_service=3.0, maintenance_count=2),
        # Above 100 is clipped for the score but the tier uses the raw mean.
        _row(machine_id="high", avg_sensor_confidence=120.0),
        _row(machine_id="round", avg_sensor_confidence=60.125, avg_vendor_b_confidence=60.0),
    ]
    s, b = _score(spark, rows)
    assert s["two"].confidence_score == 55.0
    assert b["two"].confidence_tier_points == 10
    assert b["two"].availability_points == 15 + 10 + 15
    assert b["two"].vendor_coverage == 2
    assert s["two"].readiness_score == 40 + 10 + 10
    assert s["high"].confidence_score == 100.0 and b["high"].confidence_tier_points == 20
    assert s["round"].confidence_score == 60.06


def test_status_bands_inclusive(spark):
    df = spark.createDataFrame([(80,), (79,), (60,), (59,), (40,), (39,), (0,)], "h int")
    got = [r[0] for r in df.select(SC.status_of("h")).collect()]
    assert got == ["Healthy", "Monitor", "Monitor", "Attention Required", "Attention Required", "Critical", "Critical"]


def test_scores_stay_in_range(spark):
    worst = _row(
        machine_id="worst", avg_temperature_c=200.0, max_temperature_c=300.0, rated_max_temp_c=100.0,
        avg_vibration_mm_s=50.0, max_vibration_mm_s=90.0, rated_max_vibration_mm_s=10.0,
        max_days_since_service=900.0, service_interval_days=30.0, total_downtime_minutes=99999.0,
    )
    s, _ = _score(spark, [worst])
    assert s["worst"].health_score == 0 and s["worst"].status == "Critical"
