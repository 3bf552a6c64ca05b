"""Every job with a SQL statement of its result agrees with DuckDB, on the
regular tables and on the tables with nulls, repeated rows and repeated keys."""

import pytest

from millwright.plans import alerts, fleet, harmonize, health, incremental, maintenance, models, normalized, quality, sensors
from tests.oracle import compare, duck

CASES = [
    (health, "machine_features"), (health, "machine_scores"), (health, "health_report"),
    (health, "health_penalty_breakdown"),
    (quality, "validation_report"), (quality, "normalization_summary"), (quality, "quarantine_bad_rows"),
    (quality, "machine_id_repair_candidates"), (quality, "conflicting_record_ids"), (quality, "alert_type_coverage"),
    (normalized, "normalized_sensor_events"), (normalized, "normalized_alert_readings"),
    (normalized, "normalized_inspections"), (normalized, "typed_work_orders"), (normalized, "labelled_outcomes"),
    (normalized, "unified_machine_events"),
    (models, "sensor_training_set"), (models, "multivendor_training_set"), (models, "chronological_split"),
    (models, "target_distribution"), (models, "training_feature_statistics"), (models, "training_set_profile"),
    (models, "feature_drift_train_test"), (models, "outcome_feature_means"),
    (sensors, "sensor_hourly_rollup"), (sensors, "rolling_sensor_baseline"), (sensors, "stoppage_episodes"),
    (sensors, "limit_exceedance_episodes"), (sensors, "sensor_dropouts"), (sensors, "sensor_anomaly_flags"),
    (sensors, "cross_vendor_temperature_agreement"), (sensors, "power_vs_baseline"),
    (sensors, "top_alerting_machines"), (sensors, "alert_code_daily_counts"), (sensors, "daily_vendor_coverage"),
    (sensors, "silent_machines"),
    (maintenance, "maintenance_effectiveness"), (maintenance, "repeat_maintenance"),
    (sensors, "alert_incidents"), (maintenance, "failure_survival_curves"),
    (maintenance, "mean_time_between_failures"), (maintenance, "open_work_order_backlog"),
    (maintenance, "work_order_downtime_by_type"), (maintenance, "last_reading_before_outcome"),
    (maintenance, "service_overdue_machines"), (maintenance, "outcome_rates_by_machine_type"),
    (maintenance, "line_daily_kpis"), (maintenance, "ingestion_latency_report"),
    (fleet, "data_gap_machines"), (fleet, "fleet_status_summary"), (fleet, "worst_machines_per_plant"),
    (fleet, "daily_machine_health"), (fleet, "health_status_transitions"),
    (alerts, "alert_outcome_precision"), (harmonize, "vibration_unit_harmonization"), (harmonize, "temperature_conversion_preview"),
    (incremental, "incremental_feature_refresh"), (incremental, "incremental_alert_features"), (fleet, "machine_health_trend"),
    (fleet, "machine_overview"), (fleet, "daily_health_restatements"), (maintenance, "remaining_useful_life"),
]


@pytest.fixture(scope="module")
def con_regular(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def con_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql_regular(spark, sf001, con_regular, module, name):
    df = getattr(module, name)(spark, sf001)
    assert compare(df, con_regular, getattr(module, name.upper() + "_SQL")) == []


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql_odd_rows(spark, odd, con_odd, module, name):
    df = getattr(module, name)(spark, odd)
    assert compare(df, con_odd, getattr(module, name.upper() + "_SQL")) == []
