"""Every job with a relational definition against its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql, data_dir
from zonecast.plans import accuracy, audits, features, ingest, reports, training_data
from zonecast.streaming import feeds

CASES = {
    "daily_features": (features.daily_features, features.DAILY_FEATURES_SQL),
    "forecast_run_daily_weather": (features.forecast_run_daily_weather, features.FORECAST_RUN_DAILY_WEATHER_SQL),
    "horizon_features": (features.horizon_features, features.HORIZON_FEATURES_SQL),
    "zone_weather_daily": (features.zone_weather_daily, features.ZONE_WEATHER_DAILY_SQL),
    "next_day_features": (features.next_day_features, features.NEXT_DAY_FEATURES_SQL),
    "fallback_forecast_weather": (features.fallback_forecast_weather, features.FALLBACK_FORECAST_WEATHER_SQL),
    "actuals_and_forecasts": (reports.actuals_and_forecasts, reports.ACTUALS_AND_FORECASTS_SQL),
    "latest_forecasts": (reports.latest_forecasts, reports.LATEST_FORECASTS_SQL),
    "active_outages": (reports.active_outages, reports.ACTIVE_OUTAGES_SQL),
    "top_outages": (reports.top_outages, reports.TOP_OUTAGES_SQL),
    "supply_vs_demand": (reports.supply_vs_demand, reports.SUPPLY_VS_DEMAND_SQL),
    "hdd_vs_demand": (reports.hdd_vs_demand, reports.HDD_VS_DEMAND_SQL),
    "hdd_demand_trend": (reports.hdd_demand_trend, reports.HDD_DEMAND_TREND_SQL),
    "multi_day_forecast": (reports.multi_day_forecast, reports.MULTI_DAY_FORECAST_SQL),
    "national_demand_outlook": (reports.national_demand_outlook, reports.NATIONAL_DEMAND_OUTLOOK_SQL),
    "latest_model_evaluation": (reports.latest_model_evaluation, reports.LATEST_MODEL_EVALUATION_SQL),
    "kpi_summary": (reports.kpi_summary, reports.KPI_SUMMARY_SQL),
    "training_leaderboard": (reports.training_leaderboard, reports.TRAINING_LEADERBOARD_SQL),
    "forecast_accuracy": (accuracy.forecast_accuracy, accuracy.FORECAST_ACCURACY_SQL),
    "forecast_skill_score": (accuracy.forecast_skill_score, accuracy.FORECAST_SKILL_SCORE_SQL),
    "operator_forecast_accuracy": (accuracy.operator_forecast_accuracy, accuracy.OPERATOR_FORECAST_ACCURACY_SQL),
    "forecast_error_by_lead": (accuracy.forecast_error_by_lead, accuracy.FORECAST_ERROR_BY_LEAD_SQL),
    "weather_forecast_skill": (accuracy.weather_forecast_skill, accuracy.WEATHER_FORECAST_SKILL_SQL),
    "dedupe_weather_store": (accuracy.dedupe_weather_store, accuracy.DEDUPE_WEATHER_STORE_SQL),
    "observation_revisions": (audits.observation_revisions, audits.OBSERVATION_REVISIONS_SQL),
    "weather_late_arrivals": (audits.weather_late_arrivals, audits.WEATHER_LATE_ARRIVALS_SQL),
    "station_coverage": (audits.station_coverage, audits.STATION_COVERAGE_SQL),
    "grid_gaps": (audits.grid_gaps, audits.GRID_GAPS_SQL),
    "data_freshness": (audits.data_freshness, audits.DATA_FRESHNESS_SQL),
    "outage_revisions": (audits.outage_revisions, audits.OUTAGE_REVISIONS_SQL),
    "repeated_payloads": (audits.repeated_payloads, audits.REPEATED_PAYLOADS_SQL),
    "grid_backfill_chunks": (ingest.grid_backfill_chunks, ingest.GRID_BACKFILL_CHUNKS_SQL),
    "current_outage_notices": (ingest.current_outage_notices, ingest.CURRENT_OUTAGE_NOTICES_SQL),
    "model_version_retention": (ingest.model_version_retention, ingest.MODEL_VERSION_RETENTION_SQL),
    "training_profile": (training_data.training_profile, training_data.TRAINING_PROFILE_SQL),
    "chronological_split": (training_data.chronological_split, training_data.CHRONOLOGICAL_SPLIT_SQL),
    "cv_folds": (training_data.cv_folds, training_data.CV_FOLDS_SQL),
    "standardise_inputs": (training_data.standardise_inputs, training_data.STANDARDISE_INPUTS_SQL),
    "lstm_sequences": (training_data.lstm_sequences, training_data.LSTM_SEQUENCES_SQL),
    "lstm_scoring_context": (training_data.lstm_scoring_context, training_data.LSTM_SCORING_CONTEXT_SQL),
    "grid_refetch_plan": (ingest.grid_refetch_plan, ingest.GRID_REFETCH_PLAN_SQL),
    "feed_counts": (feeds.batch_feed_counts, feeds.FEED_COUNTS_SQL),
    "quarantine_weather_payloads": (ingest.quarantine_weather_payloads, ingest.QUARANTINE_WEATHER_PAYLOADS_SQL),
    "weather_hourly_rows": (ingest.weather_hourly_rows, ingest.WEATHER_HOURLY_ROWS_SQL),
    "payload_daily_weather": (ingest.payload_daily_weather, ingest.PAYLOAD_DAILY_WEATHER_SQL),
    "quarantine_grid_payloads": (ingest.quarantine_grid_payloads, ingest.QUARANTINE_GRID_PAYLOADS_SQL),
    "backfill_grid_observations": (ingest.backfill_grid_observations, ingest.BACKFILL_GRID_OBSERVATIONS_SQL),
    "grid_reconciliation": (ingest.grid_reconciliation, ingest.GRID_RECONCILIATION_SQL),
    "backfill_weather_observed": (ingest.backfill_weather_observed, ingest.BACKFILL_WEATHER_OBSERVED_SQL),
    "weather_reconciliation": (ingest.weather_reconciliation, ingest.WEATHER_RECONCILIATION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, data_dir("sf0.01")), sql, data_dir("sf0.01"))


@pytest.mark.parametrize("name", ["daily_features", "top_outages", "observation_revisions", "current_outage_notices",
                                  "outage_revisions", "latest_model_evaluation", "grid_gaps", "station_coverage",
                                  "quarantine_grid_payloads", "backfill_grid_observations", "payload_daily_weather"])
def test_matches_reference_sql_on_odd_rows(spark, name):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    job, sql = CASES[name]
    assert_matches_sql(job(spark, odd), sql, odd)
