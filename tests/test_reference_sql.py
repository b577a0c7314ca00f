"""Every batch query equals its DuckDB reference SQL on the landed tables."""

import pytest

from paysentinel.plans import charges, corrections, facts, losses, metrics, monitor_jobs, orders, payments, reference_sql as ref, reports, serving, streams
from tests.compare import assert_same_rows

CASES = {
    "payments_decoded": (payments.decoded, ref.PAYMENTS_DECODED_SQL),
    "payment_routes": (payments.payment_routes, ref.PAYMENT_ROUTES_SQL),
    "payments_valid": (payments.payments_valid, ref.PAYMENTS_VALID_SQL),
    "payments_invalid": (payments.payments_invalid, ref.PAYMENTS_INVALID_SQL),
    "payments_on_time": (payments.payments_on_time, ref.PAYMENTS_ON_TIME_SQL),
    "payments_late": (payments.payments_late, ref.PAYMENTS_LATE_SQL),
    "dead_letters": (payments.dead_letters, ref.DEAD_LETTERS_SQL),
    "payments_deduplicated": (payments.payments_deduplicated, ref.PAYMENTS_DEDUPLICATED_SQL),
    "orders_decoded": (orders.orders_decoded, ref.ORDERS_DECODED_SQL),
    "gateway_metrics_5min": (metrics.gateway_metrics_5min, ref.GATEWAY_METRICS_5MIN_SQL),
    "gateway_metrics_hourly": (metrics.gateway_metrics_hourly, ref.GATEWAY_METRICS_HOURLY_SQL),
    "gateway_metrics_sliding": (metrics.gateway_metrics_sliding, ref.GATEWAY_METRICS_SLIDING_SQL),
    "gateway_currency_metrics_5min": (metrics.gateway_currency_metrics_5min, ref.GATEWAY_CURRENCY_METRICS_5MIN_SQL),
    "dead_letter_metrics_5min": (metrics.dead_letter_metrics_5min, ref.DEAD_LETTER_METRICS_5MIN_SQL),
    "gateway_metrics_changelog": (metrics.gateway_metrics_changelog, ref.GATEWAY_METRICS_CHANGELOG_SQL),
    "dead_letter_metrics_changelog": (metrics.dead_letter_metrics_changelog, ref.DEAD_LETTER_METRICS_CHANGELOG_SQL),
    "gateway_metrics_latest": (serving.gateway_metrics_latest, ref.GATEWAY_METRICS_LATEST_SQL),
    "dead_letter_metrics_latest": (serving.dead_letter_metrics_latest, ref.DEAD_LETTER_METRICS_LATEST_SQL),
    "metrics_lookback": (serving.metrics_lookback, ref.METRICS_LOOKBACK_SQL),
    "series_failure_rate": (serving.series_failure_rate, ref.SERIES_FAILURE_RATE_SQL),
    "series_amount": (serving.series_amount, ref.SERIES_AMOUNT_SQL),
    "series_payments": (serving.series_payments, ref.SERIES_PAYMENTS_SQL),
    "series_dead_letters": (serving.series_dead_letters, ref.SERIES_DEAD_LETTERS_SQL),
    "failure_bands": (serving.failure_bands, ref.FAILURE_BANDS_SQL),
    "failure_alerts": (serving.failure_alerts, ref.FAILURE_ALERTS_SQL),
    "failure_episodes": (serving.failure_episodes, ref.FAILURE_EPISODES_SQL),
    "failure_rate_zscore": (serving.failure_rate_zscore, ref.FAILURE_RATE_ZSCORE_SQL),
    "failure_rate_ewma": (serving.failure_rate_ewma, ref.FAILURE_RATE_EWMA_SQL),
    "failure_rate_cusum": (serving.failure_rate_cusum, ref.FAILURE_RATE_CUSUM_SQL),
    "order_reconciliation": (orders.order_reconciliation, ref.ORDER_RECONCILIATION_SQL),
    "reconciliation_summary": (orders.reconciliation_summary, ref.RECONCILIATION_SUMMARY_SQL),
    "order_payment_latency": (orders.order_payment_latency, ref.ORDER_PAYMENT_LATENCY_SQL),
    "customer_payment_summary": (orders.customer_payment_summary, ref.CUSTOMER_PAYMENT_SUMMARY_SQL),
    "top_customers": (orders.top_customers, ref.TOP_CUSTOMERS_SQL),
    "duplicate_deliveries": (reports.duplicate_deliveries, ref.DUPLICATE_DELIVERIES_SQL),
    "top_retry_orders": (reports.top_retry_orders, ref.TOP_RETRY_ORDERS_SQL),
    "order_attempt_history": (reports.order_attempt_history, ref.ORDER_ATTEMPT_HISTORY_SQL),
    "invalid_cause_breakdown": (reports.invalid_cause_breakdown, ref.INVALID_CAUSE_BREAKDOWN_SQL),
    "unexpected_payload_keys": (reports.unexpected_payload_keys, ref.UNEXPECTED_PAYLOAD_KEYS_SQL),
    "unknown_value_report": (reports.unknown_value_report, ref.UNKNOWN_VALUE_REPORT_SQL),
    "future_dated_payments": (reports.future_dated_payments, ref.FUTURE_DATED_PAYMENTS_SQL),
    "payment_id_reuse": (reports.payment_id_reuse, ref.PAYMENT_ID_REUSE_SQL),
    "partition_lateness": (reports.partition_lateness, ref.PARTITION_LATENESS_SQL),
    "rejection_rate_5min": (reports.rejection_rate_5min, ref.REJECTION_RATE_5MIN_SQL),
    "failure_reason_breakdown": (reports.failure_reason_breakdown, ref.FAILURE_REASON_BREAKDOWN_SQL),
    "gateway_volume_share": (reports.gateway_volume_share, ref.GATEWAY_VOLUME_SHARE_SQL),
    "gateway_silence_windows": (reports.gateway_silence_windows, ref.GATEWAY_SILENCE_WINDOWS_SQL),
    "gateway_daily_summary": (reports.gateway_daily_summary, ref.GATEWAY_DAILY_SUMMARY_SQL),
    "payment_attempt_sessions": (reports.payment_attempt_sessions, ref.PAYMENT_ATTEMPT_SESSIONS_SQL),
    "incident_alert_lead": (reports.incident_alert_lead, ref.INCIDENT_ALERT_LEAD_SQL),
    "alert_incident_match": (reports.alert_incident_match, ref.ALERT_INCIDENT_MATCH_SQL),
    "gateway_incident_impact": (reports.gateway_incident_impact, ref.GATEWAY_INCIDENT_IMPACT_SQL),
    "gateway_failover_shift": (reports.gateway_failover_shift, ref.GATEWAY_FAILOVER_SHIFT_SQL),
    "route_conservation": (monitor_jobs.route_conservation, ref.ROUTE_CONSERVATION_SQL),
    "payment_monitor_backfill": (monitor_jobs.payment_monitor_backfill, ref.PAYMENT_MONITOR_BACKFILL_SQL),
    "metrics_snapshot_upsert": (monitor_jobs.metrics_snapshot_upsert, ref.METRICS_SNAPSHOT_UPSERT_SQL),
    "double_charges": (charges.double_charges, ref.DOUBLE_CHARGES_SQL),
    "expected_settlement": (charges.expected_settlement, ref.EXPECTED_SETTLEMENT_SQL),
    "retry_recovery": (charges.retry_recovery, ref.RETRY_RECOVERY_SQL),
    "payment_archive_compaction": (streams.payment_archive_compaction, ref.PAYMENT_ARCHIVE_COMPACTION_SQL),
    "payment_facts": (facts.payment_facts, ref.PAYMENT_FACTS_SQL),
    "incident_revenue_loss": (losses.incident_revenue_loss, ref.INCIDENT_REVENUE_LOSS_SQL),
    "gateway_sales_shortfall": (losses.gateway_sales_shortfall, ref.GATEWAY_SALES_SHORTFALL_SQL),
    "alert_triage": (losses.alert_triage, ref.ALERT_TRIAGE_SQL),
    "late_payment_restatement": (corrections.late_payment_restatement, ref.LATE_PAYMENT_RESTATEMENT_SQL),
    "dead_letter_replay": (corrections.dead_letter_replay, ref.DEAD_LETTER_REPLAY_SQL),
    "metric_changelog_compaction": (corrections.metric_changelog_compaction, ref.METRIC_CHANGELOG_COMPACTION_SQL),
    "metrics_warehouse_stream": (streams.metrics_warehouse_stream, ref.METRICS_WAREHOUSE_STREAM_SQL),
    "dead_letter_snapshot_upsert": (monitor_jobs.dead_letter_snapshot_upsert, ref.DEAD_LETTER_SNAPSHOT_UPSERT_SQL),
}

ORDERED = {"series_failure_rate", "series_amount", "series_payments", "series_dead_letters", "top_customers", "top_retry_orders"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, sf001), sf001, sql, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    """The copy of the tables with nulls, repeated rows and repeated keys."""
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, odd_dir), odd_dir, sql, ordered=name in ORDERED)
