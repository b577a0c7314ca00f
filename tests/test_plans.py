"""Physical plans of the core reports stay JVM-side, join on keys, and parse each payload once."""

import pytest

from paysentinel.plans import metrics, orders, payments, reports, serving

CORE = {
    "payments_decoded": payments.decoded,
    "payment_routes": payments.payment_routes,
    "dead_letter_envelope": payments.dead_letter_envelope,
    "payments_deduplicated": payments.payments_deduplicated,
    "gateway_metrics_5min": metrics.gateway_metrics_5min,
    "gateway_metrics_sliding": metrics.gateway_metrics_sliding,
    "gateway_metrics_changelog": metrics.gateway_metrics_changelog,
    "dead_letter_metrics_5min": metrics.dead_letter_metrics_5min,
    "gateway_metrics_latest": serving.gateway_metrics_latest,
    "series_failure_rate": serving.series_failure_rate,
    "failure_alerts": serving.failure_alerts,
    "order_reconciliation": orders.order_reconciliation,
    "customer_payment_summary": orders.customer_payment_summary,
    "duplicate_deliveries": reports.duplicate_deliveries,
    "payment_attempt_sessions": reports.payment_attempt_sessions,
    "gateway_incident_impact": reports.gateway_incident_impact,
    "gateway_failover_shift": reports.gateway_failover_shift,
}

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(CORE))
def test_core_plans_have_no_python_or_nested_loops(spark, sf0001, name):
    plan = _plan(CORE[name](spark, sf0001))
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


def test_the_payload_is_parsed_once_per_record(spark, sf0001):
    plan = _plan(payments.payments_on_time(spark, sf0001))
    assert plan.count("from_json(") == 1


def test_metric_aggregates_reduce_before_the_shuffle(spark, sf0001):
    plan = _plan(metrics.gateway_metrics_5min(spark, sf0001))
    assert "partial_count" in plan and "partial_sum" in plan


def test_scans_read_only_the_needed_columns(spark, sf0001):
    plan = _plan(metrics.gateway_metrics_5min(spark, sf0001))
    assert "struct<value:binary,ingest_ts:timestamp>" in plan
