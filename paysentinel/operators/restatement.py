"""Restate published gateway metrics with the payments that arrived too late for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentinel.functions.contracts import INVALID, LATE
from paysentinel.operators.metrics import FIVE_MINUTES, METRIC_COLUMNS, finish_measures, partial_measures, window_bounds
from paysentinel.operators.snapshot import GATEWAY_KEY, newest_version


def restated_windows(routed: DataFrame, seconds: int = FIVE_MINUTES) -> DataFrame:
    """Metrics over on-time and late payments for each window and gateway with a late one, beside the published figures.

    The totals are taken from the payments themselves, not added to earlier
    figures, so restating again gives the same result.  One partial aggregate serves both sets.
    """
    late = F.col("route") == LATE
    valid = routed.filter(F.col("route") != INVALID)
    framed = valid.select(*window_bounds(F.col("event_timestamp"), seconds), "gateway", "status", "amount", late.alias("late"))
    sums = framed.groupBy("window_start", "window_end", "gateway").agg(
        F.count_if("late").alias("late_payments"), F.count_if(~F.col("late") & (F.col("status") == "failure")).alias("published_failures"), *partial_measures()
    )
    published = F.col("total_payments") - F.col("late_payments")
    return sums.filter("late_payments > 0").select(
        "window_start",
        "window_end",
        "gateway",
        "late_payments",
        published.alias("published_payments"),
        F.try_divide(F.col("published_failures").cast("double"), published.cast("double")).alias("published_failure_rate"),
        *finish_measures(),
    )


def new_versions(restated: DataFrame, changelog: DataFrame) -> DataFrame:
    """The rows to append to ``changelog`` so that its newest versions are the ``restated`` ones.

    Windows whose newest version already has these figures are left out, so a second run
    appends nothing.  A new version is stamped now, or just after the version
    it replaces where that was loaded later.
    """
    newest = newest_version(changelog, GATEWAY_KEY).select(
        *[F.col(k).alias(f"_{k}") for k in GATEWAY_KEY], F.struct(*METRIC_COLUMNS).alias("_shown"), F.col("_loaded_at").alias("_last"), F.col("batch_id").alias("_batch")
    )
    same_key = (F.col("window_start") == F.col("_window_start")) & F.col("gateway").eqNullSafe(F.col("_gateway"))
    changed = restated.join(newest, same_key, "left").filter(~F.struct(*METRIC_COLUMNS).eqNullSafe(F.col("_shown")))
    after_last = F.timestamp_micros(F.unix_micros("_last") + F.lit(1))
    stamped = changed.withColumns({"_loaded_at": F.greatest(F.current_timestamp(), after_last), "batch_id": F.coalesce(F.col("_batch") + 1, F.lit(0)).cast("long")})
    return stamped.select(*changelog.columns)
