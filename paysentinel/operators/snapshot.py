"""Reduce metric changelogs to snapshots and dashboard series.

A changelog holds several cumulative versions of each key.  The newest
version has the greatest ``_loaded_at`` and, among equal stamps, the greatest
``batch_id`` (``batch_id`` alone restarts after a redeployment).  Versions are
never added together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentinel.functions.contracts import DEAD_LETTER_REASONS, KNOWN_GATEWAYS

GATEWAY_KEY = ["window_start", "gateway"]
DEAD_LETTER_KEY = ["window_start", "reason"]
VERSION_ORDER = ["_loaded_at", "batch_id"]
LOOKBACK = dt.timedelta(minutes=30)


def newest_version(changelog: DataFrame, key: list[str]) -> DataFrame:
    """One row per key: the version with the greatest (_loaded_at, batch_id), columns unchanged.

    ``max(struct(...))`` is a partial aggregate, so identical repeated rows
    collapse and no key is ever gathered whole into one task.
    """
    rest = [c for c in changelog.columns if c not in key and c not in VERSION_ORDER]
    return (
        changelog.groupBy(*key)
        .agg(F.max(F.struct(*VERSION_ORDER, *rest)).alias("_v"))
        .select(*[F.col(c) if c in key else F.col(f"_v.{c}").alias(c) for c in changelog.columns])
    )


def default_as_of(changelog: DataFrame) -> Column:
    """The greatest ``_loaded_at`` of the table, as a scalar subquery."""
    return changelog.agg(F.max("_loaded_at")).scalar()


def lookback(changelog: DataFrame, as_of=None, window: dt.timedelta = LOOKBACK) -> DataFrame:
    """Rows of windows starting at or after ``as_of - window``; no upper bound, no filter on load time."""
    anchor = default_as_of(changelog) if as_of is None else F.lit(as_of).cast("timestamp")
    cutoff = F.timestamp_micros(F.unix_micros(anchor) - F.lit(int(window.total_seconds() * 1_000_000)))
    return changelog.filter(F.col("window_start") >= cutoff)


def series(
    changelog: DataFrame,
    key: str,
    measure: str,
    values: tuple[str, ...],
    as_of=None,
    window: dt.timedelta = LOOKBACK,
) -> DataFrame:
    """Dashboard series: one row per recent window_start, one column per listed key value.

    The lookback is applied before ranking (safe: window_start is part of the
    ranking key).  The pivot is a conditional ``max`` per value in a single
    aggregate; a missing cell is null, and a window holding only unlisted
    values still gets its row.
    """
    recent = lookback(changelog, as_of, window)
    latest = newest_version(recent.select("window_start", key, measure, *VERSION_ORDER), ["window_start", key])
    cells = [F.max(F.when(F.col(key) == F.lit(v), F.col(measure))).alias(v) for v in values]
    return latest.groupBy("window_start").agg(*cells).orderBy("window_start")


def gateway_series(changelog: DataFrame, measure: str, as_of=None, gateways=KNOWN_GATEWAYS) -> DataFrame:
    return series(changelog, "gateway", measure, tuple(gateways), as_of)


def dead_letter_series(changelog: DataFrame, as_of=None, reasons=DEAD_LETTER_REASONS) -> DataFrame:
    return series(changelog, "reason", "event_count", tuple(reasons), as_of)


def merge_into_snapshot(snapshot: DataFrame | None, changes: DataFrame, key: list[str]) -> DataFrame:
    """Upsert ``changes`` into a keyed snapshot: a row is replaced only by a newer version.

    Taking the newest version of the union is commutative, associative and
    idempotent, so any split of the changelog into batches, in any order,
    applied any number of times, yields the same snapshot.
    """
    combined = changes if snapshot is None else snapshot.unionByName(changes)
    return newest_version(combined, key)
