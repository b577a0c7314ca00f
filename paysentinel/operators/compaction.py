"""Compact metric changelogs: drop versions that show what the version before them showed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentinel.operators.snapshot import VERSION_ORDER


def without_unchanged_versions(changelog: DataFrame, key: list[str]) -> DataFrame:
    """The first version of every key, and each one that differs from the version just before it.

    Versions go by _loaded_at, then batch_id; identical rows are one version.  Whatever instant one looks back to, the
    newest version of a key loaded by then shows the same figures as before.  A window
    holds the versions of one key only: a few per minute that the window stayed open.
    """
    shown = F.struct(*[c for c in changelog.columns if c not in key and c not in VERSION_ORDER])
    versions = Window.partitionBy(*key).orderBy(*VERSION_ORDER, "_shown")
    compared = changelog.distinct().withColumn("_shown", shown).withColumn("_before", F.lag("_shown").over(versions))
    return compared.filter(F.col("_before").isNull() | (F.col("_shown") != F.col("_before"))).select(*changelog.columns)
