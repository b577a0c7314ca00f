"""Allow and block rules for the URLs of web pages.

A rule names a host, which stands for its subdomains too, and the beginning of a path.
A URL is written in every way a rule could name it: ends of its host joined with
beginnings of its path.  These expressions meet the rules by a short prefix of their digest,
the full digest confirms a meeting, and the most specific rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

#: Host, start of the path, verdict.
PAGE_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]

#: The verdicts of ``PAGE_RULES`` in DuckDB SQL, trying each rule on each page.
PAGE_VERDICTS_SQL = r"""
WITH split AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)([^?#]*)', 1), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)([^?#]*)', 2), '') AS path
    FROM pages
), rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), best AS (
    SELECT page_id, max(struct_pack(n := length(rule_host || rule_path), rule := rule_host || rule_path, verdict := verdict)) AS best
    FROM split JOIN rules ON ('.' || host) LIKE ('%.' || rule_host) AND starts_with(path, rule_path)
    GROUP BY page_id
)
SELECT page_id, host, path, best.rule AS rule, coalesce(best.verdict, 'allow') AS verdict
FROM split LEFT JOIN best USING (page_id)
"""


def url_host(url: Column | str) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; empty without a ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column | str) -> Column:
    """What follows the host, up to the next ? or #; empty without a ://."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_SHORT_BYTES = 4


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def url_rule_list(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules (host, path, verdict) as a table; a long list is better kept as a table of its own."""
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict``, one row per row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict (allow or block).  A rule fits a URL whose host is the rule's or ends
    in a dot and the rule's, and whose path starts with the rule's.  Of several
    the longest decides, then the one with the longer host, then block before allow.  ``rule`` is its host
    and path; it is null where none fits, and ``verdict`` is then ``default``.

    A null URL or one without :// has an empty host and path and fits no rule.  Rules with a null or
    empty host fit nothing, and a null path counts as empty.  Each different URL is judged once, however many pages have it.
    """
    rules = rules.select(F.col("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("rule_verdict")).filter("rule_host != ''")
    rules = rules.select("*", F.size(F.split("rule_host", r"\.", -1)).alias("labels"), F.length("rule_path").alias("length"))
    # A URL gives one expression for each combination of host labels and path length that rules have.
    shapes = rules.agg(F.collect_set(F.struct("labels", "length"))).scalar()
    listed = rules.withColumn("digest", _digest(F.concat("rule_host", "rule_path"))).select(
        F.substring("digest", 1, _SHORT_BYTES).alias("short"),
        F.col("digest").alias("rule_digest"),
        F.struct((F.length("rule_host") + F.col("length")).alias("size"), F.length("rule_host").alias("host_size"), (F.col("rule_verdict") == BLOCK).alias("blocks"), F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict")).alias("found"),
    )
    split = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    urls = split.select("host", "path").filter("host != ''").distinct().select("*", (F.length("host") - F.length(F.replace("host", F.lit("."))) + 1).alias("labels"), shapes.alias("shapes"))
    fitting = F.filter("shapes", lambda s: (s["labels"] <= F.col("labels")) & (s["length"] <= F.length("path")))
    expressions = urls.select("host", "path", F.explode(fitting).alias("shape")).select(
        "host", "path", _digest(F.expr("concat(substring_index(host, '.', -shape.labels), left(path, shape.length))")).alias("digest")
    )
    met = expressions.withColumn("short", F.substring("digest", 1, _SHORT_BYTES)).join(listed, "short").filter("digest = rule_digest")
    best = met.groupBy("host", "path").agg(F.max("found").alias("found"))
    return split.join(best, ["host", "path"], "left").select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of ``PAGE_RULES`` on every page."""
    return judge_urls(read_table(spark, folder, "pages"), url_rule_list(spark, PAGE_RULES))
