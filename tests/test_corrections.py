"""Correction jobs leave every output as it was when they run again, and cope with orders that hold many payments."""

import datetime as dt
import random

import pytest

from paysentinel.operators import attempts, charges, compaction, replay, restatement, snapshot
from paysentinel.operators.decode import decode_payments
from paysentinel.operators.routing import dead_letters, on_time, with_route
from paysentinel.plans.corrections import apply_replay, compact_changelogs, restate_changelog
from paysentinel.plans.monitor_jobs import upsert
from paysentinel.sources.generations import publish_generation, read_generation
from tests.rows import BASE_TIME, UTC, iso, messages, payment


def files_under(folder):
    return {p: p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def routed_payments(spark):
    late = BASE_TIME + dt.timedelta(minutes=10)
    records = [(payment(event_id="a"), BASE_TIME), (payment(event_id="b", status="failure"), late), (payment(event_id="c", gateway="paypal"), late)]
    return with_route(decode_payments(messages(spark, records)))


def test_restating_twice_appends_once(spark, tmp_path):
    log = str(tmp_path / "log")
    routed = routed_payments(spark)
    published = spark.createDataFrame(
        [("stripe", 1, 1, 0, 42.5, 42.5, 0.0, BASE_TIME.replace(minute=10, second=0, microsecond=0), BASE_TIME.replace(minute=15, second=0, microsecond=0), dt.datetime(2090, 1, 1, tzinfo=UTC), 7)],
        "gateway string, total_payments long, successful_payments long, failed_payments long, total_amount double, avg_amount double, failure_rate double, window_start timestamp, window_end timestamp, _loaded_at timestamp, batch_id long",
    )
    published.write.parquet(log)
    restated = restatement.restated_windows(routed)
    found = {r.gateway: (r.late_payments, r.published_payments, r.published_failure_rate, r.total_payments, r.failure_rate) for r in restated.collect()}
    assert found == {"stripe": (1, 1, 0.0, 2, 0.5), "paypal": (1, 0, None, 1, 0.0)}
    for _ in range(2):
        restate_changelog(restated, log)
        assert spark.read.parquet(log).count() == 3
    newest = {r.gateway: (r.total_payments, r.batch_id) for r in snapshot.newest_version(spark.read.parquet(log), snapshot.GATEWAY_KEY).collect()}
    assert newest == {"stripe": (2, 8), "paypal": (1, 0)}


def test_replaying_twice_adds_once(spark, tmp_path):
    late = BASE_TIME + dt.timedelta(hours=1)
    amounts = ["12.505", "1e3", "-7", "1,5", " 12", "12\n", "NaN", "", "01", "1e30", 12, None]
    records = [(payment(event_id=str(i), amount=a), BASE_TIME) for i, a in enumerate(amounts)]
    records += [(payment(event_id="late", amount="3"), late), (payment(event_id="no order", amount="3", order_id=None), BASE_TIME)]
    routed = with_route(decode_payments(messages(spark, records)))
    archive, again = str(tmp_path / "archive"), str(tmp_path / "dead")
    on_time(routed).selectExpr("*", "date'2024-01-01' AS event_date").write.partitionBy("event_date").parquet(archive)
    for _ in range(2):
        found = {r.event_id: (float(r.amount), r.route) for r in apply_replay(dead_letters(routed), archive, again).collect()}
        assert found == {"0": (12.51, "on_time"), "1": (1000.0, "on_time"), "2": (-7.0, "on_time"), "late": (3.0, "late_arrival"), "no order": (3.0, "invalid_schema")}
        assert sorted(r.event_id for r in spark.read.parquet(archive).collect()) == ["0", "1", "10", "2"]
        assert sorted(r.reason for r in spark.read.parquet(again).collect()) == ["invalid_schema", "late_arrival"]
    assert replay.replay_rejected(dead_letters(routed).limit(0)).count() == 0


def changelog_rows(spark, seed=5):
    rng = random.Random(seed)
    rows = []
    for window in range(4):
        for key in ("a", "b", None):
            for load in range(rng.randrange(1, 7)):
                start = dt.datetime(2024, 1, 1 + window, tzinfo=UTC)
                rows.append((start, key, rng.randrange(1, 3), start + dt.timedelta(minutes=load // 2), load))
    return spark.createDataFrame(rows + rows[:5], "window_start timestamp, reason string, event_count long, _loaded_at timestamp, batch_id long")


def test_compaction_keeps_every_past_view(spark):
    log = changelog_rows(spark)
    compacted = compaction.without_unchanged_versions(log, snapshot.DEAD_LETTER_KEY)
    shown = ["window_start", "reason", "event_count"]
    assert compacted.count() < log.distinct().count()
    assert sorted(map(tuple, compaction.without_unchanged_versions(compacted, snapshot.DEAD_LETTER_KEY).collect()), key=repr) == sorted(map(tuple, compacted.collect()), key=repr)
    for (loaded,) in log.select("_loaded_at").distinct().collect():
        then = [snapshot.newest_version(t.filter(t["_loaded_at"] <= loaded), snapshot.DEAD_LETTER_KEY).select(*shown).collect() for t in (log, compacted)]
        assert sorted(map(tuple, then[0]), key=repr) == sorted(map(tuple, then[1]), key=repr)


def test_failed_compaction_leaves_the_old_table(spark, tmp_path):
    log, root = changelog_rows(spark), str(tmp_path)
    compact_changelogs(log.withColumnRenamed("reason", "gateway"), log, root)
    before = read_generation(spark, f"{root}/gateway_metric_log").count()
    with pytest.raises(Exception, match="broken"):
        publish_generation(log.selectExpr("*", "raise_error('broken') AS x"), f"{root}/gateway_metric_log")
    assert read_generation(spark, f"{root}/gateway_metric_log").count() == before
    publish_generation(log.limit(1), f"{root}/gateway_metric_log")
    assert read_generation(spark, f"{root}/gateway_metric_log").count() == 1
    with pytest.raises(FileNotFoundError):
        read_generation(spark, f"{root}/none")


def test_upsert_leaves_files_of_other_days(spark, tmp_path):
    log, target = changelog_rows(spark), tmp_path / "snapshot"
    upsert(log, snapshot.DEAD_LETTER_KEY, str(target))
    before = files_under(target)
    later = log.filter("day(window_start) = 2").selectExpr("window_start", "reason", "event_count + 10 AS event_count", "timestamp'2030-01-01' AS _loaded_at", "batch_id")
    upsert(later, snapshot.DEAD_LETTER_KEY, str(target))
    after = files_under(target)
    kept = [p for p in before if "window_day=2024-01-02" not in str(p)]
    assert len(kept) >= 3 and all(after.get(p) == before[p] for p in kept)
    found = spark.read.parquet(str(target)).drop("window_day")
    expected = snapshot.newest_version(log.unionByName(later), snapshot.DEAD_LETTER_KEY)
    assert sorted(map(tuple, found.select(*log.columns).collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_next_attempt_of_an_order_with_a_tenth_of_all_payments(spark):
    rng = random.Random(1)
    rows = [(f"o{rng.randrange(90)}" if i % 10 else "hot", f"e{i}", BASE_TIME + dt.timedelta(seconds=rng.randrange(3000) // 7 * 7), rng.choice("abc"), rng.choice(["success", "failure", "timeout", "Failure"]), rng.choice([None, "x"])) for i in range(3000)]
    payments = spark.createDataFrame(rows, "order_id string, event_id string, event_timestamp timestamp, gateway string, status string, failure_reason string")
    expected = {}
    for order in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == order), key=lambda r: (r[2], r[1]))
        for this, after in zip(own, [*own[1:], None]):
            if this[4] in ("failure", "timeout"):
                counts = expected.setdefault((this[3], this[5], after and after[3]), [0, 0])
                counts[0] += 1
                counts[1] += bool(after) and after[4] == "success"
    found = attempts.retry_recovery(payments).collect()
    assert {(r.gateway, r.failure_reason, r.next_gateway): [r.attempts, r.recovered] for r in found} == expected
    largest = attempts.with_next_attempt(payments, []).count()
    assert largest == len(rows)


def test_charges_beyond_the_first(spark):
    t = [BASE_TIME + dt.timedelta(seconds=s) for s in range(6)]
    made = [
        payment(event_id="b", event_timestamp=iso(t[1])),
        payment(event_id="a", event_timestamp=iso(t[1])),
        payment(event_id="c", event_timestamp=iso(t[0]), status="failure"),
        payment(event_id="d", event_timestamp=iso(t[3]), gateway="paypal", amount=5),
        payment(event_id="e", event_timestamp=iso(t[3]), amount=0),
        payment(event_id="d", event_timestamp=iso(t[3])),
        payment(event_id="f", order_id="o2"),
    ]
    routed = with_route(decode_payments(messages(spark, [(p, t[5]) for p in made])))
    charged = charges.charges(routed)
    assert sorted((r.event_id, r.first_event_id, float(r.amount)) for r in charges.double_charges(charged).collect()) == [("b", "a", 42.5), ("d", "a", 5.0)]
    owed = {r.gateway: (r.charges, float(r.gross_amount), r.refunds, float(r.net_amount)) for r in charges.expected_settlement(charged).collect()}
    assert owed == {"stripe": (3, 127.5, 1, 85.0), "paypal": (1, 5.0, 1, 0.0)}
