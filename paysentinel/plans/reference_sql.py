"""Reference SQL (DuckDB dialect) stating what the batch queries return.

Each constant is a complete query over the monitor tables registered as
views under their table names.  They restate what each report returns, independently of
the Spark code and are used by the test suite to check the Spark results.
DuckDB's JSON parser rejects the non-standard NaN and Infinity tokens that
Spark accepts, so the payload text is first rewritten to carry them as
strings, which reads them as unreadable amounts just as the Spark decoder does.
"""

from __future__ import annotations

# Decoded payments: one row per record, members read by JSON type.
_DECODED_PAYMENTS_TEMPLATE = r"""
msg AS (
  SELECT kafka_partition, kafka_offset, ingest_ts, decode(value) AS raw_payload FROM payment_messages
), fixed AS (
  SELECT *, regexp_replace(raw_payload, ':\s*(-?Infinity|NaN)(\s*[,}])', ':"\1"\2', 'g') AS jtext FROM msg
), obj AS (
  SELECT *, CASE WHEN json_valid(jtext) AND json_type(jtext) = 'OBJECT' THEN json(jtext) END AS o FROM fixed
), ts_text AS (
  SELECT *, CASE WHEN json_type(o, '$.event_timestamp') = 'VARCHAR' THEN json_extract_string(o, '$.event_timestamp') END AS ts_s
  FROM obj
), decoded AS (
  SELECT kafka_partition, kafka_offset, ingest_ts, raw_payload,
    CASE WHEN json_type(o, '$.event_id') = 'VARCHAR' THEN json_extract_string(o, '$.event_id') END AS event_id,
    CASE WHEN json_type(o, '$.event_type') = 'VARCHAR' THEN json_extract_string(o, '$.event_type') END AS event_type,
    CASE WHEN regexp_full_match(ts_s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
         THEN TRY_CAST(CASE WHEN regexp_matches(ts_s, '(Z|[+-]\d{2}:\d{2})$') THEN ts_s ELSE ts_s || 'Z' END AS TIMESTAMPTZ)
    END AS event_timestamp,
    CASE WHEN json_type(o, '$.payment_id') = 'VARCHAR' THEN json_extract_string(o, '$.payment_id') END AS payment_id,
    CASE WHEN json_type(o, '$.order_id') = 'VARCHAR' THEN json_extract_string(o, '$.order_id') END AS order_id,
    CASE WHEN json_type(o, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(CAST(json_extract(o, '$.amount') AS VARCHAR) AS DECIMAL(18,2)) END AS amount,
    CASE WHEN json_type(o, '$.currency') = 'VARCHAR' THEN json_extract_string(o, '$.currency') END AS currency,
    CASE WHEN json_type(o, '$.gateway') = 'VARCHAR' THEN json_extract_string(o, '$.gateway') END AS gateway,
    CASE WHEN json_type(o, '$.status') = 'VARCHAR' THEN json_extract_string(o, '$.status') END AS status,
    CASE WHEN json_type(o, '$.failure_reason') = 'VARCHAR' THEN json_extract_string(o, '$.failure_reason') END AS failure_reason,
    o
  FROM ts_text
), routed AS (
  SELECT *,
    CASE WHEN event_id IS NULL OR order_id IS NULL OR amount IS NULL OR gateway IS NULL OR status IS NULL
              OR event_timestamp IS NULL{future} THEN 'invalid_schema'
         WHEN event_timestamp < ingest_ts - INTERVAL 120 SECOND THEN 'late_arrival'
         ELSE 'on_time' END AS route
  FROM decoded
), on_time AS (
  SELECT * EXCLUDE (route, o) FROM routed WHERE route = 'on_time'
), dead AS (
  SELECT * EXCLUDE (route, o), route AS reason FROM routed WHERE route <> 'on_time'
), dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, kafka_partition, kafka_offset) AS rn FROM on_time
  ) WHERE rn = 1
)"""

# The batch routing has no limit on future event times; the streaming monitor
# rejects event times more than 2 minutes ahead of arrival.
_DECODED_PAYMENTS = _DECODED_PAYMENTS_TEMPLATE.replace("{future}", "")
_STREAM_DECODED_PAYMENTS = _DECODED_PAYMENTS_TEMPLATE.replace(
    "{future}", " OR event_timestamp > ingest_ts + INTERVAL 2 MINUTE"
)

_DECODED_ORDERS = r"""
omsg AS (
  SELECT kafka_partition, kafka_offset, ingest_ts, decode(value) AS raw_payload FROM order_messages
), ofixed AS (
  SELECT *, regexp_replace(raw_payload, ':\s*(-?Infinity|NaN)(\s*[,}])', ':"\1"\2', 'g') AS jtext FROM omsg
), oobj AS (
  SELECT *, CASE WHEN json_valid(jtext) AND json_type(jtext) = 'OBJECT' THEN json(jtext) END AS o FROM ofixed
), ots AS (
  SELECT *, CASE WHEN json_type(o, '$.event_timestamp') = 'VARCHAR' THEN json_extract_string(o, '$.event_timestamp') END AS ts_s
  FROM oobj
), odec AS (
  SELECT kafka_partition, kafka_offset, ingest_ts, raw_payload,
    CASE WHEN json_type(o, '$.event_id') = 'VARCHAR' THEN json_extract_string(o, '$.event_id') END AS event_id,
    CASE WHEN json_type(o, '$.event_type') = 'VARCHAR' THEN json_extract_string(o, '$.event_type') END AS event_type,
    CASE WHEN regexp_full_match(ts_s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
         THEN TRY_CAST(CASE WHEN regexp_matches(ts_s, '(Z|[+-]\d{2}:\d{2})$') THEN ts_s ELSE ts_s || 'Z' END AS TIMESTAMPTZ)
    END AS event_timestamp,
    CASE WHEN json_type(o, '$.order_id') = 'VARCHAR' THEN json_extract_string(o, '$.order_id') END AS order_id,
    CASE WHEN json_type(o, '$.customer_id') = 'VARCHAR' THEN json_extract_string(o, '$.customer_id') END AS customer_id,
    CASE WHEN json_type(o, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(CAST(json_extract(o, '$.amount') AS VARCHAR) AS DECIMAL(18,2)) END AS amount,
    CASE WHEN json_type(o, '$.currency') = 'VARCHAR' THEN json_extract_string(o, '$.currency') END AS currency,
    CASE WHEN json_type(o, '$.items_count') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(CAST(json_extract(o, '$.items_count') AS VARCHAR) AS INTEGER) END AS items_count
  FROM ots
), orders_decoded AS (
  SELECT *, (event_id IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL
             AND currency IS NOT NULL AND event_timestamp IS NOT NULL) AS valid
  FROM odec
), first_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts, kafka_partition, kafka_offset) AS rn
    FROM orders_decoded WHERE valid
  ) WHERE rn = 1
)"""

_METRICS = """
  count(*) AS total_payments,
  count(*) FILTER (WHERE status = 'success') AS successful_payments,
  count(*) FILTER (WHERE status = 'failure') AS failed_payments,
  CAST(sum(amount) AS DOUBLE) AS total_amount,
  CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount,
  count(*) FILTER (WHERE status = 'failure') / count(*) AS failure_rate"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


_PAY = _with(_DECODED_PAYMENTS)
_PAY_ORD = _with(_DECODED_PAYMENTS, _DECODED_ORDERS)
_ORD = _with(_DECODED_ORDERS)

_DECODED_COLUMNS = """kafka_partition, kafka_offset, ingest_ts, raw_payload, event_id, event_type, event_timestamp,
  payment_id, order_id, amount, currency, gateway, status, failure_reason"""

PAYMENTS_DECODED_SQL = _PAY + f"SELECT {_DECODED_COLUMNS} FROM decoded"

PAYMENT_ROUTES_SQL = _PAY + "SELECT kafka_partition, kafka_offset, ingest_ts, event_timestamp, route FROM routed"

PAYMENTS_VALID_SQL = _PAY + f"SELECT {_DECODED_COLUMNS} FROM routed WHERE route <> 'invalid_schema'"

PAYMENTS_INVALID_SQL = _PAY + f"SELECT {_DECODED_COLUMNS} FROM routed WHERE route = 'invalid_schema'"

PAYMENTS_ON_TIME_SQL = _PAY + f"SELECT {_DECODED_COLUMNS} FROM on_time"

PAYMENTS_LATE_SQL = _PAY + f"SELECT {_DECODED_COLUMNS} FROM routed WHERE route = 'late_arrival'"

DEAD_LETTERS_SQL = _PAY + f"SELECT {_DECODED_COLUMNS}, reason FROM dead"

PAYMENTS_DEDUPLICATED_SQL = _PAY + f"SELECT {_DECODED_COLUMNS} FROM dedup"

ORDERS_DECODED_SQL = _ORD + """SELECT kafka_partition, kafka_offset, ingest_ts, raw_payload, event_id, event_type,
  event_timestamp, order_id, customer_id, amount, currency, items_count, valid FROM orders_decoded"""

GATEWAY_METRICS_5MIN_SQL = _PAY + f"""SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start,
  time_bucket(INTERVAL 5 MINUTE, event_timestamp) + INTERVAL 5 MINUTE AS window_end, gateway, {_METRICS}
FROM on_time GROUP BY 1, 2, 3"""

GATEWAY_METRICS_HOURLY_SQL = _PAY + f"""SELECT time_bucket(INTERVAL 1 HOUR, event_timestamp) AS window_start,
  time_bucket(INTERVAL 1 HOUR, event_timestamp) + INTERVAL 1 HOUR AS window_end, gateway, {_METRICS}
FROM on_time GROUP BY 1, 2, 3"""

GATEWAY_METRICS_SLIDING_SQL = _PAY + f""", spread AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp) - INTERVAL (5 * k) MINUTE AS window_start, *
  FROM on_time, (VALUES (0), (1)) AS t(k)
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, gateway, {_METRICS}
FROM spread GROUP BY 1, 2, 3"""

GATEWAY_CURRENCY_METRICS_5MIN_SQL = _PAY + """SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start,
  gateway, currency, count(*) AS total_payments,
  count(*) FILTER (WHERE status = 'success') AS successful_payments,
  count(*) FILTER (WHERE status = 'failure') AS failed_payments,
  CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount,
  CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount,
  count(*) FILTER (WHERE status = 'failure') / count(*) AS failure_rate
FROM on_time GROUP BY 1, 2, 3"""

DEAD_LETTER_METRICS_5MIN_SQL = _PAY + """SELECT time_bucket(INTERVAL 5 MINUTE, coalesce(event_timestamp, ingest_ts)) AS window_start,
  time_bucket(INTERVAL 5 MINUTE, coalesce(event_timestamp, ingest_ts)) + INTERVAL 5 MINUTE AS window_end,
  reason, count(*) AS event_count
FROM dead GROUP BY 1, 2, 3"""

GATEWAY_METRICS_CHANGELOG_SQL = _PAY + """, pieces AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start, gateway,
         time_bucket(INTERVAL 60 SECOND, ingest_ts) AS bucket,
         count(*) AS n, count(*) FILTER (WHERE status = 'success') AS s,
         count(*) FILTER (WHERE status = 'failure') AS f, sum(amount) AS a
  FROM on_time GROUP BY 1, 2, 3
), cum AS (
  SELECT window_start, gateway, bucket,
    sum(n) OVER w AS n, sum(s) OVER w AS s, sum(f) OVER w AS f, sum(a) OVER w AS a
  FROM pieces WINDOW w AS (PARTITION BY window_start, gateway ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, gateway,
  CAST(n AS BIGINT) AS total_payments, CAST(s AS BIGINT) AS successful_payments, CAST(f AS BIGINT) AS failed_payments,
  CAST(a AS DOUBLE) AS total_amount, CAST(a AS DOUBLE) / n AS avg_amount, f / n AS failure_rate,
  bucket + INTERVAL 60 SECOND AS _loaded_at,
  CAST(epoch(bucket + INTERVAL 60 SECOND) // 60 AS BIGINT) AS batch_id
FROM cum"""

DEAD_LETTER_METRICS_CHANGELOG_SQL = _PAY + """, pieces AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, coalesce(event_timestamp, ingest_ts)) AS window_start, reason,
         time_bucket(INTERVAL 60 SECOND, ingest_ts) AS bucket, count(*) AS n
  FROM dead GROUP BY 1, 2, 3
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, reason,
  CAST(sum(n) OVER (PARTITION BY window_start, reason ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS event_count,
  bucket + INTERVAL 60 SECOND AS _loaded_at,
  CAST(epoch(bucket + INTERVAL 60 SECOND) // 60 AS BIGINT) AS batch_id
FROM pieces"""

_LATEST_GATEWAY = """latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start, gateway ORDER BY _loaded_at DESC, batch_id DESC) AS rn
    FROM gateway_metric_log
  ) WHERE rn = 1
)"""

_LATEST_DEAD = """dlatest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start, reason ORDER BY _loaded_at DESC, batch_id DESC) AS rn
    FROM dead_letter_metric_log
  ) WHERE rn = 1
)"""

GATEWAY_METRICS_LATEST_SQL = _with(_LATEST_GATEWAY) + """SELECT window_start, window_end, gateway, total_payments,
  successful_payments, failed_payments, total_amount, avg_amount, failure_rate, _loaded_at, batch_id FROM latest"""

DEAD_LETTER_METRICS_LATEST_SQL = _with(_LATEST_DEAD) + """SELECT window_start, window_end, reason, event_count,
  _loaded_at, batch_id FROM dlatest"""

METRICS_LOOKBACK_SQL = """SELECT gateway, total_payments, successful_payments, failed_payments, total_amount, avg_amount,
  failure_rate, window_start, window_end, _loaded_at, batch_id
FROM gateway_metric_log
WHERE window_start >= (SELECT max(_loaded_at) FROM gateway_metric_log) - INTERVAL 30 MINUTE"""


def _gateway_series_sql(measure: str) -> str:
    return f"""WITH recent AS (
  SELECT * FROM gateway_metric_log
  WHERE window_start >= (SELECT max(_loaded_at) FROM gateway_metric_log) - INTERVAL 30 MINUTE
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start, gateway ORDER BY _loaded_at DESC, batch_id DESC) AS rn FROM recent
)
SELECT window_start,
  max(CASE WHEN gateway = 'stripe' THEN {measure} END) AS stripe,
  max(CASE WHEN gateway = 'paypal' THEN {measure} END) AS paypal,
  max(CASE WHEN gateway = 'mercadopago' THEN {measure} END) AS mercadopago
FROM ranked WHERE rn = 1 GROUP BY window_start ORDER BY window_start"""


SERIES_FAILURE_RATE_SQL = _gateway_series_sql("failure_rate")
SERIES_AMOUNT_SQL = _gateway_series_sql("total_amount")
SERIES_PAYMENTS_SQL = _gateway_series_sql("total_payments")

SERIES_DEAD_LETTERS_SQL = """WITH recent AS (
  SELECT * FROM dead_letter_metric_log
  WHERE window_start >= (SELECT max(_loaded_at) FROM dead_letter_metric_log) - INTERVAL 30 MINUTE
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start, reason ORDER BY _loaded_at DESC, batch_id DESC) AS rn FROM recent
)
SELECT window_start,
  max(CASE WHEN reason = 'invalid_schema' THEN event_count END) AS invalid_schema,
  max(CASE WHEN reason = 'late_arrival' THEN event_count END) AS late_arrival
FROM ranked WHERE rn = 1 GROUP BY window_start ORDER BY window_start"""

_BANDS = """bands AS (
  SELECT window_start, window_end, gateway, total_payments, failed_payments, failure_rate,
    CASE WHEN failure_rate >= 0.5 THEN 'critical' WHEN failure_rate >= 0.3 THEN 'warning' ELSE 'ok' END AS band
  FROM latest
)"""

_ALERTS = """alerts AS (
  SELECT * FROM bands WHERE failure_rate >= 0.3 AND total_payments >= 1
)"""

FAILURE_BANDS_SQL = _with(_LATEST_GATEWAY, _BANDS) + "SELECT * FROM bands"

FAILURE_ALERTS_SQL = _with(_LATEST_GATEWAY, _BANDS, _ALERTS) + "SELECT * FROM alerts"

FAILURE_EPISODES_SQL = _with(_LATEST_GATEWAY, _BANDS) + """, hot AS (
  SELECT *, epoch(window_start) // 300 - row_number() OVER (PARTITION BY gateway ORDER BY window_start) AS island
  FROM bands WHERE band <> 'ok'
)
SELECT gateway, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS windows,
  max(failure_rate) AS worst_rate, CAST(sum(total_payments) AS BIGINT) AS payments,
  CAST(sum(failed_payments) AS BIGINT) AS failed, bool_or(band = 'critical') AS critical
FROM hot GROUP BY gateway, island"""

FAILURE_RATE_ZSCORE_SQL = _with(_LATEST_GATEWAY) + """, scored AS (
  SELECT window_start, gateway, failure_rate,
    count(failure_rate) OVER w AS baseline_n, avg(failure_rate) OVER w AS baseline_mean,
    stddev_pop(failure_rate) OVER w AS baseline_std
  FROM latest
  WINDOW w AS (PARTITION BY gateway ORDER BY window_start RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT window_start, gateway, failure_rate, baseline_n,
  CASE WHEN baseline_n > 0 THEN baseline_mean END AS baseline_mean,
  CASE WHEN baseline_n > 0 THEN baseline_std END AS baseline_std,
  CASE WHEN baseline_n >= 3 AND baseline_std <> 0 THEN (failure_rate - baseline_mean) / baseline_std END AS z
FROM scored"""

_RECON = """opair AS (
  SELECT order_id, event_id AS order_event_id, event_timestamp AS order_ts, amount AS order_amount,
         currency AS order_currency FROM first_orders
), ppair AS (
  SELECT order_id, kafka_partition AS payment_partition, kafka_offset AS payment_offset,
         event_timestamp AS payment_ts, amount AS payment_amount, currency AS payment_currency FROM on_time
), recon AS (
  SELECT coalesce(o.order_id, p.order_id) AS order_id, o.order_event_id, o.order_ts,
    p.payment_partition, p.payment_offset, p.payment_ts, o.order_amount, p.payment_amount,
    o.order_currency, p.payment_currency,
    CASE WHEN p.payment_offset IS NULL THEN 'unpaid' WHEN o.order_event_id IS NULL THEN 'orphan'
         WHEN o.order_amount = p.payment_amount AND o.order_currency = p.payment_currency THEN 'matched'
         ELSE 'mismatch' END AS status
  FROM opair o FULL OUTER JOIN ppair p
    ON o.order_id = p.order_id AND p.payment_ts >= o.order_ts AND p.payment_ts <= o.order_ts + INTERVAL 15 MINUTE
)"""

ORDER_RECONCILIATION_SQL = _PAY_ORD + "," + _RECON + " SELECT * FROM recon"

RECONCILIATION_SUMMARY_SQL = _PAY_ORD + "," + _RECON + """
SELECT time_bucket(INTERVAL 1 HOUR, coalesce(order_ts, payment_ts)) AS hour_start, status, count(*) AS rows,
  CAST(sum(order_amount) AS DECIMAL(38,2)) AS order_amount_total,
  CAST(sum(payment_amount) AS DECIMAL(38,2)) AS payment_amount_total
FROM recon GROUP BY 1, 2"""

ORDER_PAYMENT_LATENCY_SQL = _PAY_ORD + """, firsts AS (
  SELECT o.order_id, o.customer_id, o.event_timestamp AS order_ts, min(p.event_timestamp) AS first_success_ts
  FROM first_orders o JOIN on_time p ON p.order_id = o.order_id
  WHERE p.status = 'success' AND p.event_timestamp >= o.event_timestamp
  GROUP BY 1, 2, 3
)
SELECT f.order_id, f.customer_id, f.order_ts, f.first_success_ts,
  (epoch_us(f.first_success_ts) - epoch_us(f.order_ts)) / 1e6 AS latency_seconds,
  (SELECT count(*) FROM on_time p WHERE p.order_id = f.order_id AND p.event_timestamp >= f.order_ts
     AND p.event_timestamp < f.first_success_ts) AS attempts_before
FROM firsts f"""

CUSTOMER_PAYMENT_SUMMARY_SQL = _PAY_ORD + """, per_order AS (
  SELECT o.order_id, o.customer_id, o.event_timestamp,
    count(p.order_id) AS attempts, count(*) FILTER (WHERE p.status = 'failure') AS failed,
    coalesce(bool_or(p.status = 'success'), false) AS paid
  FROM first_orders o LEFT JOIN dedup p ON p.order_id = o.order_id
  GROUP BY 1, 2, 3
)
SELECT customer_id, count(*) AS orders, count(*) FILTER (WHERE paid) AS paid_orders,
  CAST(sum(attempts) AS BIGINT) AS attempts, CAST(sum(failed) AS BIGINT) AS failed_attempts,
  min(event_timestamp) AS first_order_ts, max(event_timestamp) AS last_order_ts
FROM per_order GROUP BY customer_id"""

TOP_CUSTOMERS_SQL = _ORD + """, counts AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders FROM orders_decoded WHERE valid GROUP BY 1
), items AS (
  SELECT customer_id, CAST(coalesce(sum(items_count), 0) AS BIGINT) AS items FROM first_orders GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, c.customer_id) AS INTEGER) AS rank, c.customer_id, orders,
  coalesce(items, 0) AS items
FROM counts c LEFT JOIN items i ON i.customer_id = c.customer_id
ORDER BY orders DESC, c.customer_id LIMIT 20"""

DUPLICATE_DELIVERIES_SQL = _PAY + """SELECT event_id, count(*) AS deliveries, count(DISTINCT raw_payload) AS distinct_payloads,
  min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts, count(DISTINCT kafka_partition) AS partitions
FROM decoded WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1"""

TOP_RETRY_ORDERS_SQL = _PAY + """, valid AS (SELECT * FROM routed WHERE route <> 'invalid_schema'), per AS (
  SELECT order_id, count(DISTINCT event_id) AS attempts,
    count(DISTINCT event_id) FILTER (WHERE status = 'failure') AS failures,
    count(DISTINCT gateway) AS gateways, min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts
  FROM valid GROUP BY order_id
)
SELECT CAST(row_number() OVER (ORDER BY attempts DESC, order_id) AS INTEGER) AS rank, order_id, attempts, failures,
  gateways, first_ts, last_ts
FROM per ORDER BY attempts DESC, order_id LIMIT 20"""

ORDER_ATTEMPT_HISTORY_SQL = _PAY + """SELECT order_id, count(*) AS attempts,
  count(*) FILTER (WHERE status = 'success') AS successes, count(*) FILTER (WHERE status = 'failure') AS failures,
  count(*) FILTER (WHERE status = 'timeout') AS timeouts, min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts,
  arg_max(status, (event_timestamp, event_id)) AS last_status, arg_max(gateway, (event_timestamp, event_id)) AS last_gateway,
  count(*) FILTER (WHERE status = 'success') >= 1 AS paid
FROM dedup GROUP BY order_id"""

INVALID_CAUSE_BREAKDOWN_SQL = _PAY + r""", inv AS (SELECT * FROM routed WHERE route = 'invalid_schema'), causes AS (
  SELECT CASE
    WHEN raw_payload IS NULL OR regexp_full_match(raw_payload, '\s*') THEN 'payload_missing'
    WHEN o IS NULL THEN 'not_json_object'
    WHEN event_id IS NULL THEN CASE WHEN coalesce(json_type(o, '$.event_id'), 'NULL') <> 'NULL' THEN 'unreadable_event_id' ELSE 'missing_event_id' END
    WHEN order_id IS NULL THEN CASE WHEN coalesce(json_type(o, '$.order_id'), 'NULL') <> 'NULL' THEN 'unreadable_order_id' ELSE 'missing_order_id' END
    WHEN amount IS NULL THEN CASE WHEN coalesce(json_type(o, '$.amount'), 'NULL') <> 'NULL' THEN 'unreadable_amount' ELSE 'missing_amount' END
    WHEN gateway IS NULL THEN CASE WHEN coalesce(json_type(o, '$.gateway'), 'NULL') <> 'NULL' THEN 'unreadable_gateway' ELSE 'missing_gateway' END
    WHEN status IS NULL THEN CASE WHEN coalesce(json_type(o, '$.status'), 'NULL') <> 'NULL' THEN 'unreadable_status' ELSE 'missing_status' END
    ELSE CASE WHEN coalesce(json_type(o, '$.event_timestamp'), 'NULL') <> 'NULL' THEN 'unreadable_event_timestamp' ELSE 'missing_event_timestamp' END
  END AS cause FROM inv
)
SELECT cause, count(*) AS records FROM causes GROUP BY cause"""

UNEXPECTED_PAYLOAD_KEYS_SQL = _PAY + """, keys AS (
  SELECT DISTINCT kafka_partition, kafka_offset, ingest_ts, unnest(json_keys(o)) AS member FROM decoded WHERE o IS NOT NULL
)
SELECT member, count(*) AS records, min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM keys
WHERE member NOT IN ('event_id', 'event_type', 'event_timestamp', 'payment_id', 'order_id', 'amount', 'currency',
                     'gateway', 'status', 'failure_reason')
GROUP BY member"""

UNKNOWN_VALUE_REPORT_SQL = _PAY + """, valid AS (SELECT * FROM routed WHERE route <> 'invalid_schema'), cells AS (
  SELECT 'status' AS field, status AS value FROM valid WHERE status IS NULL OR status NOT IN ('success', 'failure', 'timeout')
  UNION ALL
  SELECT 'gateway', gateway FROM valid WHERE gateway IS NULL OR gateway NOT IN ('stripe', 'paypal', 'mercadopago')
  UNION ALL
  SELECT 'currency', currency FROM valid WHERE currency IS NULL OR currency NOT IN ('USD', 'CLP', 'EUR')
)
SELECT field, value, count(*) AS records FROM cells GROUP BY field, value"""

FUTURE_DATED_PAYMENTS_SQL = _PAY + """SELECT kafka_partition, kafka_offset, ingest_ts, event_timestamp,
  (epoch_us(event_timestamp) - epoch_us(ingest_ts)) / 1e6 AS ahead_seconds, order_id, gateway
FROM routed WHERE route <> 'invalid_schema' AND event_timestamp > ingest_ts + INTERVAL 2 MINUTE"""

PAYMENT_ID_REUSE_SQL = _PAY + """SELECT payment_id, count(DISTINCT event_id) AS event_ids, count(DISTINCT order_id) AS orders,
  count(*) AS records, min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts
FROM routed WHERE route <> 'invalid_schema' AND payment_id IS NOT NULL
GROUP BY payment_id HAVING count(DISTINCT event_id) >= 2"""

PARTITION_LATENESS_SQL = _PAY + """SELECT kafka_partition, time_bucket(INTERVAL 1 HOUR, ingest_ts) AS hour_start, count(*) AS records,
  count(*) FILTER (WHERE route = 'on_time') AS on_time, count(*) FILTER (WHERE route = 'late_arrival') AS late,
  count(*) FILTER (WHERE route = 'invalid_schema') AS invalid,
  max((epoch_us(ingest_ts) - epoch_us(event_timestamp)) / 1e6) AS max_delay_seconds
FROM routed GROUP BY 1, 2"""

REJECTION_RATE_5MIN_SQL = _PAY + """SELECT time_bucket(INTERVAL 5 MINUTE, coalesce(event_timestamp, ingest_ts)) AS window_start,
  time_bucket(INTERVAL 5 MINUTE, coalesce(event_timestamp, ingest_ts)) + INTERVAL 5 MINUTE AS window_end,
  count(*) AS records, count(*) FILTER (WHERE route = 'on_time') AS on_time,
  count(*) FILTER (WHERE route = 'late_arrival') AS late, count(*) FILTER (WHERE route = 'invalid_schema') AS invalid,
  count(*) FILTER (WHERE route <> 'on_time') / count(*) AS rejection_rate
FROM routed GROUP BY 1, 2"""

FAILURE_REASON_BREAKDOWN_SQL = _PAY + """, g AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start, gateway, failure_reason, count(*) AS failures,
    CAST(sum(amount) AS DECIMAL(38,2)) AS amount
  FROM on_time WHERE status = 'failure' GROUP BY 1, 2, 3
)
SELECT *, failures / sum(failures) OVER (PARTITION BY window_start, gateway) AS share FROM g"""

_GM5 = f"""gm5 AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start, gateway, {_METRICS}
  FROM on_time GROUP BY 1, 2
)"""

GATEWAY_VOLUME_SHARE_SQL = _with(_DECODED_PAYMENTS, _GM5) + """SELECT window_start, gateway, total_payments,
  total_payments / sum(total_payments) OVER (PARTITION BY window_start) AS payment_share,
  total_amount / sum(total_amount) OVER (PARTITION BY window_start) AS amount_share
FROM gm5"""

GATEWAY_SILENCE_WINDOWS_SQL = _with(_DECODED_PAYMENTS, _GM5) + """, grid AS (
  SELECT w AS window_start, g AS gateway
  FROM generate_series(TIMESTAMPTZ '2026-03-09 00:00:00+00', TIMESTAMPTZ '2026-03-09 23:55:00+00', INTERVAL 5 MINUTE) AS s(w),
       (VALUES ('stripe'), ('paypal'), ('mercadopago')) AS t(g)
)
SELECT window_start, gateway FROM grid
WHERE NOT EXISTS (SELECT 1 FROM gm5 WHERE gm5.window_start = grid.window_start AND gm5.gateway = grid.gateway)"""

GATEWAY_DAILY_SUMMARY_SQL = _with(_LATEST_GATEWAY) + """SELECT CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS day, gateway,
  count(*) AS windows, CAST(sum(total_payments) AS BIGINT) AS total_payments,
  CAST(sum(successful_payments) AS BIGINT) AS successful_payments, CAST(sum(failed_payments) AS BIGINT) AS failed_payments,
  sum(total_amount) AS total_amount, sum(failed_payments) / sum(total_payments) AS failure_rate,
  max(failure_rate) AS worst_rate, count(*) FILTER (WHERE failure_rate >= 0.5) AS critical_windows
FROM latest GROUP BY 1, 2"""

PAYMENT_ATTEMPT_SESSIONS_SQL = _PAY + """, ordered AS (
  SELECT *, lag(event_timestamp) OVER (PARTITION BY order_id ORDER BY event_timestamp) AS prev FROM dedup
), marked AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_timestamp >= prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY order_id ORDER BY event_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM ordered
)
SELECT order_id, min(event_timestamp) AS session_start, max(event_timestamp) + INTERVAL 30 MINUTE AS session_end,
  count(*) AS attempts, count(*) FILTER (WHERE status = 'success') AS successes, count(DISTINCT gateway) AS gateways,
  count(*) FILTER (WHERE status = 'success') >= 1 AS succeeded
FROM marked GROUP BY order_id, sid"""

_INCIDENT_ALERTS = """pairs AS (
  SELECT i.incident_id, i.gateway AS ig, a.gateway, a.window_start, a.window_end, i.detected_at
  FROM gateway_incidents i JOIN alerts a ON a.gateway = i.gateway
   AND a.window_start < coalesce(i.ended_at, TIMESTAMPTZ '9999-12-31 00:00:00+00') AND a.window_end > i.started_at
)"""

INCIDENT_ALERT_LEAD_SQL = _with(_LATEST_GATEWAY, _BANDS, _ALERTS, _INCIDENT_ALERTS) + """, agg AS (
  SELECT incident_id, count(*) AS n, min(window_start) AS first_start,
    arg_min(window_end, window_start) AS first_end FROM pairs GROUP BY 1
)
SELECT i.incident_id, i.gateway, coalesce(n, 0) AS alert_windows, first_start AS first_alert_start,
  (epoch_us(i.detected_at) - epoch_us(first_end)) / 1e6 AS lead_seconds
FROM gateway_incidents i LEFT JOIN agg USING (incident_id)"""

ALERT_INCIDENT_MATCH_SQL = _with(_LATEST_GATEWAY, _BANDS, _ALERTS, _INCIDENT_ALERTS) + """, gws AS (
  SELECT gateway FROM alerts UNION SELECT gateway FROM gateway_incidents
), s AS (
  SELECT g.gateway,
    (SELECT count(*) FROM alerts a WHERE a.gateway = g.gateway) AS alerts,
    (SELECT count(DISTINCT window_start) FROM pairs p WHERE p.gateway = g.gateway) AS true_alerts,
    (SELECT count(*) FROM gateway_incidents i WHERE i.gateway = g.gateway) AS incidents,
    (SELECT count(DISTINCT incident_id) FROM pairs p WHERE p.ig = g.gateway) AS caught
  FROM gws g
)
SELECT gateway, alerts, true_alerts, incidents, caught,
  CASE WHEN alerts > 0 THEN true_alerts / alerts END AS precision,
  CASE WHEN incidents > 0 THEN caught / incidents END AS recall
FROM s"""

GATEWAY_INCIDENT_IMPACT_SQL = _PAY + """, during AS (
  SELECT i.incident_id, count(p.gateway) AS attempts, count(*) FILTER (WHERE p.status = 'failure') AS failures
  FROM gateway_incidents i LEFT JOIN on_time p ON p.gateway = i.gateway AND p.event_timestamp >= i.started_at
    AND p.event_timestamp < coalesce(i.ended_at, TIMESTAMPTZ '9999-12-31 00:00:00+00')
  GROUP BY 1
), outside AS (
  SELECT p.gateway, count(*) AS n, count(*) FILTER (WHERE p.status = 'failure') AS f FROM on_time p
  WHERE NOT EXISTS (SELECT 1 FROM gateway_incidents i WHERE i.gateway = p.gateway AND p.event_timestamp >= i.started_at
    AND p.event_timestamp < coalesce(i.ended_at, TIMESTAMPTZ '9999-12-31 00:00:00+00'))
  GROUP BY 1
)
SELECT i.incident_id, i.gateway, d.attempts, d.failures,
  CASE WHEN d.attempts > 0 THEN d.failures / d.attempts END AS failure_rate,
  CASE WHEN o.n > 0 THEN o.f / o.n END AS baseline_rate
FROM gateway_incidents i JOIN during d USING (incident_id) LEFT JOIN outside o ON o.gateway = i.gateway"""



# Streaming monitor outputs, routed with the 2-minute future limit.
_SPAY = _with(_STREAM_DECODED_PAYMENTS)
_SPAY_ORD = _with(_STREAM_DECODED_PAYMENTS, _DECODED_ORDERS)

PAYMENT_ARCHIVE_STREAM_SQL = _SPAY + f"""SELECT {_DECODED_COLUMNS},
  CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date FROM on_time"""

GATEWAY_METRICS_STREAM_SQL = GATEWAY_METRICS_5MIN_SQL.replace(_PAY, _SPAY, 1)

DEAD_LETTER_METRICS_STREAM_SQL = _SPAY + """, counted AS (
  SELECT CASE WHEN event_timestamp IS NULL OR event_timestamp > ingest_ts + INTERVAL 2 MINUTE THEN ingest_ts
              ELSE event_timestamp END AS t, reason FROM dead
)
SELECT time_bucket(INTERVAL 5 MINUTE, t) AS window_start, time_bucket(INTERVAL 5 MINUTE, t) + INTERVAL 5 MINUTE AS window_end,
  reason, count(*) AS event_count
FROM counted GROUP BY 1, 2, 3"""

STREAM_PAYMENTS_DEDUPLICATED_SQL = PAYMENTS_DEDUPLICATED_SQL.replace(_PAY, _SPAY, 1)

STREAM_FAILURE_ALERTS_SQL = _SPAY + f""", gm AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start,
    time_bucket(INTERVAL 5 MINUTE, event_timestamp) + INTERVAL 5 MINUTE AS window_end, gateway, {_METRICS}
  FROM on_time GROUP BY 1, 2, 3
)
SELECT window_start, window_end, gateway, total_payments, failed_payments, failure_rate,
  CASE WHEN failure_rate >= 0.5 THEN 'critical' ELSE 'warning' END AS band
FROM gm WHERE failure_rate >= 0.3 AND total_payments >= 1"""

STREAM_ORDER_RECONCILIATION_SQL = (
    _SPAY_ORD
    + """, timely AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts, kafka_partition, kafka_offset) AS rn
    FROM orders_decoded WHERE valid AND ingest_ts <= event_timestamp + INTERVAL 30 MINUTE
  ) WHERE rn = 1
),"""
    + _RECON.replace("FROM first_orders", "FROM timely")
    + " SELECT * FROM recon"
)

ORDER_INGEST_STREAM_SQL = _ORD + """SELECT kafka_partition, kafka_offset, ingest_ts, event_id, event_type, event_timestamp,
  order_id, customer_id, amount, currency, items_count, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM orders_decoded WHERE valid"""

MONITOR_STREAM_FANOUT_SQL = _SPAY + "SELECT route, count(*) AS records FROM routed GROUP BY route"

STREAM_RESTART_RECOVERY_SQL = _SPAY + """, gm AS (
  SELECT DISTINCT time_bucket(INTERVAL 5 MINUTE, event_timestamp), gateway FROM on_time
), dm AS (
  SELECT DISTINCT time_bucket(INTERVAL 5 MINUTE, CASE WHEN event_timestamp IS NULL
    OR event_timestamp > ingest_ts + INTERVAL 2 MINUTE THEN ingest_ts ELSE event_timestamp END), reason FROM dead
)
SELECT 'archive' AS output, count(*) AS rows FROM on_time
UNION ALL SELECT 'dead_letters', count(*) FROM dead
UNION ALL SELECT 'gateway_metrics', count(*) FROM gm
UNION ALL SELECT 'dead_letter_metrics', count(*) FROM dm"""

ROUTE_CONSERVATION_SQL = _PAY + """, gm AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS w, gateway, count(*) AS n FROM on_time GROUP BY 1, 2
), dm AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, coalesce(event_timestamp, ingest_ts)) AS w, reason, count(*) AS n FROM dead GROUP BY 1, 2
), checks AS (
  SELECT 'records_vs_routes' AS "check", (SELECT count(*) FROM payment_messages) AS "left",
         (SELECT count(*) FROM routed) AS "right"
  UNION ALL SELECT 'on_time_vs_gateway_totals', (SELECT count(*) FROM on_time), (SELECT CAST(sum(n) AS BIGINT) FROM gm)
  UNION ALL SELECT 'dead_letters_vs_counts', (SELECT count(*) FROM dead), (SELECT CAST(sum(n) AS BIGINT) FROM dm)
)
SELECT "check", "left", "right", "left" = "right" AS holds FROM checks"""

PAYMENT_MONITOR_BACKFILL_SQL = _PAY + "SELECT route, count(*) AS records FROM routed GROUP BY route"

METRICS_SNAPSHOT_UPSERT_SQL = GATEWAY_METRICS_LATEST_SQL

DEAD_LETTER_SNAPSHOT_UPSERT_SQL = DEAD_LETTER_METRICS_LATEST_SQL

_SEQUENCED = """seq AS (
  SELECT window_start, gateway, failure_rate, row_number() OVER (PARTITION BY gateway ORDER BY window_start) AS i FROM latest
)"""

FAILURE_RATE_EWMA_SQL = "WITH RECURSIVE " + _LATEST_GATEWAY + "," + _SEQUENCED + """, r(gateway, i, window_start, failure_rate, ewma) AS (
  SELECT gateway, i, window_start, failure_rate, failure_rate FROM seq WHERE i = 1
  UNION ALL
  SELECT s.gateway, s.i, s.window_start, s.failure_rate, 0.7 * r.ewma + 0.3 * s.failure_rate
  FROM r JOIN seq s ON s.gateway = r.gateway AND s.i = r.i + 1
)
SELECT window_start, gateway, failure_rate, ewma FROM r"""

FAILURE_RATE_CUSUM_SQL = "WITH RECURSIVE " + _LATEST_GATEWAY + "," + _SEQUENCED + """, r(gateway, i, window_start, failure_rate, cusum) AS (
  SELECT gateway, i, window_start, failure_rate, greatest(0.0, 0.0 + failure_rate - 0.15 - 0.05) FROM seq WHERE i = 1
  UNION ALL
  SELECT s.gateway, s.i, s.window_start, s.failure_rate,
    greatest(0.0, CASE WHEN r.cusum > 0.5 THEN 0.0 ELSE r.cusum END + s.failure_rate - 0.15 - 0.05)
  FROM r JOIN seq s ON s.gateway = r.gateway AND s.i = r.i + 1
)
SELECT window_start, gateway, failure_rate, cusum, cusum > 0.5 AS alarm FROM r"""

GATEWAY_FAILOVER_SHIFT_SQL = _PAY + """, spans AS (
  SELECT incident_id, gateway AS incident_gateway, started_at - INTERVAL 1 HOUR AS f, started_at,
    coalesce(ended_at, (SELECT max(event_timestamp) FROM on_time) + INTERVAL 1 MICROSECOND) AS t
  FROM gateway_incidents
), counts AS (
  SELECT s.incident_id, s.incident_gateway, p.gateway,
    count(*) FILTER (WHERE p.event_timestamp < s.started_at) AS payments_before,
    count(*) FILTER (WHERE p.event_timestamp >= s.started_at) AS payments_during
  FROM spans s JOIN on_time p ON p.event_timestamp >= s.f AND p.event_timestamp < s.t
  GROUP BY 1, 2, 3
), shares AS (
  SELECT *,
    CASE WHEN sum(payments_before) OVER (PARTITION BY incident_id) > 0
         THEN payments_before / sum(payments_before) OVER (PARTITION BY incident_id) END AS share_before,
    CASE WHEN sum(payments_during) OVER (PARTITION BY incident_id) > 0
         THEN payments_during / sum(payments_during) OVER (PARTITION BY incident_id) END AS share_during
  FROM counts
)
SELECT incident_id, incident_gateway, gateway, payments_before, payments_during, share_before, share_during,
  share_during - share_before AS share_shift
FROM shares"""

_DELIVERED_ONCE = """, once AS (
  SELECT * FROM routed WHERE route <> 'invalid_schema'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, kafka_partition, kafka_offset) = 1
)"""

_CHARGES = _DELIVERED_ONCE + """, charges AS (
  SELECT *, first(event_id) OVER (PARTITION BY order_id ORDER BY event_timestamp, event_id) AS first_event_id
  FROM once WHERE status = 'success' AND amount > 0
)"""

DOUBLE_CHARGES_SQL = _PAY + _CHARGES + """
SELECT order_id, event_id, payment_id, event_timestamp, gateway, amount, currency, first_event_id
FROM charges WHERE event_id <> first_event_id"""

EXPECTED_SETTLEMENT_SQL = _PAY + _CHARGES + """
SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date, gateway, currency, count(*) AS charges, sum(amount) AS gross_amount,
  count(*) FILTER (WHERE route = 'late_arrival') AS late_charges, count(*) FILTER (WHERE event_id <> first_event_id) AS refunds,
  coalesce(sum(amount) FILTER (WHERE event_id <> first_event_id), 0) AS refund_amount,
  sum(amount) - coalesce(sum(amount) FILTER (WHERE event_id <> first_event_id), 0) AS net_amount
FROM charges GROUP BY 1, 2, 3"""

RETRY_RECOVERY_SQL = _PAY + """, attempts AS (
  SELECT gateway, failure_reason, status, lead(gateway) OVER o AS next_gateway, lead(status) OVER o AS next_status
  FROM dedup WINDOW o AS (PARTITION BY order_id ORDER BY event_timestamp, event_id)
)
SELECT gateway, failure_reason, next_gateway, count(*) AS attempts, count(*) FILTER (WHERE next_status = 'success') AS recovered,
  count(*) FILTER (WHERE next_status = 'success') / count(*) AS recovery_rate
FROM attempts WHERE status IN ('failure', 'timeout') GROUP BY 1, 2, 3"""

LATE_PAYMENT_RESTATEMENT_SQL = _PAY + f"""
SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start,
  time_bucket(INTERVAL 5 MINUTE, event_timestamp) + INTERVAL 5 MINUTE AS window_end, gateway,
  count(*) FILTER (WHERE route = 'late_arrival') AS late_payments, count(*) FILTER (WHERE route = 'on_time') AS published_payments,
  count(*) FILTER (WHERE route = 'on_time' AND status = 'failure') / nullif(count(*) FILTER (WHERE route = 'on_time'), 0) AS published_failure_rate,
  {_METRICS}
FROM routed WHERE route <> 'invalid_schema' GROUP BY 1, 2, 3 HAVING late_payments > 0"""

DEAD_LETTER_REPLAY_SQL = _PAY + r""", again AS (
  SELECT * REPLACE (TRY_CAST(json_extract_string(o, '$.amount') AS DECIMAL(18,2)) AS amount)
  FROM routed
  WHERE route = 'invalid_schema' AND amount IS NULL AND json_type(o, '$.amount') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(o, '$.amount'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
)
SELECT kafka_partition, kafka_offset, ingest_ts, event_id, event_type, event_timestamp, payment_id, order_id, amount, currency, gateway,
  status, failure_reason,
  CASE WHEN event_id IS NULL OR order_id IS NULL OR gateway IS NULL OR status IS NULL OR event_timestamp IS NULL THEN 'invalid_schema'
       WHEN event_timestamp < ingest_ts - INTERVAL 120 SECOND THEN 'late_arrival' ELSE 'on_time' END AS route
FROM again WHERE amount IS NOT NULL"""

METRIC_CHANGELOG_COMPACTION_SQL = """WITH versions AS (SELECT DISTINCT * FROM gateway_metric_log), compared AS (
  SELECT *, row(total_payments, successful_payments, failed_payments, total_amount, avg_amount, failure_rate, window_end) AS shown,
    lag(shown) OVER (PARTITION BY window_start, gateway ORDER BY _loaded_at, batch_id, shown) AS before
  FROM versions
)
SELECT gateway, total_payments, successful_payments, failed_payments, total_amount, avg_amount, failure_rate, window_start, window_end,
  _loaded_at, batch_id
FROM compared WHERE before IS NULL OR shown <> before"""

PAYMENT_ARCHIVE_COMPACTION_SQL = PAYMENT_ARCHIVE_STREAM_SQL

METRICS_WAREHOUSE_STREAM_SQL = f"""SELECT 'payment_metrics_5min' AS target, window_start, window_end, gateway AS member, total_payments AS events,
  failed_payments, total_amount
FROM ({GATEWAY_METRICS_STREAM_SQL})
UNION ALL
SELECT 'dlq_metrics_5min', window_start, window_end, reason, event_count, NULL, NULL FROM ({DEAD_LETTER_METRICS_STREAM_SQL})"""

INCIDENT_REVENUE_LOSS_SQL = _PAY + _DELIVERED_ONCE + """, affected AS (
  SELECT i.incident_id, i.gateway, p.order_id, p.amount, p.currency,
    p.order_id NOT IN (SELECT order_id FROM once WHERE status = 'success') AS lost,
    row_number() OVER (PARTITION BY i.incident_id, p.order_id ORDER BY p.event_timestamp, p.event_id) AS hit
  FROM (SELECT DISTINCT incident_id, gateway, started_at, ended_at FROM gateway_incidents) i JOIN once p ON p.gateway = i.gateway
    AND p.event_timestamp >= i.started_at AND (i.ended_at IS NULL OR p.event_timestamp < i.ended_at)
  WHERE p.status IN ('failure', 'timeout')
)
SELECT incident_id, gateway, currency, count(*) AS affected_orders, sum(amount) AS affected_amount,
  count(*) FILTER (WHERE lost) AS lost_orders, coalesce(sum(amount) FILTER (WHERE lost), 0) AS lost_amount
FROM affected WHERE hit = 1 GROUP BY 1, 2, 3"""

GATEWAY_SALES_SHORTFALL_SQL = _with(_LATEST_GATEWAY) + """, windows AS (
  SELECT DISTINCT window_start FROM latest
), sales AS (
  SELECT w.window_start, g.gateway, coalesce(l.successful_payments, 0) AS successful_payments
  FROM windows w CROSS JOIN (VALUES ('stripe'), ('paypal'), ('mercadopago')) g(gateway)
  LEFT JOIN latest l ON l.window_start = w.window_start AND l.gateway = g.gateway
)
SELECT s.window_start, s.gateway, s.successful_payments, count(*) AS compared_days, CAST(median(b.successful_payments) AS DOUBLE) AS expected,
  s.successful_payments / nullif(median(b.successful_payments), 0) AS ratio
FROM sales s JOIN (VALUES (1), (2), (3), (4), (5), (6), (7)) d(days) ON true
JOIN sales b ON b.gateway = s.gateway AND b.window_start = s.window_start - to_hours(24 * d.days)
GROUP BY 1, 2, 3"""

ALERT_TRIAGE_SQL = _PAY + """, per_order AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start, gateway, order_id, count(*) AS n,
    count(*) FILTER (WHERE status = 'failure') AS failed
  FROM on_time GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start, gateway ORDER BY failed DESC, order_id) AS place FROM per_order
), triage AS (
  SELECT window_start, gateway, CAST(sum(failed) AS BIGINT) AS failed_payments, sum(failed) / sum(n) AS failure_rate,
    count(*) FILTER (WHERE failed > 0) AS failing_orders, max(order_id) FILTER (WHERE place = 1) AS top_order_id,
    max(failed) FILTER (WHERE place = 1) AS top_order_failures,
    sum(failed) FILTER (WHERE place > 1) / sum(n) FILTER (WHERE place > 1) AS rate_without_top
  FROM ranked GROUP BY 1, 2
)
SELECT *, coalesce(rate_without_top >= 0.3, false) AS widespread FROM triage WHERE failure_rate >= 0.3"""

PAYMENT_FACTS_SQL = _PAY_ORD + _DELIVERED_ONCE + """
SELECT p.event_id, CAST(p.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date, p.event_timestamp, p.route = 'late_arrival' AS late,
  p.payment_id, p.order_id, p.gateway, p.status, p.failure_reason, p.amount, p.currency,
  o.customer_id, o.event_timestamp AS order_ts, o.amount AS order_amount, o.currency AS order_currency,
  row_number() OVER attempts AS attempt_no,
  (epoch_us(p.event_timestamp) - epoch_us(lag(p.event_timestamp) OVER attempts)) / 1e6 AS seconds_since_previous
FROM once p LEFT JOIN first_orders o ON o.order_id = p.order_id
WINDOW attempts AS (PARTITION BY p.order_id ORDER BY p.event_timestamp, p.event_id)"""
