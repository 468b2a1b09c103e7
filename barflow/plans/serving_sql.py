"""SQL statements (DuckDB dialect) for the serving jobs, used as test oracles."""

from __future__ import annotations

from barflow.plans.daily_sql import DAILY_BARS_SQL
from barflow.plans.evaluation_sql import FIRST_LOGGINGS_SQL

_NUM = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(Z|[+-](0[0-9]|1[0-8]):[0-5][0-9])?$"


def _field(name: str) -> str:
    return f"(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.{name}') END)"


def _price(name: str) -> str:
    v = f"TRY_CAST(trim({_field(name)}) AS DOUBLE)"
    return (f"CASE WHEN regexp_full_match({_field(name)}, '{_NUM}') AND NOT isnan({v}) AND NOT isinf({v}) "
            f"THEN {v} END")


_D = f"trim({_field('Date')})"
_LOCAL = (f"try_strptime(regexp_extract({_D}, '{_DATE}', 1) || '-' || regexp_extract({_D}, '{_DATE}', 2) || '-' || "
          f"regexp_extract({_D}, '{_DATE}', 3) || ' ' || regexp_extract({_D}, '{_DATE}', 4) || ':' || "
          f"regexp_extract({_D}, '{_DATE}', 5) || ':' || regexp_extract({_D}, '{_DATE}', 6), '%Y-%m-%d %H:%M:%S')")
_OFF = f"regexp_extract({_D}, '{_DATE}', 7)"
_OFF_MIN = (f"CASE WHEN {_OFF} IN ('', 'Z') THEN 0 ELSE (CASE WHEN left({_OFF}, 1) = '-' THEN -1 ELSE 1 END) * "
            f"(CAST(substr({_OFF}, 2, 2) AS INTEGER) * 60 + CAST(substr({_OFF}, 5, 2) AS INTEGER)) END")
_DATE_VALUE = (f"CASE WHEN regexp_full_match({_D}, '{_DATE}') "
               f"THEN timezone('UTC', {_LOCAL} - to_minutes(CAST({_OFF_MIN} AS BIGINT))) END")
_VOL_DEC = f"TRY_CAST(trim({_field('Volume')}) AS DECIMAL(38,18))"
_VOL = (f"CASE WHEN regexp_full_match({_field('Volume')}, '{_NUM}') AND {_VOL_DEC} = floor({_VOL_DEC}) "
        f"AND abs({_VOL_DEC}) <= 9223372036854775807 THEN CAST({_VOL_DEC} AS BIGINT) END")

PARSED_REQUESTS_SQL = f"""
WITH p AS (
  SELECT request_id, symbol, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object,
         {_field('Date')} AS f_date, {_field('Open')} AS f_open, {_field('High')} AS f_high,
         {_field('Low')} AS f_low, {_field('Close')} AS f_close, {_field('Volume')} AS f_volume,
         {_price('Open')} AS open, {_price('High')} AS high, {_price('Low')} AS low, {_price('Close')} AS close,
         regexp_full_match({_field('Volume')}, '{_NUM}') AS volume_is_number, {_VOL} AS volume,
         {_DATE_VALUE} AS date
  FROM score_requests
),
e AS (
  SELECT *, CASE
    WHEN body IS NULL OR NOT is_object THEN 'body is not a JSON object'
    WHEN f_date IS NULL THEN 'missing Date' WHEN f_open IS NULL THEN 'missing Open'
    WHEN f_high IS NULL THEN 'missing High' WHEN f_low IS NULL THEN 'missing Low'
    WHEN f_close IS NULL THEN 'missing Close' WHEN f_volume IS NULL THEN 'missing Volume'
    WHEN open IS NULL THEN 'Open is not a finite number' WHEN high IS NULL THEN 'High is not a finite number'
    WHEN low IS NULL THEN 'Low is not a finite number' WHEN close IS NULL THEN 'Close is not a finite number'
    WHEN NOT volume_is_number THEN 'Volume is not a number'
    WHEN volume IS NULL THEN 'Volume is not a whole number'
    WHEN date IS NULL THEN 'Date is not yyyy-MM-dd HH:mm:ss' END AS error
  FROM p
)
SELECT request_id, symbol, error IS NULL AS valid,
       CASE WHEN error IS NULL THEN date END AS date, CASE WHEN error IS NULL THEN open END AS open,
       CASE WHEN error IS NULL THEN high END AS high, CASE WHEN error IS NULL THEN low END AS low,
       CASE WHEN error IS NULL THEN close END AS close, CASE WHEN error IS NULL THEN volume END AS volume, error
FROM e
"""

VALIDATE_SCORE_REQUESTS_SQL = PARSED_REQUESTS_SQL

# Brute force: every request against every earlier bar of its symbol.
REQUEST_FEATURES_ASOF_SQL = f"""
WITH req AS (SELECT * FROM ({PARSED_REQUESTS_SQL}) WHERE valid),
hist AS ({DAILY_BARS_SQL}),
earlier AS (
  SELECT r.request_id, h.bar_ts AS ts, h.close FROM req r JOIN hist h ON h.symbol = r.symbol AND h.bar_ts < r.date
),
counted AS (SELECT request_id, count(*) AS earlier_bars FROM earlier GROUP BY request_id),
series AS (
  SELECT request_id, ts, close, 0 AS is_request FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ts DESC) AS back FROM earlier) WHERE back <= 29
  UNION ALL SELECT request_id, date, close, 1 FROM req
),
w AS (
  SELECT *, close - lag(close) OVER s AS diff, lag(close) OVER s AS prev, lag(close, 3) OVER s AS prev3,
         count(close) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
         avg(close) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS m7,
         max(close) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS hi7,
         min(close) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS lo7,
         stddev_samp(close) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
         count(close) OVER (s ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30,
         stddev_samp(close) OVER (s ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30
  FROM series WINDOW s AS (PARTITION BY request_id ORDER BY is_request, ts)
),
g AS (
  SELECT *, count(diff) OVER (s ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS nd,
         avg(greatest(diff, 0.0)) OVER (s ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS gain,
         avg(greatest(-diff, 0.0)) OVER (s ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS loss
  FROM w WINDOW s AS (PARTITION BY request_id ORDER BY is_request, ts)
)
SELECT r.request_id, r.symbol, r.date, coalesce(c.earlier_bars, 0) AS earlier_bars,
       CAST(r.volume AS DOUBLE) AS volume,
       CASE WHEN g.close <> 0 AND g.prev <> 0 THEN ln(g.close / g.prev) END AS log_return_1d,
       CASE WHEN g.n7 = 7 THEN (g.close - CASE WHEN g.hi7 = g.lo7 THEN g.hi7 ELSE g.m7 END) / (g.s7 + 1e-9) END
         AS zscore_7,
       CASE WHEN g.n30 = 30 THEN g.s30 END AS rolling_std_30,
       g.close - g.prev3 AS momentum_3d,
       CASE WHEN g.nd = 14 THEN 100.0 - 100.0 / (1.0 + g.gain / (g.loss + 1e-9)) END AS rsi_14
FROM req r JOIN g ON g.request_id = r.request_id AND g.is_request = 1
LEFT JOIN counted c ON c.request_id = r.request_id
"""

_MT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})$"
_ASKED = (f"CASE WHEN regexp_full_match(minute_text, '{_MT}') THEN try_strptime("
          f"regexp_extract(minute_text, '{_MT}', 3) || '-' || lpad(regexp_extract(minute_text, '{_MT}', 2), 2, '0')"
          f" || '-' || lpad(regexp_extract(minute_text, '{_MT}', 1), 2, '0') || ' ' || "
          f"lpad(regexp_extract(minute_text, '{_MT}', 4), 2, '0') || ':' || "
          f"lpad(regexp_extract(minute_text, '{_MT}', 5), 2, '0'), '%Y-%m-%d %H:%M') END")

LOOKUP_PREDICTION_BY_MINUTE_SQL = f"""
WITH a AS (SELECT lookup_id, symbol, {_ASKED} AS minute FROM lookup_requests),
c AS (
  SELECT a.lookup_id, p.*, row_number() OVER (
           PARTITION BY a.lookup_id ORDER BY p.scored_at, p.request_id NULLS LAST, p.log_id) AS rk
  FROM a JOIN prediction_log p ON p.symbol = a.symbol AND p.year = strftime(a.minute, '%Y')
   AND p.month = strftime(a.minute, '%m') AND p.day = strftime(a.minute, '%d')
   AND p.hour = strftime(a.minute, '%H') AND p.minute = strftime(a.minute, '%M')
)
SELECT a.lookup_id,
       CASE WHEN a.minute IS NULL THEN 'invalid' WHEN c.log_id IS NULL THEN 'not_found' ELSE 'found' END AS status,
       a.minute, c.log_id, c.volume, c.log_return_1d, c.zscore_7, c.rolling_std_30, c.momentum_3d, c.rsi_14, c.score
FROM a LEFT JOIN (SELECT * FROM c WHERE rk = 1) c ON c.lookup_id = a.lookup_id
"""

DEDUPLICATE_PREDICTION_LOG_SQL = f"SELECT * EXCLUDE (rn) FROM ({FIRST_LOGGINGS_SQL})"
