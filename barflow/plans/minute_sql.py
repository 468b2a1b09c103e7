"""SQL statements (DuckDB dialect) for the minute jobs, used as test oracles."""

from __future__ import annotations

from barflow.plans.daily_sql import INDICATOR_LIST, cents

_PARTS = ("strftime(timezone('UTC', bar_time), '%Y') AS year, strftime(timezone('UTC', bar_time), '%m') AS month, "
          "strftime(timezone('UTC', bar_time), '%d') AS day")

LANDED_FILES_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY polled_at) AS rn FROM minute_bars)
WHERE rn = 1
"""

INGEST_MINUTE_BARS_SQL = f"""
SELECT source_file, symbol, bar_time, {cents('open')} AS open, {cents('high')} AS high, {cents('low')} AS low,
       {cents('close')} AS close, volume, polled_at, {_PARTS}
FROM ({LANDED_FILES_SQL}) WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0
"""

QUARANTINED_MINUTE_BARS_SQL = f"""
SELECT source_file, symbol, bar_time, polled_at,
       CASE WHEN close IS NULL OR isnan(close) THEN 'close_missing' ELSE 'close_not_positive' END AS reason
FROM ({LANDED_FILES_SQL}) WHERE close IS NULL OR isnan(close) OR close <= 0
"""

FINAL_BARS_SQL = f"""
SELECT symbol, bar_time, {cents('open')} AS open, {cents('high')} AS high, {cents('low')} AS low,
       {cents('close')} AS close, volume, polled_at
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, bar_time ORDER BY polled_at DESC, source_file DESC) AS rn
      FROM minute_bars) WHERE rn = 1
"""

DEDUPLICATE_MINUTE_BARS_SQL = FINAL_BARS_SQL

LATEST_MINUTE_BAR_SQL = f"""
SELECT symbol, bar_time, open, high, low, close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_time DESC) AS rk FROM ({FINAL_BARS_SQL}))
WHERE rk = 1
"""

REFINE_DAILY_MAX_CLOSE_SQL = f"""
SELECT symbol, CAST(timezone('UTC', bar_time) AS DATE) AS date, max(close) AS max_close
FROM ({FINAL_BARS_SQL}) GROUP BY 1, 2
"""

REFINE_PREVIOUS_DAY_MAX_CLOSE_SQL = f"""
SELECT symbol, DATE '2026-09-30' AS date, max({cents('close')}) AS max_close
FROM minute_bars WHERE CAST(timezone('UTC', bar_time) AS DATE) = DATE '2026-09-30' GROUP BY 1
"""


def _w(start: str, end: str) -> str:
    return f"OVER (PARTITION BY symbol ORDER BY bar_time ROWS BETWEEN {start} AND {end})"


def _full(func: str, x: str, n: int) -> str:
    return f"CASE WHEN count({x}) {_w(f'{n - 1} PRECEDING', 'CURRENT ROW')} = {n} " \
           f"THEN {func}({x}) {_w(f'{n - 1} PRECEDING', 'CURRENT ROW')} END"


_LAG1 = "lag(close, 1) OVER (PARTITION BY symbol ORDER BY bar_time)"

MINUTE_FEATURE_TABLE_SQL = f"""
WITH bars AS ({FINAL_BARS_SQL}),
d AS (SELECT *, close - {_LAG1} AS diff FROM bars),
g AS (SELECT *, CASE WHEN diff IS NOT NULL THEN greatest(diff, 0.0) END AS gain,
                CASE WHEN diff IS NOT NULL THEN greatest(-diff, 0.0) END AS loss FROM d),
base AS (
  SELECT *,
    CASE WHEN close <> 0 AND {_LAG1} <> 0 THEN ln(close / {_LAG1}) END AS log_return_1d,
    {', '.join(f"CASE WHEN {_full('max', 'close', n)} = {_full('min', 'close', n)} THEN {_full('max', 'close', n)} ELSE {_full('avg', 'close', n)} END AS rolling_mean_{n}, {_full('stddev_samp', 'close', n)} AS rolling_std_{n}, "
               f"{_full('max', 'close', n)} AS rolling_max_{n}, {_full('min', 'close', n)} AS rolling_min_{n}"
               for n in (7, 30, 90, 180))},
    close - lag(close, 3) OVER (PARTITION BY symbol ORDER BY bar_time) AS momentum_3d,
    close - lag(close, 7) OVER (PARTITION BY symbol ORDER BY bar_time) AS momentum_7d,
    {_full('avg', 'gain', 14)} AS avg_gain, {_full('avg', 'loss', 14)} AS avg_loss,
    {_full('avg', 'CAST(volume AS DOUBLE)', 7)} AS volume_mean_7
  FROM g
),
f AS (
  SELECT *,
    {', '.join(f"(close - rolling_mean_{n}) / (rolling_std_{n} + 1e-9) AS zscore_{n}" for n in (7, 30, 90, 180))},
    100.0 - 100.0 / (1.0 + avg_gain / (avg_loss + 1e-9)) AS rsi_14,
    volume / (volume_mean_7 + 1e-9) AS volume_spike,
    (close - rolling_min_30) / (rolling_max_30 - rolling_min_30 + 1e-9) AS position_in_range_30
  FROM base
)
SELECT symbol, bar_time, close, volume, {INDICATOR_LIST} FROM f
WHERE {' AND '.join(f'{c.strip()} IS NOT NULL' for c in ('symbol, bar_time, close, volume, ' + INDICATOR_LIST).split(','))}
"""
