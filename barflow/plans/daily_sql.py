"""SQL statements (DuckDB dialect) for the daily jobs, used as test oracles.

Each constant states what a job returns, written independently of the
DataFrame code, over the source tables registered as views under their own
names. Timestamps are turned into UTC calendar dates with ``timezone('UTC', ...)``
so the result does not depend on the SQL engine's own time zone.
"""

from __future__ import annotations


def cents(x: str) -> str:
    """NaN to NULL, then half-even rounding of the double x*100, over 100."""
    return f"round_even(CASE WHEN isnan({x}) THEN NULL ELSE {x} END * 100, 0) / 100"


def _not_whole(x: str) -> str:
    return f"({x} IS NOT NULL AND (isnan({x}) OR isinf({x}) OR {x} <> round({x})))"


# The chosen vendor row of each symbol and UTC day, with the reason it is refused.
CHOSEN_DAILY_ROWS_SQL = f"""
SELECT *, CASE WHEN {_not_whole('dividends')} THEN 'fractional_dividends'
               WHEN {_not_whole('stock_splits')} THEN 'fractional_stock_splits' END AS reason
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, day ORDER BY exported_at DESC, date DESC) AS rn
  FROM (SELECT *, CAST(timezone('UTC', date) AS DATE) AS day FROM daily_history)
) WHERE rn = 1
"""

# Conformed daily bars (plus the original timestamp as bar_ts).
DAILY_BARS_SQL = f"""
SELECT symbol, day AS date, {cents('open')} AS open, {cents('high')} AS high, {cents('low')} AS low,
       {cents('close')} AS close, volume, CAST(dividends AS BIGINT) AS dividends,
       CAST(stock_splits AS BIGINT) AS stock_splits, date AS bar_ts
FROM ({CHOSEN_DAILY_ROWS_SQL}) WHERE reason IS NULL
"""

BACKFILL_DAILY_HISTORY_SQL = f"""
SELECT symbol, date, open, high, low, close, volume, dividends, stock_splits FROM ({DAILY_BARS_SQL})
"""

QUARANTINED_DAILY_ROWS_SQL = f"""
SELECT symbol, day AS date, exported_at, dividends, stock_splits, reason
FROM ({CHOSEN_DAILY_ROWS_SQL}) WHERE reason IS NOT NULL
"""


def _w(start: str, end: str) -> str:
    return f"OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN {start} AND {end})"


def _full(func: str, x: str, n: int) -> str:
    return f"CASE WHEN count({x}) {_w(f'{n - 1} PRECEDING', 'CURRENT ROW')} = {n} " \
           f"THEN {func}({x}) {_w(f'{n - 1} PRECEDING', 'CURRENT ROW')} END"


_LAG1 = "lag(close, 1) OVER (PARTITION BY symbol ORDER BY date)"

# Daily bars with every indicator and label column the daily jobs need.
DAILY_INDICATORS_SQL = f"""
WITH bars AS ({DAILY_BARS_SQL}),
d AS (SELECT *, close - {_LAG1} AS diff FROM bars),
g AS (SELECT *, CASE WHEN diff IS NOT NULL THEN greatest(diff, 0.0) END AS gain,
                CASE WHEN diff IS NOT NULL THEN greatest(-diff, 0.0) END AS loss FROM d),
base AS (
  SELECT *,
    CASE WHEN close <> 0 AND {_LAG1} <> 0 THEN ln(close / {_LAG1}) END AS log_return_1d,
    {', '.join(f"CASE WHEN {_full('max', 'close', n)} = {_full('min', 'close', n)} THEN {_full('max', 'close', n)} ELSE {_full('avg', 'close', n)} END AS rolling_mean_{n}, {_full('stddev_samp', 'close', n)} AS rolling_std_{n}, "
               f"{_full('max', 'close', n)} AS rolling_max_{n}, {_full('min', 'close', n)} AS rolling_min_{n}"
               for n in (7, 30, 90, 180))},
    close - lag(close, 3) OVER (PARTITION BY symbol ORDER BY date) AS momentum_3d,
    close - lag(close, 7) OVER (PARTITION BY symbol ORDER BY date) AS momentum_7d,
    {_full('avg', 'gain', 14)} AS avg_gain, {_full('avg', 'loss', 14)} AS avg_loss,
    {_full('avg', 'CAST(volume AS DOUBLE)', 7)} AS volume_mean_7,
    row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS pos,
    count(close) {_w('1 PRECEDING', '1 FOLLOWING')} AS n_centre,
    max(close) {_w('1 PRECEDING', '1 FOLLOWING')} AS max_centre,
    count(close) {_w('1 FOLLOWING', '3 FOLLOWING')} AS n_ahead,
    max(close) {_w('1 FOLLOWING', '3 FOLLOWING')} AS max_ahead,
    lead(close, 1) OVER (PARTITION BY symbol ORDER BY date) AS next_close
  FROM g
)
SELECT *,
  {', '.join(f"(close - rolling_mean_{n}) / (rolling_std_{n} + 1e-9) AS zscore_{n}" for n in (7, 30, 90, 180))},
  100.0 - 100.0 / (1.0 + avg_gain / (avg_loss + 1e-9)) AS rsi_14,
  volume / (volume_mean_7 + 1e-9) AS volume_spike,
  (close - rolling_min_30) / (rolling_max_30 - rolling_min_30 + 1e-9) AS position_in_range_30,
  CASE WHEN pos >= 2 AND n_centre = 3 AND max_centre >= 1.05::DOUBLE * close THEN 1 ELSE 0 END AS label_as_coded,
  CASE WHEN close IS NOT NULL AND next_close IS NOT NULL
       THEN CAST(next_close >= 1.05::DOUBLE * close AS INTEGER) END AS label_next_day,
  CASE WHEN close IS NOT NULL AND n_ahead = 3 THEN CAST(max_ahead >= 1.05::DOUBLE * close AS INTEGER) END AS label_3d
FROM base
"""

INDICATOR_LIST = (
    "log_return_1d, "
    + ", ".join(f"rolling_mean_{n}, rolling_std_{n}, rolling_max_{n}, rolling_min_{n}, zscore_{n}"
                for n in (7, 30, 90, 180))
    + ", momentum_3d, momentum_7d, rsi_14, volume_spike, position_in_range_30"
)
SERVING_LIST = "volume, log_return_1d, zscore_7, rolling_std_30, momentum_3d, rsi_14"

PRICE_RISE_LABELS_SQL = f"""
SELECT symbol, date, close, label_as_coded, label_next_day, label_3d FROM ({DAILY_INDICATORS_SQL})
"""

DAILY_SERVING_FEATURES_SQL = f"""
SELECT symbol, date, {SERVING_LIST} FROM ({DAILY_INDICATORS_SQL})
"""

MODEL_INPUTS_AND_LABEL_SQL = f"""
SELECT symbol, date, {SERVING_LIST}, label_as_coded AS target FROM ({DAILY_INDICATORS_SQL})
WHERE volume IS NOT NULL AND log_return_1d IS NOT NULL AND zscore_7 IS NOT NULL
  AND rolling_std_30 IS NOT NULL AND momentum_3d IS NOT NULL AND rsi_14 IS NOT NULL
"""


def _feature_table(label: str) -> str:
    cols = f"symbol, date, open, high, low, close, volume, {INDICATOR_LIST}, {label} AS target"
    checks = " AND ".join(f"{c.strip()} IS NOT NULL" for c in cols.replace(f"{label} AS target", label).split(","))
    return f"SELECT {cols} FROM ({DAILY_INDICATORS_SQL}) WHERE {checks}"


BUILD_FEATURE_TABLE_SQL = _feature_table("label_3d")
BUILD_FEATURE_TABLE_AS_CODED_SQL = _feature_table("label_as_coded")

FEATURE_TABLE_PROFILE_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS rows_in_year,
       sum(count(*)) OVER () AS total_rows, 34 AS total_columns
FROM ({BUILD_FEATURE_TABLE_SQL}) GROUP BY 1
"""

SPLIT_FEATURE_ROWS_SQL = f"""
SELECT *, CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY date) - 1
                    < floor(0.8 * count(*) OVER (PARTITION BY symbol)) THEN 'train' ELSE 'test' END AS split
FROM ({BUILD_FEATURE_TABLE_SQL})
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT symbol, split, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM ({SPLIT_FEATURE_ROWS_SQL}) GROUP BY symbol, split
"""

# Fold f of a class holds the integers p in [o, o+m) with p % 5 = f; the
# class's j-th row goes to the fold whose cumulative range contains j.
STRATIFIED_FOLDS_SQL = f"""
WITH train AS (SELECT symbol, date, target FROM ({SPLIT_FEATURE_ROWS_SQL}) WHERE split = 'train'),
classes AS (
  SELECT target, m, coalesce(sum(m) OVER (ORDER BY first_date, first_symbol
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o
  FROM (SELECT target, count(*) AS m, arg_min(date, (date, symbol)) AS first_date,
               arg_min(symbol, (date, symbol)) AS first_symbol FROM train GROUP BY target)
),
ranked AS (
  SELECT t.*, c.o, c.m, row_number() OVER (PARTITION BY t.target ORDER BY t.date, t.symbol) - 1 AS j
  FROM train t JOIN classes c USING (target)
),
folds AS (SELECT *, unnest(range(5)) AS f FROM ranked),
sizes AS (SELECT *, floor((o + m + 4 - f) / 5) - floor((o + 4 - f) / 5) AS size_f FROM folds),
bounds AS (
  SELECT symbol, date, target, j, f,
         sum(size_f) OVER (PARTITION BY symbol, date ORDER BY f) AS upper_f
  FROM sizes
)
SELECT symbol, date, target, CAST(min(f) AS INTEGER) AS fold
FROM bounds WHERE j < upper_f GROUP BY symbol, date, target
"""
