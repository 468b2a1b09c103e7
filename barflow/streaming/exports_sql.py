"""SQL statement (DuckDB dialect) of the daily layer that merged vendor exports add up to."""

from barflow.plans.daily_sql import CHOSEN_DAILY_ROWS_SQL, DAILY_BARS_SQL, cents

MERGED_DAILY_EXPORTS_SQL = f"""
WITH held AS (
  SELECT symbol, day, count(DISTINCT exported_at) AS exports,
         first(close ORDER BY exported_at, date DESC) AS close
  FROM (SELECT *, CAST(timezone('UTC', date) AS DATE) AS day FROM daily_history) GROUP BY symbol, day)
SELECT b.symbol, b.date, b.open, b.high, b.low, b.close, b.volume, b.dividends, b.stock_splits, c.exported_at, h.exports,
       {cents('h.close')} AS first_close
FROM ({DAILY_BARS_SQL}) b
JOIN ({CHOSEN_DAILY_ROWS_SQL}) c ON c.symbol = b.symbol AND c.day = b.date
JOIN held h ON h.symbol = b.symbol AND h.day = b.date
"""
