"""What the monitoring jobs return, as SQL over the source tables."""

RECONCILE_DAILY_BARS_SQL = """
WITH rounded AS (
    SELECT symbol, bar_time, volume, polled_at, source_file,
           CASE WHEN NOT isnan(open) THEN round_even(open * 100, 0) / 100 END AS open,
           CASE WHEN NOT isnan(high) THEN round_even(high * 100, 0) / 100 END AS high,
           CASE WHEN NOT isnan(low) THEN round_even(low * 100, 0) / 100 END AS low,
           CASE WHEN NOT isnan(close) THEN round_even(close * 100, 0) / 100 END AS close
    FROM minute_bars
), final AS (
    SELECT * FROM rounded
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY polled_at DESC, source_file DESC) = 1
), days AS (
    SELECT symbol, CAST(bar_time AS DATE) AS date, count(*) AS minutes,
           arg_min(open, bar_time) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, bar_time) AS close, CAST(sum(volume) AS BIGINT) AS volume
    FROM final WHERE close > 0 GROUP BY ALL
), vendor AS (
    SELECT symbol, CAST(date AS DATE) AS date, dividends, stock_splits, volume AS vendor_volume,
           CASE WHEN NOT isnan(close) THEN round_even(close * 100, 0) / 100 END AS vendor_close
    FROM daily_history
    QUALIFY row_number() OVER (PARTITION BY symbol, CAST(date AS DATE) ORDER BY exported_at DESC, daily_history.date DESC) = 1
)
SELECT symbol, date, minutes, open, high, low, close, volume, vendor_close, vendor_volume,
       close / nullif(vendor_close, 0) - 1 AS close_gap
FROM days LEFT JOIN (
    SELECT * FROM vendor WHERE coalesce(dividends = trunc(dividends), true) AND coalesce(stock_splits = trunc(stock_splits), true)
) USING (symbol, date)
"""
