"""What the stream of daily bars holds once all minute bars have arrived, as SQL over the source table."""

CURRENT_DAILY_BARS_SQL = """
WITH rounded AS (
    SELECT symbol, bar_time, volume, polled_at, source_file,
           CASE WHEN NOT isnan(open) THEN round_even(open * 100, 0) / 100 END AS open,
           CASE WHEN NOT isnan(high) THEN round_even(high * 100, 0) / 100 END AS high,
           CASE WHEN NOT isnan(low) THEN round_even(low * 100, 0) / 100 END AS low,
           CASE WHEN NOT isnan(close) THEN round_even(close * 100, 0) / 100 END AS close
    FROM minute_bars
), final AS (
    SELECT *, first_value(close) OVER (PARTITION BY symbol, bar_time ORDER BY polled_at, source_file) AS first_close
    FROM rounded
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY polled_at DESC, source_file DESC) = 1
)
SELECT symbol, CAST(bar_time AS DATE) AS date, count(*) AS minutes,
       arg_min(open, bar_time) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, bar_time) AS close, CAST(sum(volume) AS BIGINT) AS volume,
       count(*) FILTER (close IS DISTINCT FROM first_close) AS corrected_minutes,
       count(*) FILTER (CAST(polled_at AS DATE) > CAST(bar_time AS DATE)) AS late_minutes
FROM final WHERE close > 0 GROUP BY ALL
"""
