"""SQL statements (DuckDB dialect) for evaluating logged predictions."""

from __future__ import annotations

from barflow.plans.daily_sql import PRICE_RISE_LABELS_SQL

FIRST_LOGGINGS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY scored_at, log_id) AS rn
  FROM prediction_log WHERE request_id IS NOT NULL
) WHERE rn = 1
UNION ALL BY NAME
SELECT *, 1 AS rn FROM prediction_log WHERE request_id IS NULL
"""

REALIZED_OUTCOMES_SQL = f"""
SELECT l.log_id, l.request_id, l.symbol, l.bar_time, l.model_version,
       CAST(year(timezone('UTC', l.bar_time)) AS INTEGER) AS year, l.score, b.label_3d AS target
FROM ({FIRST_LOGGINGS_SQL}) l
LEFT JOIN ({PRICE_RISE_LABELS_SQL}) b
  ON b.symbol = l.symbol AND b.date = CAST(timezone('UTC', l.bar_time) AS DATE)
"""

EVALUATED_SQL = f"SELECT * FROM ({REALIZED_OUTCOMES_SQL}) WHERE score IS NOT NULL AND target IS NOT NULL"

# Mann-Whitney form: mean rank of the positives, with tied scores sharing
# their average rank.
LOGGED_AUC_BY_YEAR_SQL = f"""
WITH r AS (
  SELECT model_version, year, target,
         rank() OVER (PARTITION BY model_version, year ORDER BY score)
           + (count(*) OVER (PARTITION BY model_version, year, score) - 1) / 2.0 AS mid_rank
  FROM ({EVALUATED_SQL})
)
SELECT model_version, year, count(*) AS rows, sum(target) AS positives,
       CASE WHEN sum(target) > 0 AND sum(1 - target) > 0
            THEN (sum(CASE WHEN target = 1 THEN mid_rank END) - sum(target) * (sum(target) + 1) / 2.0)
                 / (sum(target) * sum(1 - target)) END AS auc
FROM r GROUP BY model_version, year
"""

_PRED = f"SELECT *, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS pred FROM ({EVALUATED_SQL})"

LOGGED_PRECISION_RECALL_BY_YEAR_SQL = f"""
SELECT model_version, year, tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM (SELECT model_version, year, count(*) FILTER (pred = 1 AND target = 1) AS tp,
             count(*) FILTER (pred = 1 AND target = 0) AS fp, count(*) FILTER (pred = 0 AND target = 1) AS fn
      FROM ({_PRED}) GROUP BY model_version, year)
"""

LOGGED_PRECISION_RECALL_BY_THRESHOLD_SQL = f"""
SELECT threshold, model_version, year, tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM (
  SELECT t.threshold, e.model_version, e.year,
         count(*) FILTER (e.score >= t.threshold AND e.target = 1) AS tp,
         count(*) FILTER (e.score >= t.threshold AND e.target = 0) AS fp,
         count(*) FILTER (e.score < t.threshold AND e.target = 1) AS fn
  FROM ({EVALUATED_SQL}) e JOIN (VALUES (0.3::DOUBLE), (0.5::DOUBLE)) t(threshold) ON TRUE
  GROUP BY t.threshold, e.model_version, e.year
)
"""

LOGGED_CLASSIFICATION_REPORT_SQL = f"""
WITH c AS (
  SELECT model_version, count(*) FILTER (pred = 1 AND target = 1) AS tp, count(*) FILTER (pred = 1 AND target = 0) AS fp,
         count(*) FILTER (pred = 0 AND target = 1) AS fn, count(*) FILTER (pred = 0 AND target = 0) AS tn
  FROM ({_PRED}) GROUP BY model_version
),
m AS (
  SELECT *, tn + fp AS s0, tp + fn AS s1, tp + fp + fn + tn AS n,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1
  FROM c
),
f AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1
  FROM m
)
SELECT model_version, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model_version, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model_version, 'accuracy', NULL, NULL, (tp + tn) / n, n FROM f
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT model_version, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
                 (f0 * s0 + f1 * s1) / n, n FROM f
"""

LOGGED_SCORE_POSITIONS_SQL = f"""
SELECT log_id, symbol, target, score,
       (row_number() OVER (PARTITION BY symbol, target ORDER BY bar_time, log_id) - 1)
         / count(*) OVER (PARTITION BY symbol, target) AS position
FROM ({EVALUATED_SQL})
"""
