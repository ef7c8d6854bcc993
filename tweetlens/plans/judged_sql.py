"""Reference SQL (DuckDB dialect) for the judged-log jobs."""

_LONG = """
WITH long AS (
  SELECT 'log_reg' AS model, log_reg AS p, true_label AS l FROM judged_tweets
  UNION ALL SELECT 'rand_forest', rand_forest, true_label FROM judged_tweets
  UNION ALL SELECT 'knn', knn, true_label FROM judged_tweets)"""

CONFUSION_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE rand_forest = 1 AND true_label = 1) AS tp,
       count(*) FILTER (WHERE rand_forest = 1 AND true_label <> 1) AS fp,
       count(*) FILTER (WHERE rand_forest <> 1 AND rand_forest <> true_label) AS fn,
       count(*) FILTER (WHERE rand_forest = true_label AND rand_forest <> 1) AS tn
FROM judged_tweets"""

PRECISION_RECALL_F1_SQL = """
WITH c AS (""" + CONFUSION_COUNTS_SQL + """)
SELECT CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c"""

MODEL_AGREEMENT_JUDGED_SQL = """
WITH pairs AS (
  SELECT 'log_reg/rand_forest' AS pair, log_reg AS a, rand_forest AS b FROM judged_tweets
  UNION ALL SELECT 'log_reg/knn', log_reg, knn FROM judged_tweets
  UNION ALL SELECT 'rand_forest/knn', rand_forest, knn FROM judged_tweets)
SELECT pair, count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS rows,
       count(*) FILTER (WHERE a = b) AS agree,
       CASE WHEN count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE a = b) / count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) END
         AS agree_rate
FROM pairs GROUP BY pair"""

THRESHOLD_SWEEP_BY_MODEL_SQL = _LONG + """,
scored AS (SELECT model, CAST(p AS DOUBLE) AS score, l FROM long WHERE p IS NOT NULL AND l IS NOT NULL),
totals AS (SELECT model, count(*) FILTER (WHERE l = 1) AS P FROM scored GROUP BY model),
th AS (SELECT DISTINCT model, score AS t FROM scored),
sweep AS (
  SELECT th.model, th.t,
         count(*) FILTER (WHERE s.score >= th.t AND s.l = 1) AS tp,
         count(*) FILTER (WHERE s.score >= th.t AND s.l <> 1) AS fp
  FROM th JOIN scored s ON s.model = th.model GROUP BY th.model, th.t),
f1 AS (SELECT sweep.model, t, 2.0 * tp / (2 * tp + fp + (P - tp)) AS f1
       FROM sweep JOIN totals USING (model)),
buckets AS (SELECT model, round_even(t * 100, 0) / 100 AS threshold, avg(f1) AS f1
            FROM f1 GROUP BY model, round_even(t * 100, 0) / 100 HAVING round_even(t * 100, 0) / 100 > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold) AS rn FROM buckets)
SELECT model, threshold, f1 FROM ranked WHERE rn = 1"""
