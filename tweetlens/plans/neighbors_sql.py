"""Reference SQL (DuckDB dialect) for the nearest-neighbour jobs."""

_PAIRS = """
WITH q AS (SELECT vec_id AS query_id, CAST(embedding AS DOUBLE[]) AS v,
                  CASE WHEN label IS NULL THEN NULL WHEN label % 2 = 1 THEN 1 ELSE 0 END AS b
           FROM embeddings WHERE vec_id % 10 = 0),
c AS (SELECT vec_id AS neighbor_id, CAST(embedding AS DOUBLE[]) AS v,
             CASE WHEN label % 2 = 1 THEN 1 ELSE 0 END AS b
      FROM embeddings WHERE vec_id % 10 <> 0 AND label IS NOT NULL),
qv AS (SELECT * FROM q WHERE v IS NOT NULL AND list_count(v) = len(v)
         AND list_dot_product(v, v) > 0),
cv AS (SELECT * FROM c WHERE v IS NOT NULL AND list_count(v) = len(v)
         AND list_dot_product(v, v) > 0),
pairs AS (
  SELECT qv.query_id, cv.neighbor_id,
         greatest(-1.0, least(1.0, list_dot_product(qv.v, cv.v)
             / (sqrt(list_dot_product(qv.v, qv.v)) * sqrt(list_dot_product(cv.v, cv.v))))) AS similarity,
         cv.b AS label
  FROM qv JOIN cv ON len(qv.v) = len(cv.v))"""

_RANKED = _PAIRS + """,
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY query_id
                     ORDER BY round(similarity, 9) DESC, neighbor_id) AS INTEGER) AS rank FROM pairs),
top AS (SELECT * FROM ranked WHERE rank <= 10),
votes AS (SELECT q.query_id, q.b, CAST(count(top.neighbor_id) AS INTEGER) AS found,
                 CAST(coalesce(sum(top.label), 0) AS INTEGER) AS positives
          FROM q LEFT JOIN top USING (query_id) GROUP BY q.query_id, q.b),
pred AS (SELECT query_id, b, found, positives,
                CASE WHEN found > 0 THEN CASE WHEN 2 * positives >= found THEN 1 ELSE 0 END END AS prediction
         FROM votes)"""

COSINE_JOIN_SQL = _PAIRS + "\nSELECT query_id, neighbor_id, similarity FROM pairs"

ATTACH_LABELS_SQL = _PAIRS + "\nSELECT query_id, neighbor_id, similarity, label FROM pairs"

TOP_K_NEIGHBORS_SQL = _RANKED + "\nSELECT query_id, rank, neighbor_id, similarity, label FROM top"

KNN_VOTE_SQL = _RANKED + "\nSELECT query_id, found, positives, prediction FROM pred"

KNN_VOTE_AS_CODED_SQL = _PAIRS + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id
                     ORDER BY abs(round(similarity, 9)), neighbor_id) AS rank FROM pairs),
top AS (SELECT * FROM ranked WHERE rank <= 10),
votes AS (SELECT q.query_id, CAST(count(top.neighbor_id) AS INTEGER) AS found,
                 CAST(coalesce(sum(top.label), 0) AS INTEGER) AS positives
          FROM q LEFT JOIN top USING (query_id) GROUP BY q.query_id)
SELECT query_id, found, positives,
       CASE WHEN found > 0 THEN CASE WHEN positives >= 5 THEN 1 ELSE 0 END END AS prediction
FROM votes"""

EVALUATE_KNN_SQL = _RANKED + """,
cnt AS (SELECT count(*) FILTER (WHERE prediction = 1 AND b = 1) AS tp,
             count(*) FILTER (WHERE prediction = 1 AND b = 0) AS fp,
             count(*) FILTER (WHERE prediction = 0 AND b = 1) AS fn,
             count(*) FILTER (WHERE prediction = 0 AND b = 0) AS tn
      FROM pred WHERE prediction IS NOT NULL AND b IS NOT NULL)
SELECT tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1
FROM cnt"""
