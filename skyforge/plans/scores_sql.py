"""Reference SQL (DuckDB dialect) stating what the score-table jobs return."""

AUC_PER_MODEL_SQL = """
WITH s AS (
  SELECT model_tag, score, count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label = 0.0) AS neg
  FROM predictions WHERE score IS NOT NULL GROUP BY model_tag, score
),
c AS (
  SELECT *, sum(pos) OVER (PARTITION BY model_tag ORDER BY score DESC
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - pos AS pos_above
  FROM s
)
SELECT model_tag, sum(pos + neg)::BIGINT AS n_rows, sum(pos)::BIGINT AS n_positive, sum(neg)::BIGINT AS n_negative,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(neg * (pos_above + 0.5 * pos)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
FROM c GROUP BY model_tag
"""

ROC_CURVE_PER_MODEL_SQL = """
WITH s AS (
  SELECT model_tag, score, count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label = 0.0) AS neg
  FROM predictions WHERE score IS NOT NULL GROUP BY model_tag, score
),
c AS (
  SELECT model_tag, score,
         sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
         sum(pos) OVER (PARTITION BY model_tag) AS p, sum(neg) OVER (PARTITION BY model_tag) AS n
  FROM s WINDOW w AS (PARTITION BY model_tag ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT model_tag, score AS threshold, cum_neg / NULLIF(n, 0) AS fpr, cum_pos / NULLIF(p, 0) AS tpr FROM c
UNION ALL
SELECT model_tag, NULL AS threshold, CASE WHEN sum(neg) > 0 THEN 0.0 END AS fpr,
       CASE WHEN sum(pos) > 0 THEN 0.0 END AS tpr
FROM s GROUP BY model_tag
"""

ACCURACY_PER_MODEL_SQL = """
SELECT model_tag, count(*) AS n_rows, count(*) FILTER (WHERE prediction = label) AS n_correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM predictions GROUP BY model_tag
"""

CONFUSION_MATRIX_PER_MODEL_SQL = """
WITH classes AS (
  SELECT DISTINCT model_tag, label AS c FROM predictions
  UNION SELECT DISTINCT model_tag, prediction FROM predictions
),
grid AS (SELECT a.model_tag, a.c AS label, b.c AS prediction FROM classes a JOIN classes b USING (model_tag)),
counts AS (SELECT model_tag, label, prediction, count(*) AS n FROM predictions GROUP BY ALL)
SELECT g.model_tag, g.label, g.prediction, coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN counts c USING (model_tag, label, prediction)
"""

BEST_MODEL_BY_AUC_SQL = f"""
WITH a AS ({AUC_PER_MODEL_SQL}),
acc AS ({ACCURACY_PER_MODEL_SQL}),
t AS (
  SELECT acc.model_tag, split_part(acc.model_tag, '_', 1) AS family, a.auc, acc.accuracy
  FROM acc LEFT JOIN a USING (model_tag)
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY family ORDER BY auc DESC NULLS LAST, model_tag) AS rk,
         count(*) OVER (PARTITION BY family) AS n_models
  FROM t
)
SELECT family, model_tag, auc, accuracy, n_models FROM r WHERE rk = 1 AND auc IS NOT NULL
"""

ACCURACY_BY_FIELD_SQL = """
WITH f AS (SELECT obj_id, any_value(field_id) AS field_id FROM sky_objects GROUP BY obj_id)
SELECT p.model_tag, f.field_id, count(*) AS n_rows, count(*) FILTER (WHERE p.prediction = p.label) AS n_correct,
       count(*) FILTER (WHERE p.prediction = p.label) / count(*) AS accuracy
FROM predictions p JOIN f USING (obj_id)
GROUP BY p.model_tag, f.field_id
"""

STREAMING_MODEL_ACCURACY_SQL = """
SELECT model_tag, CAST(scored_at AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE prediction = label) AS n_correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM predictions GROUP BY ALL
"""

ROC_OPERATING_POINTS_SQL = f"""
WITH r AS ({ROC_CURVE_PER_MODEL_SQL})
SELECT model_tag, threshold, tpr, fpr, tpr - fpr AS youden_j FROM r
WHERE threshold IS NOT NULL AND tpr IS NOT NULL AND fpr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_tag ORDER BY tpr - fpr DESC, threshold DESC) = 1
"""

MODEL_CALIBRATION_PER_MODEL_SQL = """
SELECT model_tag, CAST(least(floor(score * 10), 9) AS INTEGER) AS bin, count(*) AS n_rows,
       avg(score) AS mean_score, avg(CASE WHEN label = 1.0 THEN 1.0 ELSE 0.0 END) AS positive_share
FROM predictions
WHERE score IS NOT NULL AND split_part(model_tag, '_', 1) IN ('rf', 'lr')
GROUP BY ALL
"""

ACCURACY_BY_FIELD_QUALITY_SQL = """
WITH o AS (SELECT obj_id, any_value(field_id) AS field_id FROM sky_objects GROUP BY obj_id),
g AS (SELECT o.obj_id, f.quality FROM o LEFT JOIN survey_fields f ON o.field_id = f.field_id)
SELECT p.model_tag, g.quality, count(*) AS n_rows, count(*) FILTER (WHERE p.prediction = p.label) AS n_correct,
       count(*) FILTER (WHERE p.prediction = p.label) / count(*) AS accuracy
FROM predictions p JOIN g USING (obj_id)
GROUP BY p.model_tag, g.quality
"""

MODEL_PAIR_SIGNIFICANCE_SQL = """
WITH latest AS (
    SELECT model_tag, obj_id, prediction = label AS is_right
    FROM predictions
    QUALIFY row_number() OVER (PARTITION BY model_tag, obj_id
                               ORDER BY scored_at DESC, prediction DESC, label DESC) = 1
), counts AS (
    SELECT a.model_tag AS model_a, b.model_tag AS model_b, count(*) AS n_common,
           count(*) FILTER (WHERE a.is_right AND NOT b.is_right) AS n_only_a,
           count(*) FILTER (WHERE b.is_right AND NOT a.is_right) AS n_only_b
    FROM latest a JOIN latest b ON a.obj_id = b.obj_id AND a.model_tag < b.model_tag
    GROUP BY ALL
), tested AS (
    SELECT *, (n_only_a - n_only_b) ** 2 / nullif(n_only_a + n_only_b, 0)::DOUBLE AS statistic FROM counts
)
SELECT *, coalesce(statistic > 3.841, false) AS differs FROM tested
"""
