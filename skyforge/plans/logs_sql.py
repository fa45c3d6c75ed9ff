"""Reference SQL (DuckDB dialect) stating what the run-log reports return."""

TRAINING_LOG_DEDUP_SQL = """
SELECT DISTINCT * FROM training_runs
"""

TRAINING_LEADERBOARD_SQL = """
WITH d AS (SELECT DISTINCT * FROM training_runs),
t AS (
  SELECT algorithm, model_tag, count(*) AS n_runs, count(DISTINCT sweep_id) AS n_sweeps, avg(auc) AS mean_auc,
         max(auc) AS max_auc, avg(accuracy) AS mean_accuracy
  FROM d GROUP BY algorithm, model_tag
)
SELECT *, CAST(row_number() OVER (PARTITION BY algorithm ORDER BY mean_auc DESC NULLS LAST, model_tag) AS INTEGER)
          AS rank_in_algorithm
FROM t
"""

METRIC_STABILITY_PER_TAG_SQL = """
WITH d AS (SELECT DISTINCT * FROM training_runs)
SELECT model_tag, count(*) AS n_runs, count(auc) AS n_auc, stddev_samp(auc) AS auc_stddev,
       max(auc) - min(auc) AS auc_range, stddev_samp(accuracy) AS accuracy_stddev
FROM d GROUP BY model_tag
"""

LATEST_RUN_PER_TAG_SQL = """
SELECT model_tag, sweep_id, algorithm, num_trees, max_iter, reg_param, auc, accuracy, logged_at FROM (
  SELECT *, row_number() OVER (PARTITION BY model_tag ORDER BY logged_at DESC, sweep_id DESC) AS rn
  FROM training_runs
) WHERE rn = 1
"""

EVALUATION_LOG_LATEST_PER_TAG_SQL = """
SELECT model_tag, sweep_id, algorithm, model_path, auc, accuracy, logged_at FROM (
  SELECT *, regexp_extract(regexp_replace(model_path, '/+$', ''), '([^/]*)$', 1) AS model_tag
  FROM evaluation_runs
) QUALIFY row_number() OVER (PARTITION BY model_tag ORDER BY logged_at DESC, sweep_id DESC) = 1
"""

HOLDOUT_VS_FULL_METRICS_SQL = """
WITH t AS (
  SELECT sweep_id, model_tag, min(algorithm) AS algorithm, avg(auc) AS holdout_auc,
         avg(accuracy) AS holdout_accuracy
  FROM (SELECT DISTINCT * FROM training_runs) GROUP BY sweep_id, model_tag
),
e AS (
  SELECT sweep_id, regexp_extract(regexp_replace(model_path, '/+$', ''), '([^/]*)$', 1) AS model_tag,
         avg(auc) AS full_auc, avg(accuracy) AS full_accuracy
  FROM (SELECT DISTINCT * FROM evaluation_runs) GROUP BY 1, 2
)
SELECT t.sweep_id, t.model_tag, algorithm, holdout_auc, holdout_accuracy, full_auc, full_accuracy,
       full_auc - holdout_auc AS auc_gap, full_accuracy - holdout_accuracy AS accuracy_gap
FROM t LEFT JOIN e USING (sweep_id, model_tag)
"""

SWEEP_COMPLETENESS_SQL = """
WITH e AS (
  SELECT sweep_id, regexp_extract(regexp_replace(model_path, '/+$', ''), '([^/]*)$', 1) AS model_tag, logged_at
  FROM evaluation_runs
),
tt AS (SELECT DISTINCT sweep_id, model_tag FROM training_runs),
per AS (
  SELECT tt.sweep_id, count(*) AS n_trained,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM e WHERE e.sweep_id = tt.sweep_id AND e.model_tag = tt.model_tag))
           AS n_evaluated,
         count(*) FILTER (WHERE model_tag IN ('rf_t10', 'rf_t50', 'rf_t100', 'lr_i5_r0.0', 'lr_i5_r0.1',
                                              'lr_i20_r0.0', 'lr_i20_r0.1', 'svm_i5_r0.0', 'svm_i5_r0.1',
                                              'svm_i20_r0.0', 'svm_i20_r0.1')) = 11 AS default_grid
  FROM tt GROUP BY tt.sweep_id
),
span AS (
  SELECT sweep_id, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at FROM (
    SELECT sweep_id, logged_at FROM training_runs
    UNION ALL SELECT sweep_id, logged_at FROM e WHERE sweep_id IN (SELECT sweep_id FROM training_runs)
  ) GROUP BY sweep_id
)
SELECT per.sweep_id, n_trained, n_evaluated, n_trained - n_evaluated AS n_unevaluated, default_grid,
       first_logged_at, last_logged_at
FROM per JOIN span USING (sweep_id)
"""
