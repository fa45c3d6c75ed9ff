"""Reference SQL (DuckDB dialect) stating what the catalogue jobs return.

Each constant is a query over the raw tables registered as views under their
own names.  The test suite runs these in DuckDB and compares the rows with the
Spark jobs' output.
"""

# Clean rows of the modelling projection, shared by several queries below.
_CLEAN = """
SELECT obj_id, ra, dec, u, g, r, i, z, r_petro, redshift, type, field_id, loaded_at
FROM sky_objects
WHERE obj_id IS NOT NULL AND type IS NOT NULL
  AND ra IS NOT NULL AND NOT isnan(ra) AND dec IS NOT NULL AND NOT isnan(dec)
  AND u IS NOT NULL AND NOT isnan(u) AND g IS NOT NULL AND NOT isnan(g)
  AND r IS NOT NULL AND NOT isnan(r) AND i IS NOT NULL AND NOT isnan(i)
  AND z IS NOT NULL AND NOT isnan(z) AND r_petro IS NOT NULL AND NOT isnan(r_petro)
  AND redshift IS NOT NULL AND NOT isnan(redshift)
  AND obj_id <> -999 AND ra <> -999 AND dec <> -999 AND u <> -999 AND g <> -999 AND r <> -999
  AND i <> -999 AND z <> -999 AND r_petro <> -999 AND redshift <> -999
"""

NUMERIC_PROJECTION_SQL = """
SELECT obj_id, field_id, ra, dec, u, g, r, i, z, r_petro, redshift, plate, mjd, fiber_id FROM sky_objects
"""

DROP_MISSING_ROWS_SQL = """
SELECT obj_id, ra, dec, u, g, r, i, z, r_petro, redshift, type FROM sky_objects
WHERE obj_id IS NOT NULL AND type IS NOT NULL
  AND ra IS NOT NULL AND NOT isnan(ra) AND dec IS NOT NULL AND NOT isnan(dec)
  AND u IS NOT NULL AND NOT isnan(u) AND g IS NOT NULL AND NOT isnan(g)
  AND r IS NOT NULL AND NOT isnan(r) AND i IS NOT NULL AND NOT isnan(i)
  AND z IS NOT NULL AND NOT isnan(z) AND r_petro IS NOT NULL AND NOT isnan(r_petro)
  AND redshift IS NOT NULL AND NOT isnan(redshift)
"""

DROP_SENTINEL_ROWS_SQL = f"""
SELECT obj_id, ra, dec, u, g, r, i, z, r_petro, redshift, type FROM ({_CLEAN}) c
"""

BINARY_LABEL_SQL = """
SELECT obj_id, loaded_at, CASE WHEN type = 'galaxy' THEN 0.0 ELSE 1.0 END::DOUBLE AS label FROM sky_objects
"""

MISSING_PROFILE_SQL = """
SELECT column_name, n_missing FROM (
  SELECT count(*) FILTER (WHERE obj_id IS NULL) AS obj_id,
         count(*) FILTER (WHERE field_id IS NULL) AS field_id,
         count(*) FILTER (WHERE ra IS NULL OR isnan(ra)) AS ra,
         count(*) FILTER (WHERE dec IS NULL OR isnan(dec)) AS dec,
         count(*) FILTER (WHERE u IS NULL OR isnan(u)) AS u,
         count(*) FILTER (WHERE g IS NULL OR isnan(g)) AS g,
         count(*) FILTER (WHERE r IS NULL OR isnan(r)) AS r,
         count(*) FILTER (WHERE i IS NULL OR isnan(i)) AS i,
         count(*) FILTER (WHERE z IS NULL OR isnan(z)) AS z,
         count(*) FILTER (WHERE r_petro IS NULL OR isnan(r_petro)) AS r_petro,
         count(*) FILTER (WHERE redshift IS NULL OR isnan(redshift)) AS redshift,
         count(*) FILTER (WHERE plate IS NULL) AS plate,
         count(*) FILTER (WHERE mjd IS NULL) AS mjd,
         count(*) FILTER (WHERE fiber_id IS NULL) AS fiber_id,
         count(*) FILTER (WHERE type IS NULL) AS type,
         count(*) FILTER (WHERE obs_time IS NULL) AS obs_time,
         count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at,
         count(*) FILTER (WHERE notes IS NULL) AS notes
  FROM sky_objects
) UNPIVOT (n_missing FOR column_name IN
  (obj_id, field_id, ra, dec, u, g, r, i, z, r_petro, redshift, plate, mjd, fiber_id, type, obs_time, loaded_at, notes))
"""

SENTINEL_PROFILE_SQL = """
SELECT column_name, n_sentinel FROM (
  SELECT count(*) FILTER (WHERE obj_id = -999) AS obj_id, count(*) FILTER (WHERE field_id = -999) AS field_id,
         count(*) FILTER (WHERE ra = -999) AS ra, count(*) FILTER (WHERE dec = -999) AS dec,
         count(*) FILTER (WHERE u = -999) AS u, count(*) FILTER (WHERE g = -999) AS g,
         count(*) FILTER (WHERE r = -999) AS r, count(*) FILTER (WHERE i = -999) AS i,
         count(*) FILTER (WHERE z = -999) AS z, count(*) FILTER (WHERE r_petro = -999) AS r_petro,
         count(*) FILTER (WHERE redshift = -999) AS redshift, count(*) FILTER (WHERE plate = -999) AS plate,
         count(*) FILTER (WHERE mjd = -999) AS mjd, count(*) FILTER (WHERE fiber_id = -999) AS fiber_id
  FROM sky_objects
) UNPIVOT (n_sentinel FOR column_name IN
  (obj_id, field_id, ra, dec, u, g, r, i, z, r_petro, redshift, plate, mjd, fiber_id))
"""

TABLE_SUMMARY_SQL = f"""
SELECT count(*) AS n_rows, 11 AS n_columns FROM ({_CLEAN}) c
"""

PREVIEW_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY obj_id, loaded_at, ra) AS INTEGER) AS position,
       obj_id, ra, dec, u, g, r, i, z, r_petro, redshift, type, loaded_at
FROM ({_CLEAN}) c ORDER BY obj_id, loaded_at, ra LIMIT 5
"""

CLEANING_REPORT_SQL = f"""
SELECT 'raw' AS stage, 1 AS stage_order, (SELECT count(*) FROM sky_objects) AS n
UNION ALL SELECT 'after_missing', 2, (SELECT count(*) FROM ({DROP_MISSING_ROWS_SQL}) m)
UNION ALL SELECT 'after_sentinel', 3, (SELECT count(*) FROM ({_CLEAN}) c)
UNION ALL SELECT 'label_0', 4, (SELECT count(*) FROM ({_CLEAN}) c WHERE type = 'galaxy')
UNION ALL SELECT 'label_1', 5, (SELECT count(*) FROM ({_CLEAN}) c WHERE type <> 'galaxy')
UNION ALL SELECT 'columns', 6, 11
"""

TYPE_VARIANTS_CENSUS_SQL = """
SELECT type AS type_raw, count(*) AS n_rows,
       CASE WHEN type IS NULL THEN NULL WHEN type = 'galaxy' THEN 0.0 ELSE 1.0 END::DOUBLE AS label,
       lower(regexp_replace(type, '^[\\s\\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\s\\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g')) AS type_normalised
FROM sky_objects GROUP BY type
"""

KEYED_SPLIT_SQL = """
SELECT obj_id, CAST(('0x' || substr(md5('33:' || obj_id), 1, 8))::BIGINT % 10000 AS INTEGER) AS bucket,
       ('0x' || substr(md5('33:' || obj_id), 1, 8))::BIGINT % 10000 >= 8000 AS is_test
FROM (SELECT DISTINCT obj_id FROM sky_objects) d
"""

KEYED_SPLIT_BALANCE_SQL = f"""
WITH t AS (
  SELECT CASE WHEN ('0x' || substr(md5('33:' || obj_id), 1, 8))::BIGINT % 10000 >= 8000 THEN 'test' ELSE 'train' END AS split,
         CASE WHEN type = 'galaxy' THEN 0.0 ELSE 1.0 END::DOUBLE AS label
  FROM ({_CLEAN}) c),
grid AS (SELECT * FROM (VALUES ('train'), ('test')) s(split), (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) l(label)),
counts AS (SELECT g.split, g.label, count(t.split) AS n_rows FROM grid g LEFT JOIN t USING (split, label)
           GROUP BY g.split, g.label)
SELECT split, label, n_rows,
       n_rows / NULLIF(sum(n_rows) OVER (PARTITION BY split), 0) AS share
FROM counts
"""

CLASS_BALANCE_BY_FIELD_SQL = f"""
SELECT c.field_id, count(*) AS n_rows, count(*) FILTER (WHERE type <> 'galaxy') AS n_positive,
       count(*) FILTER (WHERE type <> 'galaxy') / count(*) AS positive_share,
       any_value(f.run) AS run, any_value(f.camcol) AS camcol, any_value(f.quality) AS quality
FROM ({_CLEAN}) c LEFT JOIN survey_fields f ON c.field_id = f.field_id
GROUP BY c.field_id
"""

MISSING_PROFILE_BY_FIELD_SQL = """
WITH m AS (
  SELECT field_id, column_name, value FROM sky_objects
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (u, g, r, i, z, r_petro, redshift))
)
SELECT m.field_id, column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(value)) AS n_nan,
       count(*) FILTER (WHERE value = -999) AS n_sentinel,
       (count(*) FILTER (WHERE value IS NULL) + count(*) FILTER (WHERE isnan(value))
        + count(*) FILTER (WHERE value = -999)) / count(*) AS missing_share,
       any_value(f.quality) AS quality
FROM m LEFT JOIN survey_fields f ON m.field_id = f.field_id
GROUP BY m.field_id, column_name
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(obs_time AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(obs_time) > 86400000000) AS n_late,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(obs_time) > 86400000000) / count(*) AS late_share,
       max(epoch_us(loaded_at) - epoch_us(obs_time)) / 3600000000.0 AS max_delay_hours
FROM sky_objects WHERE obs_time IS NOT NULL GROUP BY 1
"""

DEDUP_CATALOG_ROWS_SQL = """
SELECT obj_id, field_id, ra, dec, u, g, r, i, z, r_petro, redshift, plate, mjd, fiber_id, type, obs_time,
       loaded_at, notes, count(*) AS n_copies
FROM sky_objects
GROUP BY ALL
"""

REOBSERVATION_DRIFT_SQL = """
WITH d AS (SELECT DISTINCT * FROM sky_objects)
SELECT obj_id, count(*) AS n_observations, min(obs_time) AS first_obs_time, max(obs_time) AS last_obs_time,
       min(r) FILTER (WHERE r IS NOT NULL AND NOT isnan(r) AND r <> -999) AS r_min,
       max(r) FILTER (WHERE r IS NOT NULL AND NOT isnan(r) AND r <> -999) AS r_max,
       max(r) FILTER (WHERE r IS NOT NULL AND NOT isnan(r) AND r <> -999)
         - min(r) FILTER (WHERE r IS NOT NULL AND NOT isnan(r) AND r <> -999) AS r_range
FROM d GROUP BY obj_id HAVING count(*) >= 2
"""

FEATURE_SUMMARY_STATS_SQL = f"""
SELECT feature, position, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, max(value) AS max_value
FROM (
  SELECT feature, value,
         CAST(list_position(['ra','dec','u','g','r','i','z','r_petro','redshift'], feature) AS INTEGER) AS position
  FROM ({_CLEAN}) c UNPIVOT (value FOR feature IN (ra, dec, u, g, r, i, z, r_petro, redshift))
) GROUP BY feature, position
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT obj_id, [ra, dec, u, g, r, i, z, r_petro, redshift] AS features,
       CASE WHEN type = 'galaxy' THEN 0.0 ELSE 1.0 END::DOUBLE AS label
FROM ({_CLEAN}) c
"""

CATALOG_LATEST_OBSERVATION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY obj_id) AS n_rows,
         row_number() OVER (PARTITION BY obj_id ORDER BY obs_time DESC NULLS LAST, loaded_at DESC,
           field_id DESC NULLS LAST, ra DESC NULLS LAST, dec DESC NULLS LAST, u DESC NULLS LAST,
           g DESC NULLS LAST, r DESC NULLS LAST, i DESC NULLS LAST, z DESC NULLS LAST, r_petro DESC NULLS LAST,
           redshift DESC NULLS LAST, plate DESC NULLS LAST, mjd DESC NULLS LAST, fiber_id DESC NULLS LAST,
           type DESC NULLS LAST, obs_time DESC NULLS LAST, loaded_at DESC NULLS LAST, notes DESC NULLS LAST) AS rn
  FROM sky_objects
) WHERE rn = 1
"""

CORRELATION_MATRIX_SQL = f"""
WITH c AS ({_CLEAN}),
f AS (SELECT * FROM (VALUES ('ra', 1), ('dec', 2), ('u', 3), ('g', 4), ('r', 5), ('i', 6), ('z', 7),
                            ('r_petro', 8), ('redshift', 9)) t(feature, position)),
v AS (SELECT row_number() OVER () AS rid, * FROM c),
l AS (SELECT rid, feature, value FROM v UNPIVOT (value FOR feature IN (ra, dec, u, g, r, i, z, r_petro, redshift)))
SELECT a.feature AS feature_a, b.feature AS feature_b, CAST(fa.position AS INTEGER) AS position_a,
       CAST(fb.position AS INTEGER) AS position_b,
       CASE WHEN stddev_samp(a.value) > 0 AND stddev_samp(b.value) > 0
            THEN CASE WHEN a.feature = b.feature THEN 1.0 ELSE corr(a.value, b.value) END END AS corr
FROM l a JOIN l b ON a.rid = b.rid
JOIN f fa ON fa.feature = a.feature JOIN f fb ON fb.feature = b.feature
GROUP BY a.feature, b.feature, fa.position, fb.position
"""

PRUNE_CORRELATED_FEATURES_SQL = f"""
WITH m AS ({CORRELATION_MATRIX_SQL})
SELECT feature_a AS feature, position_a AS position,
       max(abs(corr)) FILTER (WHERE position_b < position_a) AS max_abs_corr,
       coalesce(max(abs(corr)) FILTER (WHERE position_b < position_a) > 0.9, false) AS dropped
FROM m GROUP BY feature_a, position_a
"""

APPROX_DISTINCT_EXACT_SQL = """
SELECT field_id, count(*) AS n_rows, count(DISTINCT obj_id) AS approx_objects FROM sky_objects GROUP BY field_id
"""

FEATURE_DRIFT_BY_MONTH_SQL = f"""
WITH c AS (
  SELECT s.*, strftime(s.obs_time, '%Y-%m') AS month
  FROM ({_CLEAN.replace("SELECT obj_id, ra, dec, u, g, r, i, z, r_petro, redshift, type, field_id, loaded_at",
                        "SELECT *")}) s
  WHERE s.obs_time IS NOT NULL
)
SELECT month, feature,
       CAST(list_position(['ra','dec','u','g','r','i','z','r_petro','redshift'], feature) AS INTEGER) AS position,
       count(*) AS n_rows, avg(value) AS mean, stddev_samp(value) AS stddev
FROM c UNPIVOT (value FOR feature IN (ra, dec, u, g, r, i, z, r_petro, redshift))
GROUP BY month, feature
"""

REOBSERVATION_CLASS_FLIPS_SQL = """
WITH d AS (
  SELECT DISTINCT * FROM sky_objects
),
c AS (
  SELECT obj_id, obs_time,
         lower(regexp_replace(type, '^[\\s\\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\s\\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g')) AS class
  FROM d
)
SELECT obj_id, count(*) AS n_observations, count(DISTINCT class) AS n_classes,
       arg_min(class, (obs_time, class)) FILTER (WHERE obs_time IS NOT NULL) AS first_class,
       arg_max(class, (obs_time, class)) FILTER (WHERE obs_time IS NOT NULL) AS last_class,
       min(obs_time) AS first_obs_time, max(obs_time) AS last_obs_time
FROM c WHERE class IS NOT NULL
GROUP BY obj_id HAVING count(DISTINCT class) >= 2
"""

FIELD_SEEING_VS_MISSING_SQL = """
WITH m AS (
  SELECT field_id, value FROM sky_objects
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (u, g, r, i, z, r_petro, redshift))
),
per AS (
  SELECT field_id, count(*) // 7 AS n_rows,
         count(*) FILTER (WHERE value IS NULL OR isnan(value) OR value = -999) AS n_bad_values
  FROM m GROUP BY field_id
)
SELECT per.field_id, f.seeing_arcsec, f.quality, n_rows, n_bad_values, n_bad_values / (n_rows * 7) AS bad_value_share
FROM per LEFT JOIN survey_fields f ON per.field_id = f.field_id
"""
