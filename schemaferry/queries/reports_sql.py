"""DuckDB reference SQL that computes exact results for the queries in ``reports``."""

from schemaferry.queries.common_sql import ERROR_CODE, HISTORY

_OBJECT_COUNT = """
count(DISTINCT (db, object, object_type)) FILTER (db IS NOT NULL AND object IS NOT NULL)"""

PASS_SUMMARY = f"""
SELECT process, pass_number, count(DISTINCT timestamp) AS runs, min(timestamp) AS first_at,
       max(timestamp) AS last_at, count(*) AS row_count, {_OBJECT_COUNT} AS objects,
       count(*) FILTER (result = 'Success') AS successes,
       count(*) FILTER (result = 'Failure') AS failures,
       count(*) FILTER (result = 'Success' AND coalesce(ddl_output, '') = '') AS empty_successes,
       count(*) FILTER (result = 'Failure') / count(*) AS failure_rate
FROM migration_history GROUP BY ALL"""

MIGRATION_FUNNEL = f"""
WITH {HISTORY},
reached AS (
  SELECT db, object, object_type,
         bool_or(result = 'Success' AND process = 'ddl_extraction') AS e,
         bool_or(result = 'Success' AND process = 'transpile') AS t,
         bool_or(result = 'Success' AND process = 'ddl_apply') AS a
  FROM named GROUP BY ALL)
SELECT CASE grouping(db, object_type) WHEN 0 THEN 'type' WHEN 1 THEN 'database' ELSE 'total' END
         AS level,
       db, object_type, count(*) AS objects, count(*) FILTER (e) AS extracted,
       count(*) FILTER (e AND t) AS transpiled, count(*) FILTER (e AND t AND a) AS applied
FROM reached GROUP BY ROLLUP (db, object_type)"""

DAILY_PROGRESS = f"""
WITH {HISTORY},
dated AS (SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS day FROM named),
calendar AS (
  SELECT process,
         CAST(unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM dated))
              AS DATE) AS day
  FROM (SELECT DISTINCT process FROM dated)),
finished AS (
  SELECT process, db, object, object_type, min(day) AS day
  FROM dated WHERE result = 'Success' GROUP BY ALL),
daily AS (
  SELECT process, day, count(db) AS done
  FROM calendar LEFT JOIN finished USING (process, day) GROUP BY ALL)
SELECT *, CAST(sum(done) OVER (PARTITION BY process ORDER BY day) AS BIGINT) AS done_total,
       CAST(sum(done) OVER (PARTITION BY process ORDER BY day ROWS 6 PRECEDING) AS BIGINT)
         AS done_7d
FROM daily"""

STAGE_BACKLOG = f"""
WITH {HISTORY},
texts AS (
  SELECT db, object, object_type, min(timestamp) AS e
  FROM definitions JOIN sightings USING (db, object, object_type, ddl_output) GROUP BY ALL),
stages AS (
  SELECT db, object, object_type, e,
         max(timestamp) FILTER (result = 'Success' AND process = 'transpile') AS t,
         max(timestamp) FILTER (result = 'Success' AND process = 'ddl_apply') AS a
  FROM texts JOIN named USING (db, object, object_type) GROUP BY ALL),
waiting AS (
  SELECT db, object, object_type, if(t >= e, 'ddl_apply', 'transpile') AS next_process,
         if(t >= e, t, e) AS waiting_since
  FROM stages WHERE (t >= e AND a >= t) IS NOT TRUE)
SELECT db, object, object_type, next_process, waiting_since,
       count(DISTINCT timestamp) FILTER (
         result = 'Failure' AND process = next_process AND timestamp >= waiting_since)
         AS failed_runs
FROM waiting JOIN named USING (db, object, object_type) GROUP BY ALL"""

STAGE_LEAD_TIMES = f"""
WITH {HISTORY},
reached AS (
  SELECT db, object, object_type, process, epoch_us(min(timestamp)) AS micros
  FROM named WHERE result = 'Success' GROUP BY ALL),
leads AS (
  SELECT r.process, r.object_type, (r.micros - b.micros) / 3600e6 AS hours
  FROM reached r LEFT JOIN reached b
    ON b.db = r.db AND b.object = r.object AND b.object_type = r.object_type
   AND b.process = if(r.process = 'transpile', 'ddl_extraction', 'transpile')
   AND b.micros <= r.micros
  WHERE r.process IN ('transpile', 'ddl_apply'))
SELECT process, object_type, count(hours) AS in_order, count(*) - count(hours) AS out_of_order,
       avg(hours) AS mean_hours, quantile_cont(hours, 0.5) AS median_hours,
       quantile_cont(hours, 0.9) AS p90_hours
FROM leads GROUP BY ALL"""

FAILURE_CAUSES = f"""
WITH coded AS (
  SELECT *, {ERROR_CODE} AS error_code FROM migration_history WHERE result = 'Failure'),
weighed AS (SELECT *, count(*) OVER (PARTITION BY process, error_code, db) AS in_db FROM coded)
SELECT process, error_code, count(*) AS failure_rows, {_OBJECT_COUNT} AS objects,
       min(timestamp) AS first_at, max(timestamp) AS last_at,
       first(db ORDER BY in_db DESC, db) FILTER (db IS NOT NULL) AS top_db
FROM weighed GROUP BY ALL"""

RETRY_RECOVERY = f"""
WITH {HISTORY},
failing AS (
  SELECT db, object, object_type, pass_number, {ERROR_CODE} AS error_code
  FROM extractions WHERE result = 'Failure' AND pass_number >= 0
  QUALIFY row_number() OVER (PARTITION BY db, object, object_type, pass_number
                             ORDER BY timestamp DESC, error_message DESC NULLS LAST) = 1),
retries AS (
  SELECT db, object, object_type, pass_number - 1 AS pass_number,
         bool_or(result = 'Success') AS cured
  FROM extractions GROUP BY ALL)
SELECT pass_number, error_code, count(*) AS failed, count(cured) AS retried,
       count(*) FILTER (cured) AS recovered,
       count(*) FILTER (cured) / nullif(count(cured), 0) AS recovery_rate
FROM failing LEFT JOIN retries USING (db, object, object_type, pass_number) GROUP BY ALL"""

FAILURE_SPELLS = f"""
WITH {HISTORY},
runs AS (
  SELECT db, object, object_type, process, catalog, timestamp, bool_or(result = 'Success') AS good
  FROM named WHERE result IN ('Success', 'Failure') GROUP BY ALL),
placed AS (
  SELECT *, bool_or(good) OVER (one ORDER BY timestamp) AS regression,
         min(timestamp) FILTER (good) OVER (one ORDER BY timestamp DESC) AS resolved_at
  FROM runs WINDOW one AS (PARTITION BY db, object, object_type, process, catalog))
SELECT db, object, object_type, process, catalog, min(timestamp) AS started_at,
       count(*) AS failed_runs, resolved_at, regression
FROM placed WHERE NOT good GROUP BY ALL"""

FAILURE_HOTSPOTS = f"""
WITH {HISTORY},
per_db AS (
  SELECT db, count(DISTINCT (object, object_type)) AS objects,
         count(DISTINCT (object, object_type)) FILTER (result = 'Failure') AS failed
  FROM extractions WHERE pass_number = 0 GROUP BY db),
shares AS (SELECT *, sum(failed) OVER () / sum(objects) OVER () AS p FROM per_db)
SELECT db, objects, failed,
       (failed - objects * p) / nullif(sqrt(objects * p * (1 - p)), 0) AS z_score,
       coalesce(z_score >= 3 AND failed >= 5, false) AS hotspot
FROM shares"""

# Exact values of the counts that ``approx_history_counts`` estimates.
EXACT_HISTORY_COUNTS = f"""
WITH {HISTORY},
weekly AS (
  SELECT process, db, object, object_type, count(*) AS n,
         CAST(date_trunc('week', timezone('UTC', timestamp)) AS DATE) AS week_start
  FROM named GROUP BY ALL),
marked AS (
  SELECT *, week_start = min(week_start) OVER (PARTITION BY process, db, object, object_type) AS new
  FROM weekly)
SELECT process, week_start, sum(n) AS row_count, count(*) AS objects,
       sum(count(*) FILTER (new)) OVER (PARTITION BY process ORDER BY week_start) AS objects_to_date
FROM marked GROUP BY process, week_start"""
