"""DuckDB reference SQL for the final results of the queries in ``streams``."""

from schemaferry.queries.common_sql import DICTIONARY, HISTORY, LIST_FILES, LISTED

STREAM_LIST_FILES = f"""
WITH {DICTIONARY}, {LIST_FILES}, {LISTED}
SELECT list_name AS list_file, db, object, object_type, error_text AS error_message,
       if(error_text IS NULL, 'Success', 'Failure') AS result
FROM listed LEFT JOIN (FROM source_replies WHERE attempt = 1) USING (db, object, object_type)"""

STREAM_CATALOG_CHANGES = f"""
WITH {DICTIONARY}, {HISTORY}
SELECT DISTINCT db, object, object_type, if(extracted_at IS NULL, 'new', 'altered') AS reason,
       extracted_at
FROM inventory JOIN dictionary USING (db, object, object_type)
     LEFT JOIN extracted USING (db, object, object_type)
WHERE extracted_at IS NULL OR lastaltertimestamp > extracted_at"""

STREAM_OBJECT_STATUS = f"""
WITH {HISTORY}
SELECT db, object, object_type, process, catalog, result, pass_number, timestamp AS last_at,
       max(timestamp) FILTER (result = 'Success') OVER one AS last_success_at
FROM named
WINDOW one AS (PARTITION BY db, object, object_type, process, catalog)
QUALIFY row_number() OVER (one ORDER BY timestamp DESC, pass_number DESC, result DESC) = 1"""

STREAM_FAILURE_RATES = """
WITH hours AS (
  SELECT process, timezone('UTC', date_trunc('hour', timezone('UTC', timestamp))) AS hour_start,
         count(*) AS row_count, count(*) FILTER (result = 'Failure') AS failures
  FROM migration_history GROUP BY ALL)
SELECT *, failures / row_count AS failure_rate,
       failures >= 5 AND 4 * failures >= row_count AS alert
FROM hours"""

STREAM_HISTORY_INGEST = """
SELECT process, pass_number, count(*) AS row_count,
       count(*) FILTER (result = 'Failure') AS failure_rows,
       CAST(sum(coalesce(length(ddl_output), 0)) AS BIGINT) AS text_chars
FROM (SELECT DISTINCT * FROM migration_history) GROUP BY ALL"""

STREAM_STAGE_HANDOFF = f"""
WITH {HISTORY},
successes AS (FROM named WHERE result = 'Success')
SELECT DISTINCT t.db, t.object, t.object_type, t.timestamp AS transpiled_at, a.catalog,
       a.timestamp AS applied_at
FROM successes t LEFT JOIN successes a
  ON a.process = 'ddl_apply' AND a.db = t.db AND a.object = t.object
 AND a.object_type = t.object_type
 AND a.timestamp BETWEEN t.timestamp AND t.timestamp + INTERVAL 168 HOUR
WHERE t.process = 'transpile'"""
