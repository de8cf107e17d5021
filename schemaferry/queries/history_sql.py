"""DuckDB reference SQL for the ``history`` queries."""

from schemaferry.queries.common_sql import HISTORY

HISTORY_PREVIEW = """
SELECT * FROM migration_history
ORDER BY timestamp DESC, db NULLS FIRST, object NULLS FIRST, object_type, ddl_output NULLS FIRST,
         error_message NULLS FIRST, pass_number, process, catalog, result
LIMIT 10"""

OBJECT_STATUS = f"""
WITH {HISTORY}
SELECT db, object, object_type, process, catalog, result, error_message, pass_number,
       min(timestamp) OVER one AS first_at, timestamp AS last_at,
       count(DISTINCT timestamp) OVER one AS runs
FROM named
WINDOW one AS (PARTITION BY db, object, object_type, process, catalog)
QUALIFY row_number() OVER (
  one ORDER BY timestamp DESC, pass_number DESC, result DESC, error_message DESC NULLS LAST) = 1"""

HISTORY_AUDIT = """
SELECT * EXCLUDE (copies),
       CASE WHEN db IS NULL OR object IS NULL OR object = '*' THEN 'bad_name'
            WHEN object_type NOT IN ('table', 'view', 'macro', 'procedure', 'udf') THEN 'bad_type'
            WHEN process NOT IN ('ddl_extraction', 'transpile', 'ddl_apply') OR pass_number < -1
              THEN 'bad_run'
            WHEN result NOT IN ('Success', 'Failure') THEN 'bad_result'
            WHEN (result = 'Success') <> (error_message IS NULL) THEN 'result_mismatch'
            WHEN copies > 1 THEN 'repeated' END AS problem,
       copies
FROM (SELECT *, count(*) AS copies FROM migration_history GROUP BY ALL)
WHERE problem IS NOT NULL"""

HISTORY_ARCHIVE = """
WITH marked AS (
  SELECT process, pass_number,
         result = 'Failure' AND timestamp < TIMESTAMPTZ '2024-05-01 00:00:00+00'
         AND pass_number < max(pass_number) OVER (PARTITION BY process)
         AND EXISTS (
           FROM migration_history s
           WHERE s.result = 'Success' AND s.timestamp > h.timestamp AND s.db = h.db
             AND s.object = h.object AND s.object_type = h.object_type
             AND s.process = h.process AND s.catalog = h.catalog) AS moves
  FROM migration_history h)
SELECT process, pass_number,
       count(*) FILTER (NOT moves) AS kept_rows, count(*) FILTER (moves) AS archived_rows
FROM marked GROUP BY ALL"""

DEFINITIONS_UPSERT = f"WITH {HISTORY} SELECT * FROM definitions"

DEFINITION_VERSIONS = f"""
WITH {HISTORY},
texts AS (
  SELECT db, object, object_type, timestamp, max(ddl_output) AS text FROM sightings GROUP BY ALL),
changes AS (
  SELECT *, text IS DISTINCT FROM lag(text) OVER (
    PARTITION BY db, object, object_type ORDER BY timestamp) AS changed
  FROM texts),
numbered AS (
  SELECT *, CAST(count(*) FILTER (changed) OVER (
    PARTITION BY db, object, object_type ORDER BY timestamp) AS INT) AS version
  FROM changes)
SELECT db, object, object_type, version, text AS ddl_output, min(timestamp) AS valid_from,
       lead(min(timestamp)) OVER (
         PARTITION BY db, object, object_type ORDER BY version) AS valid_to,
       count(*) AS sightings
FROM numbered GROUP BY db, object, object_type, version, text"""

EXPORT_DDL_SCRIPTS = f"""
WITH {HISTORY}
SELECT db, object, object_type, row_number() OVER script AS position,
       CAST(sum(strlen(ddl_output) + 2) OVER script - strlen(ddl_output) - 2 AS BIGINT)
         AS byte_offset,
       strlen(ddl_output) AS byte_length
FROM definitions
WINDOW script AS (
  PARTITION BY db
  ORDER BY list_position(['table', 'udf', 'view', 'macro', 'procedure'], object_type) NULLS LAST,
           object, object_type)"""
