"""DuckDB reference SQL for the queries in ``passes``."""

from schemaferry.queries.common_sql import DICTIONARY, HISTORY, SCOPE

_FIRST_REPLY = """
LEFT JOIN (FROM source_replies WHERE attempt = 1) USING (db, object, object_type)"""

_FIRST_REPLY_TEXT = "replace(coalesce(reply_rows[1], ''), chr(13), chr(10))"
_FULL_REPLY_TEXT = (
    "replace(coalesce(array_to_string(reply_rows, ''), ''), chr(13), chr(10))"
)

_LAST_FAILURES = """
last_pass AS (
  SELECT max(pass_number) AS n FROM migration_history WHERE process = 'ddl_extraction'
  HAVING bool_or(pass_number = 0)),
last_failures AS (
  SELECT db, object, object_type, pass_number,
         count(*) AS failure_rows, max(timestamp) AS failed_at
  FROM extractions WHERE result = 'Failure' AND pass_number = (SELECT n FROM last_pass)
  GROUP BY ALL)"""


def build_history_rows_sql(
    objects_sql: str, pass_number: str, ddl_expr: str = _FIRST_REPLY_TEXT
) -> str:
    """Build SQL for the history rows a simulated run logs for the objects in ``objects_sql``."""
    return f"""
SELECT db, object, object_type, if(error_text IS NULL, {ddl_expr}, '') AS ddl_output,
       error_text AS error_message, {pass_number} AS pass_number, 'ddl_extraction' AS process,
       '' AS catalog, TIMESTAMPTZ '2024-07-01 00:00:00+00' AS timestamp,
       if(error_text IS NULL, 'Success', 'Failure') AS result
FROM ({objects_sql}) {_FIRST_REPLY}"""


def _build_error_sql(table_alias: str, attempt_expr: str) -> str:
    return f"""(
  SELECT arg_max_null(r.error_text, r.attempt) FROM source_replies r
  WHERE r.db = {table_alias}.db AND r.object = {table_alias}.object AND r.object_type = {table_alias}.object_type
    AND r.attempt <= {attempt_expr})"""


GENERIC_PASS = f"WITH {SCOPE} {build_history_rows_sql('FROM scope', '0')}"

RERUN_PASS = f"WITH {HISTORY}, {_LAST_FAILURES} {build_history_rows_sql('FROM last_failures', 'pass_number + 1')}"

SELECTIVE_PASS = (
    f"WITH {SCOPE} {build_history_rows_sql('FROM included EXCEPT FROM kept_out', '-1')}"
)

INCREMENTAL_PASS = f"""
WITH {SCOPE}, {HISTORY},
due AS (
  SELECT DISTINCT db, object, object_type
  FROM scope JOIN dictionary USING (db, object, object_type)
       LEFT JOIN extracted USING (db, object, object_type)
  WHERE extracted_at IS NULL OR lastaltertimestamp > extracted_at)
{build_history_rows_sql("FROM due", "-1")}"""

REPAIR_PASS = f"""
WITH {HISTORY},
due AS (
  SELECT db, object, object_type FROM definitions {_FIRST_REPLY}
  WHERE error_text IS NULL AND {_FULL_REPLY_TEXT} NOT IN ('', ddl_output))
{build_history_rows_sql("FROM due", "-1", _FULL_REPLY_TEXT)}"""

ENTRY_POINT_RUNS = f"""
WITH {SCOPE},
run_1 AS (SELECT 0 AS pass_number, *, {_build_error_sql("o", "1")} AS error_message FROM inventory o),
run_2 AS (
  FROM run_1 UNION ALL
  SELECT 1, db, object, object_type, {_build_error_sql("o", "2")}
  FROM run_1 o WHERE error_message IS NOT NULL),
asked_3 AS (
  SELECT db, object, object_type, count(pass_number) + 1 AS request
  FROM included LEFT JOIN run_2 USING (db, object, object_type) GROUP BY ALL),
run_3 AS (
  FROM run_2 UNION ALL
  SELECT -1, db, object, object_type, {_build_error_sql("o", "o.request")} FROM asked_3 o),
asked_4 AS (
  SELECT db, object, object_type, count(*) + 1 AS request FROM run_3 GROUP BY ALL
  HAVING bool_or(pass_number = 1 AND error_message IS NOT NULL)),
run_4 AS (
  FROM run_3 UNION ALL
  SELECT 2, db, object, object_type, {_build_error_sql("o", "o.request")} FROM asked_4 o)
SELECT *, if(error_message IS NULL, 'Success', 'Failure') AS result FROM run_4"""

RERUN_UNTIL_SETTLED = f"""
WITH {HISTORY}, {_LAST_FAILURES},
requests AS (
  SELECT *, unnest(range(1, (SELECT coalesce(max(attempt), 0) + 2 FROM source_replies))) AS k
  FROM last_failures),
answers AS (SELECT *, {_build_error_sql("o", "o.k")} AS error_message FROM requests o),
until_cured AS (
  FROM answers
  QUALIFY k <= coalesce(
    min(k) FILTER (error_message IS NULL) OVER (PARTITION BY db, object, object_type), k)),
fruitless AS (SELECT k FROM until_cured GROUP BY k HAVING count(error_message) = count(*))
SELECT CAST(pass_number + k AS INT) AS pass_number, db, object, object_type, error_message,
       if(error_message IS NULL, 'Success', 'Failure') AS result
FROM until_cured WHERE k <= coalesce((SELECT min(k) FROM fruitless), k)"""

RERUN_CANDIDATES = f"""
WITH {HISTORY}, {_LAST_FAILURES}
SELECT db, object, object_type, pass_number + 1 AS next_pass, failure_rows, failed_at,
       coalesce(extracted_at >= failed_at, false) AS succeeded_since
FROM last_failures LEFT JOIN extracted USING (db, object, object_type)"""

DEFINITION_REQUESTS = f"""
WITH {DICTIONARY}
SELECT *, 'SHOW ' || if(object_type = 'udf', 'function', object_type) || ' '
          || if(db SIMILAR TO '[A-Za-z_$#][A-Za-z0-9_$#]*', db,
                '"' || replace(db, '"', '""') || '"')
          || '."' || replace(object, '"', '""') || '"' AS request
FROM inventory"""

FETCH_DEFINITIONS = f"""
WITH {DICTIONARY}
SELECT db, object, object_type, if(error_text IS NULL, {_FIRST_REPLY_TEXT}, '') AS ddl_output,
       error_text AS error_message,
       CAST(if(error_text IS NULL, greatest(len(reply_rows) - 1, 0), 0) AS INT) AS unread_rows
FROM extractable {_FIRST_REPLY}"""

FETCH_WHOLE_DEFINITIONS = f"""
WITH {DICTIONARY}
SELECT db, object, object_type, if(error_text IS NULL, {_FULL_REPLY_TEXT}, '') AS ddl_output,
       error_text AS error_message
FROM extractable {_FIRST_REPLY}"""

VERIFY_STORED_DEFINITIONS = f"""
WITH {HISTORY},
compared AS (
  SELECT *, if(error_text IS NULL, nullif({_FULL_REPLY_TEXT}, ''), NULL) AS present
  FROM definitions {_FIRST_REPLY})
SELECT db, object, object_type,
       CASE WHEN present IS NULL THEN 'unavailable' WHEN present = ddl_output THEN 'same'
            WHEN {_FIRST_REPLY_TEXT} = ddl_output THEN 'cut_short' ELSE 'changed' END AS verdict,
       length(ddl_output) AS stored_chars, length(present) AS source_chars
FROM compared"""
