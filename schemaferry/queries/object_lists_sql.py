"""DuckDB reference SQL for the ``object_lists`` queries."""

from schemaferry.queries.common_sql import HISTORY, LIST_FILES, SCOPE

READ_LIST_FILES = f"""
WITH {LIST_FILES}
SELECT list_name AS list_file, entry AS object, entry_type AS object_type FROM raw_entries"""

VALIDATE_LISTS = f"""
WITH {SCOPE},
counted AS (SELECT *, db <> '' AND name <> '' AS ok, count(*) AS n FROM split_entries GROUP BY ALL)
SELECT list_name, entry, entry_type, n AS copies,
       if(ok, db, NULL) AS db, if(ok, name, NULL) AS name,
       CASE WHEN ok IS NOT TRUE THEN 'unqualified' WHEN name = '*' THEN 'wildcard'
            WHEN coalesce(type_word, '') = '' THEN 'no_type'
            WHEN type_word IN ('table', 'view', 'macro', 'procedure', 'udf') THEN 'explicit'
            ELSE 'unknown_type' END AS verdict
FROM counted"""

WILDCARD_DATABASES = f"""
WITH {SCOPE}
SELECT list_name, db, count(object) AS objects
FROM (SELECT DISTINCT list_name, db FROM entries WHERE name = '*') LEFT JOIN extractable USING (db)
GROUP BY ALL"""

EXCLUDED_SET = (
    f"WITH {SCOPE} SELECT * EXCLUDE (list_name) FROM listed WHERE list_name = 'exclude'"
)

SELECTIVE_PLAN = f"""
WITH {SCOPE}
SELECT db, object, object_type, by_wildcard, by_name,
       d.db IS NOT NULL AS in_dictionary, x.db IS NOT NULL AS excluded
FROM listed LEFT JOIN extractable d USING (db, object, object_type)
            LEFT JOIN kept_out x USING (db, object, object_type)
WHERE list_name = 'include'"""

UNMATCHED_LIST_ENTRIES = f"""
WITH {SCOPE},
usable AS (
  SELECT DISTINCT list_name, db, name, if(name = '*', NULL, type_word) AS object_type
  FROM entries WHERE name = '*' OR type_word IN ('table', 'view', 'macro', 'procedure', 'udf'))
SELECT *, if(lower(db) IN (SELECT lower(db) FROM dictionary),
             'other_case', 'nothing_in_database') AS reason
FROM usable WHERE name = '*' AND db NOT IN (SELECT db FROM dictionary)
UNION ALL
SELECT *,
       CASE WHEN EXISTS (FROM dictionary d WHERE d.db = e.db AND d.object = e.name)
              THEN 'other_kind'
            WHEN EXISTS (FROM dictionary d
                         WHERE lower(d.db) = lower(e.db) AND lower(d.object) = lower(e.name))
              THEN 'other_case'
            WHEN db NOT IN (SELECT db FROM dictionary) THEN 'nothing_in_database'
            ELSE 'unknown_object' END
FROM usable e
WHERE name <> '*' AND NOT EXISTS (
  FROM dictionary d WHERE d.db = e.db AND d.object = e.name AND d.object_type = e.object_type)"""

RETRY_LIST_EXPORT = f"""
WITH {HISTORY}
SELECT DISTINCT db || '.' || f.object AS object, object_type
FROM extractions f LEFT JOIN extracted USING (db, object, object_type)
WHERE result = 'Failure' AND (extracted_at IS NULL OR extracted_at < timestamp)
  AND db NOT LIKE '%.%' AND trim(db, ' ') <> '' AND trim(f.object, ' ') NOT IN ('', '*')"""
