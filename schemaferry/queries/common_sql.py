"""Shared CTEs and SQL fragments for the DuckDB reference queries."""

DICTIONARY = """
dictionary AS (
  SELECT trim(databasename, ' ') AS db, trim(tablename, ' ') AS object, tablekind,
         CASE tablekind WHEN 'T' THEN 'table' WHEN 'V' THEN 'view' WHEN 'M' THEN 'macro'
                        WHEN 'P' THEN 'procedure' WHEN 'F' THEN 'udf' END AS object_type,
         createtimestamp, lastaltertimestamp
  FROM source_objects),
extractable AS (
  SELECT DISTINCT db, object, object_type FROM dictionary WHERE object_type IS NOT NULL),
spaces AS (SELECT trim(databasename, ' ') AS db, dbkind FROM source_databases),
inventory AS (FROM extractable WHERE db IN (SELECT db FROM spaces WHERE dbkind = 'D'))"""

BOTH_LISTS = """
raw_entries AS (
  SELECT 'include' AS list_name, object AS entry, object_type AS entry_type FROM include_list
  UNION ALL SELECT 'exclude', object, object_type FROM exclude_list)"""

LIST_FILES = """
list_fields AS (
  SELECT list_file,
         regexp_extract(line, '^("(?:[^"]|"")*"|[^,]*)(?:,("(?:[^"]|"")*"|[^,]*))?',
                        ['a', 'b']) AS f
  FROM list_lines WHERE trim(line, ' ') <> ''
  QUALIFY row_number() OVER (PARTITION BY list_file ORDER BY line_no) > 1),
raw_entries AS (
  SELECT list_file AS list_name,
         nullif(if(f.a LIKE '"%', replace(f.a[2:-2], '""', '"'), f.a), '') AS entry,
         nullif(if(f.b LIKE '"%', replace(f.b[2:-2], '""', '"'), f.b), '') AS entry_type
  FROM list_fields)"""

# Requires DICTIONARY and a raw_entries CTE from either BOTH_LISTS or LIST_FILES.
LISTED = """
split_entries AS (
  SELECT *, trim(split_part(entry, '.', 1), ' ') AS db,
         trim(substr(entry, length(split_part(entry, '.', 1)) + 2), ' ') AS name,
         trim(entry_type, ' ') AS type_word
  FROM raw_entries),
entries AS (FROM split_entries WHERE db <> '' AND name <> ''),
listed AS (
  SELECT list_name, db, object, object_type,
         bool_or(wild) AS by_wildcard, bool_or(NOT wild) AS by_name
  FROM (SELECT list_name, db, object, object_type, true AS wild
        FROM entries JOIN extractable USING (db) WHERE name = '*'
        UNION ALL
        SELECT list_name, db, name, type_word, false FROM entries
        WHERE name <> '*' AND type_word IN ('table', 'view', 'macro', 'procedure', 'udf'))
  GROUP BY ALL)"""

SCOPE = f"""{DICTIONARY}, {BOTH_LISTS}, {LISTED},
included AS (SELECT db, object, object_type FROM listed WHERE list_name = 'include'),
kept_out AS (SELECT db, object, object_type FROM listed WHERE list_name = 'exclude'),
scope AS (FROM inventory EXCEPT FROM kept_out)"""

HISTORY = """
named AS (FROM migration_history WHERE db IS NOT NULL AND object IS NOT NULL),
extractions AS (FROM named WHERE process = 'ddl_extraction'),
extracted AS (
  SELECT db, object, object_type, max(timestamp) AS extracted_at
  FROM extractions WHERE result = 'Success' GROUP BY ALL),
sightings AS (FROM extractions WHERE result = 'Success' AND ddl_output <> ''),
definitions AS (
  SELECT db, object, object_type, ddl_output, timestamp AS extracted_at FROM sightings
  QUALIFY row_number() OVER (
    PARTITION BY db, object, object_type ORDER BY timestamp DESC, ddl_output DESC) = 1)"""

ERROR_CODE = r"""
coalesce(nullif(regexp_extract(error_message, '\[Error ([0-9]+)\]', 1), ''), 'none')"""

# Regex patterns for SQL tokens, escaped for use inside a SQL string literal.
WORD = "[A-Za-z0-9_$#]+"
COMMENT = r"--[^\r\n]*|/\*(?s:.*?)(?:\*/|\z)"
LITERAL = "''(?:[^'']|'''')*''?"
NAME = f'(?:{WORD}|"(?:[^"]|"")*"?)'


def folded(name: str) -> str:
    """Return a SQL expression that unquotes an identifier, if quoted, and lowercases it."""
    content = f"""regexp_extract({name}, '^"((?:[^"]|"")*)', 1)"""
    return f"""lower(if({name} LIKE '"%', replace({content}, '""', '"'), {name}))"""
