"""DuckDB reference SQL that computes exact results for the ``conversion`` queries.

Table definitions are parsed token by token while tracking parenthesis nesting depth.
"""

from schemaferry.queries.common_sql import COMMENT, HISTORY, LITERAL, NAME, WORD, folded

_CURRENT_TABLES = """
table_texts AS (
  SELECT db, object, 'new' AS age, ddl_output FROM definitions WHERE object_type = 'table')"""

_OLD_AND_CURRENT_TABLES = """
table_texts AS (
  SELECT db, object, 'new' AS age, ddl_output FROM definitions WHERE object_type = 'table'
  UNION ALL
  SELECT db, object, 'old', first(ddl_output ORDER BY timestamp, ddl_output DESC)
  FROM sightings WHERE object_type = 'table' GROUP BY db, object)"""

# Parentheses have the same depth as their contents. ``list_no`` numbers the top-level lists.
_TOKENS = rf"""
raw_tokens AS (
  SELECT db, object, age, unnest(parts) AS token, generate_subscripts(parts, 1) AS i
  FROM (SELECT *, regexp_extract_all(ddl_output, '{COMMENT}|{LITERAL}|{NAME}|\s+|.') AS parts
        FROM table_texts)),
deep_tokens AS (
  SELECT *, count(*) FILTER (token = '(') OVER so_far - count(*) FILTER (token = ')') OVER so_far
            + if(token = ')', 1, 0) AS depth
  FROM raw_tokens WHERE NOT regexp_matches(token, '^(\s|--|/\*)')
  WINDOW so_far AS (PARTITION BY db, object, age ORDER BY i)),
counted_tokens AS (
  SELECT *, count(*) FILTER (token = '(' AND depth = 1) OVER so_far AS list_no,
         count(*) FILTER (token = ',' AND depth = 1) OVER so_far AS item_no
  FROM deep_tokens WINDOW so_far AS (PARTITION BY db, object, age ORDER BY i)),
items AS (
  SELECT db, object, age, list_no, item_no, list(token ORDER BY i) AS tokens,
         list(i ORDER BY i) AS places, list(token = ')' AND depth = 2 ORDER BY i) AS closes,
         string_agg(if(depth = 1 AND regexp_full_match(token, '{WORD}'), upper(token), '?'), ' '
                    ORDER BY i) AS words
  FROM counted_tokens
  SEMI JOIN (FROM counted_tokens WHERE token = ')' AND depth = 1) USING (db, object, age, list_no)
  WHERE depth > 1 OR (depth = 1 AND token NOT IN ('(', ',', ')'))
  GROUP BY ALL HAVING regexp_full_match(first(token ORDER BY i), '{NAME}'))"""

_COLUMNS = f"""{_TOKENS},
table_columns AS (
  SELECT db, object, age,
         CAST(row_number() OVER (PARTITION BY db, object, age ORDER BY item_no) AS INT) AS position,
         {folded("tokens[1]")} AS column_name,
         CASE WHEN NOT regexp_full_match(tokens[2], '{WORD}') THEN NULL
              WHEN tokens[3] = '(' AND places[3] = places[2] + 1 THEN
                replace(upper(array_to_string(tokens[2:list_position(closes, true)], '')), ' ', '')
              ELSE upper(tokens[2]) END AS data_type,
         contains(' ' || words || ' ', ' NOT NULL ') AS not_null
  FROM items
  WHERE list_no = 1
    AND upper(tokens[1]) NOT IN ('CONSTRAINT', 'CHECK', 'UNIQUE', 'PRIMARY', 'FOREIGN'))"""

_CURRENT_COLUMNS = f"{HISTORY}, {_CURRENT_TABLES}, {_COLUMNS}"

_SIMILAR_PAIRS = f"""{_CURRENT_COLUMNS},
names AS (
  SELECT *, count(*) OVER (PARTITION BY db, object) AS size
  FROM (SELECT DISTINCT db, object, column_name FROM table_columns) QUALIFY size >= 5),
pairs AS (
  SELECT a.db AS db_a, a.object AS object_a, b.db AS db_b, b.object AS object_b,
         count(*) / (min(a.size + b.size) - count(*)) AS similarity
  FROM names a JOIN names b USING (column_name)
  WHERE (a.db, a.object) < (b.db, b.object)
  GROUP BY ALL HAVING similarity >= 0.8)"""

TABLE_COLUMNS = f"WITH {_CURRENT_COLUMNS} SELECT * EXCLUDE (age) FROM table_columns"

COLUMN_TYPE_USAGE = f"""
WITH {_CURRENT_COLUMNS}
SELECT data_type, split_part(data_type, '(', 1) AS base_type, count(*) AS column_count,
       count(DISTINCT (db, object)) AS table_count, count(DISTINCT db) AS database_count
FROM table_columns WHERE data_type IS NOT NULL GROUP BY ALL"""

TABLE_SCHEMA_CHANGES = f"""
WITH {HISTORY}, {_OLD_AND_CURRENT_TABLES}, {_COLUMNS},
typed AS (
  FROM table_columns WHERE data_type IS NOT NULL
  QUALIFY count(DISTINCT age) OVER (PARTITION BY db, object) = 2),
compared AS (
  SELECT db, object, column_name,
         arg_min(data_type, position) FILTER (age = 'old') AS old_type,
         arg_min(data_type, position) FILTER (age = 'new') AS new_type
  FROM typed GROUP BY ALL)
SELECT db, object, column_name,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped'
            ELSE 'retyped' END AS change,
       old_type, new_type
FROM compared WHERE old_type IS DISTINCT FROM new_type"""

DUPLICATE_TABLE_LAYOUTS = f"""
WITH {_CURRENT_COLUMNS},
layouts AS (
  SELECT db, object, list([column_name, coalesce(data_type, '')] ORDER BY position) AS layout
  FROM table_columns GROUP BY ALL)
SELECT db, object, first(db) OVER (same ORDER BY db, object) AS first_db,
       first(object) OVER (same ORDER BY db, object) AS first_object,
       count(*) OVER same AS group_size
FROM layouts WINDOW same AS (PARTITION BY layout) QUALIFY group_size > 1"""

SIMILAR_TABLE_LAYOUTS = f"WITH {_SIMILAR_PAIRS} SELECT * FROM pairs"

TABLE_FAMILIES = f"""
WITH RECURSIVE {_SIMILAR_PAIRS},
alike AS MATERIALIZED (
  SELECT db_a, object_a, db_b, object_b FROM pairs
  UNION ALL SELECT db_b, object_b, db_a, object_a FROM pairs),
related AS (
  FROM alike
  UNION SELECT r.db_a, r.object_a, n.db_b, n.object_b
  FROM related r JOIN alike n ON n.db_a = r.db_b AND n.object_a = r.object_b)
SELECT db_a AS db, object_a AS object, min(db_b) AS group_db,
       first(object_b ORDER BY db_b, object_b) AS group_object, count(*) AS group_size
FROM related GROUP BY ALL"""

TABLE_PHYSICAL_DESIGN = f"""
WITH {HISTORY}, {_CURRENT_TABLES}, {_TOKENS},
words AS (
  SELECT *, upper(token) AS word, upper(lag(token) OVER text) AS previous,
         upper(lead(token) OVER text) AS following
  FROM counted_tokens WINDOW text AS (PARTITION BY db, object ORDER BY i) QUALIFY depth = 0),
found AS (
  SELECT db, object, min(i) FILTER (word = 'TABLE') AS table_at,
         min(i) FILTER (word = 'SET') AS set_at, min(i) FILTER (word = 'TEMPORARY') AS temporary_at,
         min(list_no + 1) FILTER (word = 'PRIMARY' AND following = 'INDEX') AS list_no,
         first(previous ORDER BY i) FILTER (word = 'PRIMARY' AND following = 'INDEX') AS prefix,
         bool_or(word = 'PARTITION' AND following = 'BY') AS is_partitioned
  FROM words GROUP BY ALL),
lists AS (
  SELECT db, object, list_no, list({folded("tokens[1]")} ORDER BY item_no) AS names
  FROM items GROUP BY ALL)
SELECT db, object, (set_at < table_at) IS TRUE AS is_set,
       (temporary_at < table_at) IS TRUE AS is_temporary, coalesce(names, []) AS index_columns,
       (prefix = 'UNIQUE') IS TRUE AS index_unique, is_partitioned IS TRUE AS is_partitioned
FROM table_texts LEFT JOIN found USING (db, object) LEFT JOIN lists USING (db, object, list_no)"""

DIALECT_FEATURES = f"""
WITH {HISTORY},
tokens AS (
  SELECT db, object, object_type,
         upper(unnest(regexp_extract_all(ddl_output, '{COMMENT}|{LITERAL}|{NAME}'))) AS feature
  FROM definitions)
SELECT *, count(*) AS uses FROM tokens
WHERE feature IN ('SEL', 'INS', 'DEL', 'QUALIFY', 'LOCKING', 'VOLATILE', 'COLLECT', 'MINUS',
                  'ZEROIFNULL', 'NULLIFZERO', 'OREPLACE', 'HASHROW', 'COMPRESS', 'PERIOD',
                  'RANGE_N')
GROUP BY ALL"""
