"""DuckDB reference SQL for the ``catalog`` queries."""

from schemaferry.queries.common_sql import DICTIONARY, HISTORY, SCOPE

LIST_DATABASES = """
SELECT db, row_number() OVER (ORDER BY db) AS position
FROM (SELECT DISTINCT trim(databasename, ' ') AS db FROM source_databases WHERE dbkind = 'D')"""

CATALOG_INVENTORY = f"WITH {DICTIONARY} SELECT * FROM inventory"

INVENTORY_BY_TYPE = f"""
WITH {DICTIONARY}
SELECT db, db IN (SELECT db FROM spaces WHERE dbkind = 'D') AS is_database,
       count(*) FILTER (tablekind = 'T') AS table_count,
       count(*) FILTER (tablekind = 'V') AS view_count,
       count(*) FILTER (tablekind = 'M') AS macro_count,
       count(*) FILTER (tablekind = 'P') AS procedure_count,
       count(*) FILTER (tablekind = 'F') AS udf_count,
       count(*) FILTER (tablekind NOT IN ('T', 'V', 'M', 'P', 'F')) AS other_count
FROM (SELECT db, object, tablekind FROM dictionary UNION SELECT db, NULL, NULL FROM spaces)
GROUP BY db"""

OWNER_ROLLUP = f"""
WITH RECURSIVE {DICTIONARY},
owners AS (
  SELECT trim(databasename, ' ') AS db, trim(ownername, ' ') AS ancestor FROM source_databases
  WHERE trim(ownername, ' ') IN (SELECT db FROM spaces)),
lineage(db, ancestor) AS (
  SELECT db, db FROM spaces
  UNION SELECT l.db, o.ancestor FROM lineage l JOIN owners o ON o.db = l.ancestor),
sizes AS (
  SELECT db, count(object) AS own_objects
  FROM (SELECT DISTINCT db FROM spaces) LEFT JOIN extractable USING (db) GROUP BY db),
depths AS (SELECT db, CAST(count(*) - 1 AS INT) AS depth FROM lineage GROUP BY db),
totals AS (
  SELECT ancestor AS db, count(*) - 1 AS descendants,
         CAST(sum(own_objects) AS BIGINT) AS total_objects
  FROM lineage JOIN sizes USING (db) GROUP BY ancestor)
SELECT db, depth, descendants, own_objects, total_objects
FROM sizes JOIN depths USING (db) JOIN totals USING (db)"""

TARGET_NAME_COLLISIONS = f"""
WITH {DICTIONARY},
renamed AS (
  SELECT *, lower(regexp_replace(db, '[^A-Za-z0-9_]', '_', 'g')) AS target_db,
         lower(regexp_replace(object, '[^A-Za-z0-9_]', '_', 'g')) AS target_name
  FROM inventory)
SELECT *, count(*) OVER (PARTITION BY target_db, target_name) AS group_size
FROM renamed QUALIFY group_size > 1"""

FIRST_PASS_SCOPE = f"WITH {SCOPE} SELECT * FROM scope"

SCOPE_LEDGER = f"""
WITH {SCOPE}
SELECT DISTINCT db, object, tablekind,
       CASE WHEN db NOT IN (SELECT db FROM spaces) THEN 'unlisted_database'
            WHEN db NOT IN (SELECT db FROM spaces WHERE dbkind = 'D') THEN 'not_a_database'
            WHEN object_type IS NULL THEN 'other_kind'
            WHEN by_wildcard THEN 'excluded_database'
            WHEN by_name THEN 'excluded_object' ELSE 'in_scope' END AS disposition
FROM dictionary
LEFT JOIN (FROM listed WHERE list_name = 'exclude') USING (db, object, object_type)"""

EXTRACTION_COVERAGE = f"""
WITH {SCOPE}, {HISTORY},
classed AS (
  SELECT db,
         CASE WHEN bool_or(result = 'Success' AND ddl_output <> '') THEN 'extracted'
              WHEN bool_or(result = 'Success') THEN 'empty_text'
              WHEN bool_or(result = 'Failure') THEN 'failed' ELSE 'untried' END AS class
  FROM scope LEFT JOIN extractions USING (db, object, object_type)
  GROUP BY db, object, object_type)
SELECT db, count(*) AS in_scope,
       count(*) FILTER (class = 'extracted') AS extracted,
       count(*) FILTER (class = 'empty_text') AS empty_text,
       count(*) FILTER (class = 'failed') AS failed,
       count(*) FILTER (class = 'untried') AS untried,
       count(*) FILTER (class = 'extracted') / count(*) AS coverage
FROM classed GROUP BY db"""

_SOURCE_OBJECTS = """
present AS (
  SELECT db, object, object_type, true AS in_source,
         greatest(max(createtimestamp), max(lastaltertimestamp)) AS changed_at
  FROM dictionary WHERE object_type IS NOT NULL GROUP BY ALL)"""

CATALOG_DRIFT = f"""
WITH {DICTIONARY}, {HISTORY}, {_SOURCE_OBJECTS}
SELECT db, object, object_type,
       CASE WHEN extracted_at IS NULL THEN 'unextracted' WHEN in_source IS NULL THEN 'dropped'
            WHEN changed_at > extracted_at THEN 'altered' END AS drift,
       changed_at, extracted_at
FROM present FULL JOIN extracted USING (db, object, object_type) WHERE drift IS NOT NULL"""

STALE_DEPLOYMENTS = f"""
WITH {DICTIONARY}, {HISTORY}, {_SOURCE_OBJECTS},
applied AS (
  SELECT db, object, object_type, catalog, max(timestamp) AS applied_at FROM named
  WHERE process = 'ddl_apply' AND result = 'Success' GROUP BY ALL)
SELECT db, object, object_type, catalog,
       CASE WHEN in_source IS NULL THEN 'dropped'
            WHEN changed_at > applied_at THEN 'altered' END AS reason,
       applied_at, changed_at
FROM applied LEFT JOIN present USING (db, object, object_type) WHERE reason IS NOT NULL"""
