"""DuckDB reference SQL that computes exact results for the ``dependencies`` queries."""

from schemaferry.queries.common_sql import (
    COMMENT,
    DICTIONARY,
    HISTORY,
    LITERAL,
    NAME,
    SCOPE,
    folded,
)

# Node IDs are assigned in (db, object) sort order.
_GRAPH = rf"""{HISTORY},
nodes AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY db, object) AS node, *
  FROM (SELECT lower(db) AS db, lower(object) AS object,
               first(ddl_output ORDER BY timestamp DESC, ddl_output DESC) AS text
        FROM sightings GROUP BY ALL)),
chains AS (
  SELECT node, db, object,
         unnest(regexp_extract_all(text, '{COMMENT}|{LITERAL}|{NAME}(?:\.{NAME})*')) AS chain
  FROM nodes),
mentions AS MATERIALIZED (
  SELECT node, db, object, {folded("parts[1]")} AS ref_db, {folded("parts[2]")} AS ref_object,
         count(*) AS mentions
  FROM (SELECT *, regexp_extract_all(chain, '{NAME}') AS parts
        FROM chains WHERE regexp_matches(chain, '^{NAME}'))
  WHERE len(parts) > 1 GROUP BY ALL),
links AS MATERIALIZED (
  SELECT m.*, n.node AS via FROM mentions m
  JOIN nodes n ON n.db = m.ref_db AND n.object = m.ref_object AND n.node <> m.node)"""

_REFERENCES = f"""{_GRAPH},
refs AS (
  FROM mentions
  WHERE (db <> ref_db OR object <> ref_object)
    AND ref_db IN (SELECT lower(trim(databasename, ' ')) FROM source_databases))"""

_PATHS = f"""{_GRAPH},
paths AS (
  SELECT node, via FROM links
  UNION SELECT p.node, l.via FROM paths p JOIN links l ON l.node = p.via)"""

_NAMED_GROUPS = """
n.db AS group_db, n.object AS group_object, count(*) OVER (PARTITION BY leader) AS group_size
FROM members m JOIN nodes n ON n.node = m.leader"""

DEFINITION_REFERENCES = f"WITH {_REFERENCES} SELECT * EXCLUDE (node) FROM refs"

UNMET_REFERENCES = f"""
WITH {_REFERENCES}, {DICTIONARY},
unmet AS (
  SELECT ref_db, ref_object, [ref_db, ref_object] AS name, count(*) AS dependents FROM refs
  WHERE [ref_db, ref_object] NOT IN (SELECT [db, object] FROM nodes) GROUP BY ALL)
SELECT ref_db, ref_object, dependents,
       CASE WHEN name NOT IN (SELECT [lower(db), lower(object)] FROM dictionary)
              THEN 'not_in_source'
            WHEN name NOT IN (SELECT [lower(db), lower(object)] FROM extractable) THEN 'other_kind'
            WHEN name IN (SELECT [lower(db), lower(object)] FROM extractions) THEN 'no_text'
            ELSE 'never_requested' END AS reason
FROM unmet"""

EXCLUSION_IMPACT = f"""
WITH {_REFERENCES}, {SCOPE},
users AS (
  SELECT ref_db, ref_object, count(*) AS dependents, min([db, object]) AS example FROM refs
  WHERE [db, object] NOT IN (SELECT [lower(db), lower(object)] FROM kept_out) GROUP BY ALL)
SELECT db, object, object_type, by_wildcard, by_name, dependents,
       example[1] AS example_db, example[2] AS example_object
FROM listed JOIN users ON ref_db = lower(db) AND ref_object = lower(object)
WHERE list_name = 'exclude'"""

DATABASE_COUPLING = f"""
WITH {_GRAPH},
coupled AS (
  SELECT db, ref_db, count(*) AS links, count(DISTINCT node) AS dependents,
         count(DISTINCT via) AS targets
  FROM links WHERE db <> ref_db GROUP BY ALL)
SELECT *, EXISTS (FROM coupled back WHERE back.db = c.ref_db AND back.ref_db = c.db) AS mutual
FROM coupled c"""

MOST_REFERENCED_OBJECTS = f"""
WITH {_GRAPH}
SELECT ref_db AS db, ref_object AS object,
       CAST(row_number() OVER (ORDER BY count(*) DESC, ref_db, ref_object) AS INT) AS position,
       count(*) AS dependents, count(DISTINCT links.db) AS dependent_dbs
FROM links GROUP BY ref_db, ref_object QUALIFY position <= 100"""

DEPLOYMENT_WAVES = f"""
WITH RECURSIVE {_PATHS},
stuck AS (SELECT node FROM paths WHERE via IN (SELECT node FROM paths WHERE node = via)),
depths AS (
  SELECT node, 0 AS depth FROM nodes ANTI JOIN stuck USING (node)
  UNION SELECT l.node, depth + 1 FROM depths d JOIN links l ON l.via = d.node
  WHERE l.node NOT IN (SELECT node FROM stuck))
SELECT db, object, max(depth) AS wave FROM nodes LEFT JOIN depths USING (node) GROUP BY ALL"""

DEPENDENCY_CYCLES = f"""
WITH RECURSIVE {_PATHS},
members AS (
  SELECT db, object, min(via) AS leader
  FROM (FROM paths INTERSECT SELECT via, node FROM paths) JOIN nodes USING (node) GROUP BY ALL)
SELECT m.db, m.object, {_NAMED_GROUPS}"""

MIGRATION_GROUPS = f"""
WITH RECURSIVE {_GRAPH},
shared AS (SELECT via FROM links GROUP BY via HAVING count(*) > 20),
ties AS MATERIALIZED (
  SELECT unnest([node, via]) AS a, unnest([via, node]) AS b FROM links
  WHERE node NOT IN (FROM shared) AND via NOT IN (FROM shared)),
labels AS (
  SELECT node, node AS label FROM nodes
  UNION SELECT b, label FROM labels JOIN ties ON a = node WHERE label < b),
members AS (
  SELECT node, db, object, min(label) AS leader FROM nodes JOIN labels USING (node) GROUP BY ALL)
SELECT m.db, m.object, m.node IN (FROM shared) AS is_shared, {_NAMED_GROUPS}"""

INCLUDE_CLOSURE = f"""
WITH RECURSIVE {_GRAPH}, {SCOPE},
wanted AS (
  SELECT [lower(db), lower(name)] FROM split_entries
  WHERE list_name = 'include' AND contains(entry, '.')),
reached(node, distance) USING KEY (node) AS (
  SELECT node, 0 FROM nodes WHERE [db, object] IN (FROM wanted) OR [db, '*'] IN (FROM wanted)
  UNION ALL
  SELECT DISTINCT via, distance + 1 FROM reached JOIN links USING (node)
  WHERE via NOT IN (SELECT node FROM recurring.reached))
SELECT db, object, distance FROM nodes JOIN reached USING (node)"""

FAILURE_IMPACT = f"""
WITH RECURSIVE {_GRAPH},
gaps AS (
  SELECT [lower(db), lower(object)] FROM extractions WHERE result = 'Failure'
  EXCEPT SELECT [db, object] FROM nodes),
reached(node, distance, cause) USING KEY (node) AS (
  SELECT node, 1, min([ref_db, ref_object]) FROM mentions
  WHERE [ref_db, ref_object] IN (FROM gaps) GROUP BY node
  UNION ALL
  SELECT l.node, min(distance) + 1, min(cause) FROM reached r JOIN links l ON l.via = r.node
  WHERE l.node NOT IN (SELECT node FROM recurring.reached) GROUP BY l.node)
SELECT db, object, distance, cause[1] AS cause_db, cause[2] AS cause_object
FROM nodes JOIN reached USING (node)"""

# The exact counts that ``approx_dependent_counts`` estimates.
EXACT_DEPENDENT_COUNTS = f"""
WITH RECURSIVE {_PATHS}
SELECT db, object, (SELECT count(*) FROM links WHERE via = n.node) AS direct_dependents,
       (SELECT count(*) FROM paths WHERE via = n.node AND node <> via) AS all_dependents
FROM nodes n"""
