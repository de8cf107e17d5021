"""Table-level lineage: the source and target tables of each macro and procedure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemaferry.functions.names import map_value
from schemaferry.functions.query_text import (
    DOTTED_NAME,
    extract_all_after,
    listed_tables,
    name_parts,
)
from schemaferry.functions.sql_text import (
    QUOTED_NAME,
    strip_comments_and_literals,
    keywords,
)
from schemaferry.model import OBJECT_KEY

# DML actions, keyed by the three-letter prefix shared by the keyword and its abbreviation.
ACTIONS = {"ins": "insert", "upd": "update", "del": "delete", "mer": "merge"}

_VERB = keywords("INSERT|INS|UPDATE|UPD|DELETE|DEL|MERGE")
_WRITE = rf"(?<!\.){_VERB}\s*+(?:{keywords('INTO|FROM')}\s*+)?"


def extract_routine_data_flows(definitions: DataFrame) -> DataFrame:
    """Count DML statements (``writes``) per routine, ``action``, target and source.

    Targets and sources are lowercase qualified names and are not checked for existence. Sources
    are the tables listed after the target in the same statement; a statement may have none.
    """
    tail_pattern = f'(?:(?>[^;"]+)|{QUOTED_NAME})*+'
    dml_statements = extract_all_after(
        strip_comments_and_literals(F.col("ddl_output")),
        _WRITE + DOTTED_NAME,
        tail_pattern,
    )
    dml_pattern = rf"(?s)\A{_WRITE}({DOTTED_NAME})(.*)"
    target, tail = (F.regexp_extract("write", dml_pattern, group) for group in (1, 2))
    qualified_tables = F.filter(
        listed_tables(tail), lambda table: table["db"].isNotNull()
    )
    sources = F.array_distinct(
        F.transform(qualified_tables, lambda table: table.dropFields("alias"))
    )
    return (
        definitions.where(F.col("object_type").isin("macro", "procedure"))
        .select(*OBJECT_KEY, F.explode(dml_statements).alias("write"))
        .select(
            "*",
            name_parts(target).alias("target"),
            F.explode_outer(sources).alias("source"),
        )
        .groupBy(
            *OBJECT_KEY,
            map_value(F.lower(F.left("write", F.lit(3))), ACTIONS).alias("action"),
            F.col("target")[0].alias("target_db"),
            F.col("target")[1].alias("target_object"),
            F.col("source.db").alias("source_db"),
            F.col("source.object").alias("source_object"),
        )
        .agg(F.count("*").alias("writes"))
    )
