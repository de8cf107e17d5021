"""Convert stored DDL definitions to Spark SQL.

Tables keep their columns, NOT NULL constraints, constant defaults and titles. Indexes, other
constraints and storage options have no Spark equivalent, so they are dropped and listed in SQL
comments. Views and SQL functions keep their logic. Spark has no stored procedures, so macros and
procedures become SQL scripts with named parameters. Definitions outside the ``portable_sql``
subset get a row-level error and need manual conversion.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemaferry.functions import portable_sql, table_ddl, translation
from schemaferry.functions.names import map_value
from schemaferry.functions.sql_text import (
    BALANCED,
    QUOTED_OR_COMMENT,
    NAME,
    WORD_START,
    keywords,
    restore_nesting,
    skip_to_keywords_pattern,
    find_keywords,
)
from schemaferry.operators.inventory import with_target_names

UNPARSEABLE_ERROR = (
    "ConvertError: [Error 9100] The definition is cut off or has an unknown form."
)
NO_RULE_ERROR = "ConvertError: [Error 9101] No rule converts: "
UNSUPPORTED_TYPE_ERROR = "ConvertError: [Error 9102] The target has no data type for: "
COLUMN_COLLISION_ERROR = (
    "ConvertError: [Error 9103] Two columns would get the same name."
)
TEMPORARY = "ConvertError: [Error 9104] The target has no table whose rows belong to one session."

# Descriptions of the table properties dropped during conversion, keyed by DDL keyword.
DROPPED_PROPERTIES = {
    "FALLBACK": "fallback option",
    "JOURNAL": "journal options",
    "CHECKSUM": "checksum option",
    "INDEX": "indexes",
    "UNIQUE": "uniqueness",
    "KEY": "keys",
    "REFERENCES": "references",
    "CHECK": "check constraints",
    "PARTITION": "partitioning",
    "CASESPECIFIC": "case rules (text compares exactly)",
    "UPPERCASE": "conversion to upper case",
    "FORMAT": "display formats",
    "COMPRESS": "value compression",
}

_END = r"[\s;]*+\z"
_NAME_LIST = rf"\(\s*+{NAME}\s*+(?:,\s*+{NAME}\s*+)*+\)"


class _Conversion(NamedTuple):
    """Column expressions that convert one object type.

    ``steps`` holds the statements or expressions in the object's body. ``is_portable`` has one
    flag per element of ``converted_steps``. ``statement`` is null if a part has no conversion rule.
    """

    is_readable: Column
    declarations: Column
    steps: Column
    converted_steps: Column
    is_portable: Column
    statement: Column


def convert_definitions(definitions: DataFrame) -> DataFrame:
    """Convert ``ddl_output`` to Spark SQL, and add ``error_message`` and target names.

    Objects that cannot be converted get null DDL and an error message instead of failing the job.
    """
    conversions_by_type = {
        ("table",): _table(),
        ("view",): _build_view_conversion(),
        ("udf",): _build_function_conversion(),
        ("macro", "procedure"): _build_routine_conversion(),
    }

    def dispatch_by_type(field: str) -> Column:
        return F.coalesce(
            *[
                F.when(
                    F.col("object_type").isin(*object_types), getattr(conversion, field)
                )
                for object_types, conversion in conversions_by_type.items()
            ]
        )

    def find_first_unconverted(source_col: str, result_col: str) -> Column:
        pairs = F.filter(
            F.arrays_zip(source_col, result_col), lambda p: p[result_col].isNull()
        )
        return _collapse_whitespace(F.get(pairs, 0)[source_col])

    names = F.transform(
        "declared", lambda declaration: F.substring_index(declaration, " ", 1)
    )
    unsupported_keywords = find_keywords(
        F.col("statement"), translation.UNSUPPORTED_WORDS
    )
    lossy_declarations = F.filter("declarations", translation.lost_attribute)
    is_temporary = table_ddl.has_table_modifier(F.col("text"), "TEMPORARY|VOLATILE")
    error = F.coalesce(
        F.when(~dispatch_by_type("is_readable").eqNullSafe(True), UNPARSEABLE_ERROR),
        F.concat(
            F.lit(UNSUPPORTED_TYPE_ERROR),
            find_first_unconverted("declarations", "declared"),
        ),
        F.when(
            F.size(F.array_distinct(names)) < F.size("declared"), COLUMN_COLLISION_ERROR
        ),
        F.concat(
            F.lit(NO_RULE_ERROR), find_first_unconverted("steps", "converted_steps")
        ),
        F.concat(F.lit(NO_RULE_ERROR), F.upper(F.get(unsupported_keywords, 0))),
        F.concat(F.lit(NO_RULE_ERROR), find_first_unconverted("steps", "is_portable")),
        F.concat(
            F.lit(NO_RULE_ERROR), _collapse_whitespace(F.get(lossy_declarations, 0))
        ),
        F.when((F.col("object_type") == "table") & is_temporary, TEMPORARY),
    )
    spark_ddl = translation.to_spark_quoting(restore_nesting(F.col("statement")))
    return (
        with_target_names(definitions)
        .withColumn("text", translation.prepare_sql(F.col("ddl_output")))
        .withColumns(
            {field: dispatch_by_type(field) for field in ("declarations", "steps")}
        )
        .withColumn(
            "declared", F.transform("declarations", translation.spark_declaration)
        )
        .withColumn("converted_steps", dispatch_by_type("converted_steps"))
        .withColumns(
            {field: dispatch_by_type(field) for field in ("is_portable", "statement")}
        )
        .withColumn("error_message", error)
        .withColumn("ddl_output", F.when(F.col("error_message").isNull(), spark_ddl))
        .select(*definitions.columns, "error_message", "target_db", "target_name")
    )


def _table() -> _Conversion:
    def build_column_ddl(
        source_declaration: Column, spark_declaration: Column
    ) -> Column:
        return F.concat(
            spark_declaration,
            F.when(table_ddl.is_not_null(source_declaration), " NOT NULL").otherwise(
                ""
            ),
            translation.translate_column_attribute(
                source_declaration, "DEFAULT", "DEFAULT"
            ),
            translation.translate_column_attribute(
                source_declaration, "TITLE", "COMMENT"
            ),
        )

    columns = F.array_join(
        F.zip_with("declarations", "declared", build_column_ddl), ",\n  "
    )
    return _Conversion(
        is_readable=F.size("declarations") > 0,
        declarations=table_ddl.column_items(F.col("text")),
        steps=F.array(),
        converted_steps=F.array(),
        is_portable=F.array(),
        statement=_concat(
            _dropped_property_notes(),
            _concat(
                "CREATE TABLE IF NOT EXISTS ",
                _qualified_target_name(),
                " (\n  ",
                columns,
                "\n)",
            ),
        ),
    )


def _dropped_property_notes() -> Column:
    text = F.col("text")
    matched_keywords = F.array_distinct(
        find_keywords(F.upper(text), DROPPED_PROPERTIES)
    )
    dropped = F.transform(
        matched_keywords, lambda keyword: map_value(keyword, DROPPED_PROPERTIES)
    )
    set_rule = F.when(
        table_ddl.has_table_modifier(text, "SET"), "rule against duplicate rows"
    )
    properties = F.array_prepend(dropped, set_rule)
    comments = F.transform(properties, lambda name: _concat("-- Dropped: ", name, "\n"))
    return F.array_join(comments, "")


def _build_view_conversion() -> _Conversion:
    header = rf"{_header_pattern('VIEW')}({_NAME_LIST})?\s*{keywords('AS')}"
    pattern = rf"{header}({translation.STATEMENT}){_END}"
    query = F.col("converted_steps")[0]
    return _Conversion(
        is_readable=_matches_pattern(pattern),
        declarations=F.array(),
        steps=F.array(translation.without_locks(_extract_group(pattern, 2))),
        converted_steps=F.transform("steps", translation.spark_query),
        is_portable=_flag_portable_steps(portable_sql.QUERY),
        statement=_concat(
            "CREATE OR REPLACE VIEW ",
            _qualified_target_name(),
            _extract_group(header, 1),
            " AS\n",
            query,
        ),
    )


def _build_function_conversion() -> _Conversion:
    returns_kw = keywords("RETURNS")
    return_kw = keywords("RETURN")
    pattern = (
        rf"{_header_pattern('FUNCTION')}\(({BALANCED})\)\s*"
        rf"{returns_kw}({skip_to_keywords_pattern(return_kw)}){return_kw}({translation.STATEMENT}){_END}"
    )
    # The return type is converted as an extra declaration appended after the parameters.
    parameters = F.array_join(F.slice("declared", 1, F.size("declared") - 1), ", ")
    return_type = F.regexp_replace(F.element_at("declared", -1), r"\A\S+ ", "")
    return _Conversion(
        is_readable=_matches_pattern(pattern),
        declarations=F.array_append(
            _parse_parameters(_extract_group(pattern, 1)),
            _concat("_result ", _extract_group(pattern, 2)),
        ),
        steps=F.array(_extract_group(pattern, 3)),
        converted_steps=F.col("steps"),
        is_portable=_flag_portable_steps(portable_sql.EXPRESSION),
        statement=_concat(
            _concat(
                "CREATE OR REPLACE FUNCTION ",
                _qualified_target_name(),
                "(",
                parameters,
                ")\n",
            ),
            _concat("RETURNS ", return_type, "\nRETURN", _extract_group(pattern, 3)),
        ),
    )


def _build_routine_conversion() -> _Conversion:
    macro_body = rf"{keywords('AS')}\s*\(({BALANCED})\)"
    procedure_body = rf"{keywords('BEGIN')}((?s:.*)){WORD_START}{keywords('END')}"
    header = rf"{_header_pattern('MACRO|PROCEDURE')}(?:\(({BALANCED})\))?\s*"
    pattern = rf"{header}(?:{macro_body}|{procedure_body}){_END}"
    # Qualify ``:name`` references with the script label to avoid ambiguity with column names.
    body = F.regexp_replace(
        F.array_join("converted_steps", ";\n  "),
        F.lit(rf"""\G((?:(?>[^:'"]+)|{QUOTED_OR_COMMENT})*+):"""),
        F.lit("$1routine."),
    )

    def build_assignment(declaration: Column) -> Column:
        name = F.substring_index(declaration, " ", 1)
        return _concat("SET ", name, " = :", name, ";\n  ")

    declarations = F.transform(
        "declared", lambda decl: _concat("DECLARE ", decl, ";\n  ")
    )
    variables = F.concat_ws("", declarations, F.transform("declared", build_assignment))
    return _Conversion(
        is_readable=_matches_pattern(pattern) & (F.size("steps") > 0),
        declarations=_parse_parameters(_extract_group(header, 1)),
        steps=translation.split_statements(
            F.concat(_extract_group(pattern, 2), _extract_group(pattern, 3))
        ),
        converted_steps=F.transform("steps", translation.spark_statement),
        is_portable=_flag_portable_steps(portable_sql.STATEMENT),
        statement=_concat("BEGIN routine: BEGIN\n  ", variables, body, ";\nEND; END"),
    )


def _flag_portable_steps(grammar_rule: str) -> Column:
    return F.transform(
        "converted_steps",
        lambda step: F.when(portable_sql.is_portable(step, grammar_rule), True),
    )


def _collapse_whitespace(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def _header_pattern(object_keyword: str) -> str:
    return (
        rf"\A\s*{keywords('CREATE|REPLACE', object_keyword)}\s*{NAME}(?:\.{NAME})?\s*"
    )


def _matches_pattern(pattern: str) -> Column:
    """Check that ``text`` matches the pattern and is not truncated inside a string literal."""
    text = F.col("text")
    quote_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("'")))
    return text.rlike(pattern) & (quote_count % 2 == 0)


def _extract_group(pattern: str, group: int) -> Column:
    return F.regexp_extract("text", pattern, group)


def _parse_parameters(parameter_list: Column) -> Column:
    items = F.filter(
        table_ddl.list_items(parameter_list), lambda item: item.rlike(r"\S")
    )
    return F.transform(
        items, lambda item: F.regexp_replace(item, rf"\A\s*{keywords('IN')}", "")
    )


def _qualified_target_name() -> Column:
    return _concat('"', F.col("target_db"), '"."', F.col("target_name"), '"')


def _concat(*parts: Column | str) -> Column:
    return F.concat(*[F.lit(part) for part in parts])
