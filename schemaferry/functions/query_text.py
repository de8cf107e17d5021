"""Extract table and column references from SQL statements.

Input must be preprocessed with ``strip_comments_and_literals``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from schemaferry.functions.sql_text import (
    NAME,
    PARENTHESISED,
    QUOTED_NAME,
    WHITE_SPACE,
    WORD,
    WORD_CHARS,
    first_match,
    keywords,
    extract_name_after,
    bind_value,
)

DOTTED_NAME = rf"{NAME}(?:\.{NAME})++"

_ANY_NAME = rf"{NAME}(?:\.{NAME})*+"
_SELECT = keywords("SELECT|SEL")
_SET_OPERATOR = keywords("UNION|MINUS|EXCEPT|INTERSECT")
_TABLE_CLAUSE_START = keywords("FROM|JOIN|USING")
_CLAUSE_END = keywords(
    "FROM|JOIN|USING|WHERE|GROUP|HAVING|QUALIFY|ORDER|SAMPLE|SET|WHEN|UNION|MINUS|EXCEPT|INTERSECT"
)
_KEYWORD = keywords("|".join(["QUALIFY|SAMPLE|MOD|BOTH|LEADING|TRAILING"]))
_VALUE_END_TOKEN = r"\A(?:[)'\d]|(?i:AS|END|NULL|CURRENT_\w+)\z)"
_OTHER_CHARS = f'(?>[^"(){WORD_CHARS}]+)'


def _until_keywords_pattern(stop_pattern: str) -> str:
    """Build a regex matching up to ``stop_pattern`` or a closing parenthesis at the same depth."""
    return (
        f"(?:(?!{stop_pattern}){WORD}|{_OTHER_CHARS}|{QUOTED_NAME}|{PARENTHESISED})*+"
    )


def extract_all_after(
    sql: Column, start: str, pattern: str, skip: str = "(?!)"
) -> Column:
    """Extract matches of ``pattern`` at each word that matches ``start``. Matches may overlap."""
    prefix = f'(?:{skip}|(?!{start}){WORD}|(?>[^"{WORD_CHARS}]+)|{QUOTED_NAME})*+'
    return F.regexp_extract_all(sql, F.lit(rf"\G{prefix}(?=({pattern})){WORD}"), 1)


def name_parts(name: Column) -> Column:
    """Split an optionally qualified name into unquoted, lowercase parts."""
    parts = F.regexp_extract_all(name, F.lit(NAME), 0)
    unquoted_parts = F.transform(
        parts, lambda part: F.lower(extract_name_after(part, ""))
    )
    simple_parts = F.array_remove(F.split(F.lower(name), r"\."), "")
    return F.when(name.contains('"'), unquoted_parts).otherwise(simple_parts)


def parse_select_item(item: Column) -> Column:
    """Parse a SELECT item into a struct of ``name``, ``mentions`` and ``star``.

    ``name`` is the alias, falling back to the column name for a simple reference, else null.
    ``mentions`` holds the column references, and ``star`` holds the wildcard qualifier, if any.
    """

    def is_identifier(token: Column) -> Column:
        return token.rlike(rf"\A(?!\d|{_KEYWORD}\z){_ANY_NAME}\z")

    def parse_tokens(tokens: Column) -> Column:
        count = F.size(tokens)
        last_token = F.get(tokens, count - 1)
        prev_token = F.get(tokens, count - 2)
        can_precede_alias = is_identifier(prev_token) | prev_token.rlike(
            _VALUE_END_TOKEN
        )
        has_alias = F.coalesce(
            is_identifier(last_token) & can_precede_alias, F.lit(False)
        )
        expression = F.array_join(
            F.slice(tokens, 1, count - has_alias.cast("int")), " "
        )
        has_name = has_alias | ((count == 1) & is_identifier(last_token))
        return F.struct(
            F.when(has_name, F.element_at(name_parts(last_token), -1)).alias("name"),
            _extract_column_references(expression).alias("mentions"),
            _extract_star_qualifier(item).alias("star"),
        )

    def parse_column(parts: Column) -> Column:
        null_star = F.lit(None).cast("array<string>").alias("star")
        name = F.element_at(parts, -1).alias("name")
        return F.struct(name, F.array(parts).alias("mentions"), null_star)

    # Fast path: most items are just ``alias.column`` and do not need tokenizing.
    is_simple = item.rlike(rf"\A\s*+(?!\d){WORD}(?:\.{WORD})++\s*+\z")
    simple_item = bind_value(
        F.split(F.lower(F.btrim(item, F.lit(WHITE_SPACE))), r"\."), parse_column
    )
    tokens = F.regexp_extract_all(item, F.lit(rf"{_ANY_NAME}|\S"), 0)
    return F.when(is_simple, simple_item).otherwise(bind_value(tokens, parse_tokens))


def extract_dotted_references(sql: Column) -> Column:
    """Extract each qualified name as an array of its parts."""
    names = F.regexp_extract_all(sql, F.lit(f"({DOTTED_NAME})|{NAME}"), 1)
    return F.transform(F.array_remove(names, ""), name_parts)


def _extract_star_qualifier(item: Column) -> Column:
    """Return the qualifier parts before ``.*``, an empty array for a bare ``*``, or else null."""
    return name_parts(first_match(item, rf"\A\s*+((?:{NAME}\.)*+)\*\s*+\z"))


def _extract_column_references(sql: Column) -> Column:
    """Extract each identifier's parts, skipping keywords, numbers, functions and AS aliases."""
    alias = rf"{keywords('AS')}\s*+{NAME}"
    names = F.regexp_extract_all(
        sql, F.lit(rf"{alias}|{_ANY_NAME}\s*+[(']|({_ANY_NAME})"), 1
    )
    reference_pattern = rf"\A(?!\d|{_KEYWORD}\z)."
    return F.transform(
        F.filter(names, lambda name: name.rlike(reference_pattern)), name_parts
    )
