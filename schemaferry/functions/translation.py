"""Rule-based translation from the source SQL dialect to Spark SQL.

The rules cover common DDL patterns. Each function returns null when no rule applies, so the
object is flagged for manual migration instead of being converted incorrectly. All identifiers,
including column names, are normalized with ``target_name`` so references still match declarations.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from schemaferry.functions.names import target_name, map_value
from schemaferry.functions.sql_text import (
    BALANCED,
    WHITE_SPACE_OR_COMMENTS,
    QUOTED_OR_COMMENT,
    LITERAL,
    NAME,
    PARENTHESISED,
    WHITE_SPACE,
    WORD,
    WORD_CHARS,
    WORD_END,
    any_keyword,
    pattern_excluding,
    first_match,
    keywords,
    limit_nesting,
    extract_name_after,
    occurs_at_top_level,
    skip_to_keywords_pattern,
    bind_value,
)

# Matches a full statement up to its terminating semicolon.
STATEMENT = f"(?:{pattern_excluding('(;')}|{PARENTHESISED})*+"

_SIZE = r"(?:\s*\(\s*\d+\s*(?:,\s*\d+\s*)?\))?"
_UNIT = "(YEAR|MONTH|DAY|HOUR|MINUTE|SECOND)"
_DECIMAL = r"(?:DECIMAL|DEC|NUMERIC|NUMBER)\s*"

# Mapping from source data types to compatible Spark types. The first match wins.
TYPE_RULES = [
    ("(TINYINT|SMALLINT|BIGINT|DATE)", "$1"),
    ("INTEGER|INT", "INT"),
    (r"FLOAT|REAL|DOUBLE\s+PRECISION", "DOUBLE"),
    (rf"{_DECIMAL}\(\s*(\d+)\s*,\s*(\d+)\s*\)", "DECIMAL($1,$2)"),
    (rf"{_DECIMAL}\(\s*(\d+)\s*\)", "DECIMAL($1,0)"),
    (r"NUMBER\s*\(\s*\*\s*,\s*(\d+)\s*\)", "DECIMAL(38,$1)"),
    ("NUMBER", "DECIMAL(38,18)"),
    ("DECIMAL|DEC|NUMERIC", "DECIMAL(5,0)"),
    (
        r"(?:LONG\s+)?VAR(?:CHAR|GRAPHIC)|CHAR|CHARACTER|GRAPHIC|CLOB|JSON|XML|TIME",
        "STRING",
    ),
    ("BYTE|VARBYTE|BLOB", "BINARY"),
    (rf"TIMESTAMP{_SIZE}\s+WITH\s+TIME\s+ZONE", "TIMESTAMP"),
    ("TIMESTAMP", "TIMESTAMP_NTZ"),
    (rf"INTERVAL\s+{_UNIT}{_SIZE}\s+TO\s+{_UNIT}", "INTERVAL $1 TO $2"),
    (rf"INTERVAL\s+{_UNIT}", "INTERVAL $1"),
    (r"PERIOD\s*\(\s*(DATE|TIMESTAMP)", "STRUCT<PERIOD_BEGIN: $1, PERIOD_END: $1>"),
]

# Fast-path lookup for the most common single-keyword types, to avoid trying each rule in turn.
COMMON_TYPES = {
    "VARCHAR": "STRING",
    "INTEGER": "INT",
    "CHAR": "STRING",
    **{name: name for name in ("DATE", "SMALLINT", "BIGINT", "TINYINT")},
}

# Abbreviations, operators, types and functions with a direct Spark equivalent.
WORD_RULES = {
    "SEL": "SELECT",
    "INS": "INSERT",
    "UPD": "UPDATE",
    "DEL": "DELETE",
    "MINUS": "EXCEPT",
    "EXEC": "CALL",
    "EQ": "=",
    "NE": "<>",
    "LT": "<",
    "LE": "<=",
    "GT": ">",
    "GE": ">=",
    "MOD": "%",
    "BYTEINT": "TINYINT",
    "CHARS": "char_length",
    "OREPLACE": "replace",
    "OTRANSLATE": "translate",
}

# Common keywords with no Spark equivalent. They are reported as the reason a conversion failed.
UNSUPPORTED_WORDS = [
    *["HASHROW", "HASHBUCKET", "HASHAMP", "CSUM", "MAVG", "MDIFF", "MSUM"],
    *["QUALIFY", "SAMPLE", "TOP", "LOCKING", "NORMALIZE"],
    *["CALL", "OVERLAPS", "CASESPECIFIC", "FORMAT", "NAMED", "TITLE"],
]

_DOTTED = rf"{NAME}(?:\.{NAME})*+"

# Rewrite rules for the statements supported in a routine body. The first match wins.
STATEMENT_RULES = [
    (rf"DELETE\s+(?:FROM\s+)?+({_DOTTED})(?:\s+ALL)?", "DELETE FROM $1"),
    (r"DELETE\s+(?:FROM\s+)?+(.*)", "DELETE FROM $1"),
    (r"(?:SELECT|INSERT|UPDATE|MERGE|CALL)\s.*", "$0"),
    (
        rf"COLLECT\s+STAT(?:ISTIC)?S\s+ON\s+({_DOTTED})\s+COLUMN\s*\(({BALANCED})\)",
        "ANALYZE TABLE $1 COMPUTE STATISTICS FOR COLUMNS $2",
    ),
    (
        rf"CREATE\s+(?:MULTISET\s+)?VOLATILE\s+TABLE\s+({NAME})\s+AS\s*\(({BALANCED})\)"
        r"\s*WITH\s+DATA.*",
        "CACHE TABLE $1 AS $2",
    ),
]

_OPENING_WORDS = "SET|MULTISET|GLOBAL|TEMPORARY|TABLE|VIEW|MACRO|PROCEDURE|FUNCTION"
_LOCK = rf"(?i:LOCK(?:ING)?\s+(?:ROW|(?:(?:TABLE|VIEW|DATABASE)\s+)?{_DOTTED})\s+(?:FOR|IN)\s+\w+)"


def normalize_sql(text: Column) -> Column:
    """Strip comments, apply ``WORD_RULES`` and normalize identifiers, keeping source-style quoting.

    The other functions in this module expect this form. Apply ``to_spark_quoting`` last.
    """

    def normalize_token(token: Column) -> Column:
        renamed = F.concat(
            F.lit('"'), target_name(extract_name_after(token, "")), F.lit('"')
        )
        return (
            F.when(token.startswith("'"), token)
            .when(token.startswith("--") | token.startswith("/*"), " ")
            .when(
                token.startswith('"') | token.contains("$") | token.contains("#"),
                renamed,
            )
            .when(F.length(token) > max(map(len, WORD_RULES)), token)
            .otherwise(F.coalesce(map_value(F.upper(token), WORD_RULES), token))
        )

    # Split out only the tokens that need rewriting; the text between them stays a single span.
    unchanged_word = rf"(?!{any_keyword(WORD_RULES)})(?>\w+)(?![$#])"
    unchanged_span = (
        rf"""(?:(?>[^{WORD_CHARS}'"/-]+)|{unchanged_word}|-(?!-)|/(?!\*))++"""
    )
    tokens = F.regexp_extract_all(
        text, F.lit(f"{unchanged_span}|{QUOTED_OR_COMMENT}|{WORD}"), 0
    )
    return F.array_join(F.transform(tokens, normalize_token), "")


def prepare_sql(text: Column) -> Column:
    """Apply ``normalize_sql``, then ``limit_nesting``."""
    return bind_value(normalize_sql(text), limit_nesting)


def to_spark_quoting(text: Column) -> Column:
    """Quote identifiers with backticks and escape literals with backslashes for Spark SQL."""

    def requote(token: Column) -> Column:
        content = F.substring(token, F.lit(2), F.length(token) - 2)
        escaped = F.regexp_replace(content, r"(\\)|'(')", r"\\$1$2")
        return (
            F.when(
                token.startswith("'"),
                F.concat(F.lit("'"), escaped, F.right(token, F.lit(1))),
            )
            .when(token.startswith('"'), F.replace(token, F.lit('"'), F.lit("`")))
            .otherwise(token)
        )

    tokens = F.regexp_extract_all(text, F.lit(f"""(?>[^'"]+)|{QUOTED_OR_COMMENT}"""), 0)
    return F.array_join(F.transform(tokens, requote), "")


def spark_type(declared: Column) -> Column:
    """Map the source data type at the start of ``declared`` to a Spark type."""
    rules = [
        (rf"(?>\s*)(?:{source}){WORD_END}.*", target) for source, target in TYPE_RULES
    ]
    common_type = map_value(
        F.regexp_extract(declared, rf"\A(?>\s*)({WORD})", 1), COMMON_TYPES
    )
    return F.coalesce(common_type, F.upper(_first_matching_rule(declared, rules)))


def spark_declaration(item: Column) -> Column:
    """Convert a column or parameter to its name and Spark type, dropping source attributes."""
    name = target_name(extract_name_after(item, WHITE_SPACE_OR_COMMENTS))
    declared = F.regexp_extract(item, rf"(?s)\A{WHITE_SPACE_OR_COMMENTS}{NAME}(.*)", 1)
    return F.concat(F.lit('"'), name, F.lit('" '), bind_value(declared, spark_type))


def translate_column_attribute(item: Column, word: str, spark_keyword: str) -> Column:
    """Translate an attribute set to a constant or CURRENT_DATE, else return an empty string."""
    attribute = keywords(word)
    constant = rf"(?i:DATE\s*+)?{LITERAL}|[-+]?[0-9.]++|(?i:NULL|CURRENT_DATE)"
    pattern = (
        rf"\A{skip_to_keywords_pattern(attribute)}{attribute}\s*({constant}){WORD_END}"
    )
    value = F.when(_may_contain(item, word), first_match(item, pattern))
    return F.coalesce(F.concat(F.lit(f" {spark_keyword} "), value), F.lit(""))


def lost_attribute(item: Column) -> Column:
    """Check for a GENERATED clause, or a DEFAULT that ``translate_column_attribute`` would drop."""

    def is_unsupported(upper_item: Column) -> Column:
        has_default, is_generated = (
            upper_item.contains(word) & occurs_at_top_level(item, keywords(word))
            for word in ("DEFAULT", "GENERATED")
        )
        return is_generated | (
            has_default & (translate_column_attribute(item, "DEFAULT", "DEFAULT") == "")
        )

    return bind_value(F.upper(item), is_unsupported)


def strip_declared_name(definition: Column) -> Column:
    """Remove the qualified object name from a definition's CREATE or REPLACE header."""
    header = rf"\A({WHITE_SPACE_OR_COMMENTS}{keywords('CREATE|REPLACE')}(?:\s++{keywords(_OPENING_WORDS)})++\s*+)"
    return F.regexp_replace(definition, f"{header}{_DOTTED}((?s:.*))", "$1$2")


def without_locks(statement: Column) -> Column:
    """Strip leading locking modifiers and surrounding whitespace from a statement."""
    body = F.regexp_extract(statement, rf"(?s)\A\s*+(?:{_LOCK}\s++)*+(.*)", 1)
    return F.rtrim(body, F.lit(WHITE_SPACE))


def without_qualify(statement: Column) -> Column:
    """Rewrite each top-level QUALIFY as a filter on a subquery that computes its predicate.

    A QUALIFY followed by ORDER BY is left unchanged, since the sort may reference columns that
    the subquery does not project.
    """
    select = keywords("SELECT")
    from_ = keywords("FROM")
    qualify = keywords("QUALIFY")
    branch_end = keywords("UNION|EXCEPT|INTERSECT|ORDER")
    branch_pattern = (
        rf"\G({skip_to_keywords_pattern(select)}(?:{select}{skip_to_keywords_pattern(f'{select}|{qualify}')}(?!{qualify}))*+)"
        rf"({select}{skip_to_keywords_pattern(from_)})({skip_to_keywords_pattern(qualify)}){qualify}({skip_to_keywords_pattern(branch_end)})"
        rf"(?!{keywords('ORDER')})"
    )
    subquery = "(\n$2, ($4) AS _qualifies\n$3)"
    replacement = f"$1SELECT * EXCEPT (_qualifies) FROM {subquery} WHERE _qualifies\n"
    rewritten = F.regexp_replace(statement, branch_pattern, replacement)
    return F.when(_may_contain(statement, "QUALIFY"), rewritten).otherwise(statement)


def without_top(statement: Column) -> Column:
    """Rewrite TOP n as LIMIT n in a statement with a single SELECT."""
    select = keywords("SELECT")
    rest = skip_to_keywords_pattern(
        keywords("UNION|EXCEPT|INTERSECT|QUALIFY|PERCENT|TIES")
    )
    pattern = rf"\A({skip_to_keywords_pattern(select)}{select})\s++{keywords('TOP')}\s++(\d++){WORD_END}({rest})\z"
    rewritten = F.regexp_replace(statement, pattern, "$1$3\nLIMIT $2")
    return F.when(_may_contain(statement, "TOP"), rewritten).otherwise(statement)


def spark_query(statement: Column) -> Column:
    """Rewrite TOP and QUALIFY clauses using syntax that Spark supports."""
    return bind_value(bind_value(statement, without_top), without_qualify)


def spark_statement(statement: Column) -> Column:
    """Translate one statement from a routine body to Spark SQL."""
    return spark_query(_first_matching_rule(statement, STATEMENT_RULES))


def split_statements(body: Column) -> Column:
    """Split on top-level semicolons and apply ``without_locks`` to each statement."""
    pattern = rf"(?:{pattern_excluding('(;')}|{PARENTHESISED}|\()++"
    statements = F.transform(
        F.regexp_extract_all(body, F.lit(pattern), 0), without_locks
    )
    return F.array_remove(statements, "")


def _may_contain(text: Column, word: str) -> Column:
    """Prefilter with a cheap substring check so most rows skip the keyword regex."""
    return F.upper(text).contains(word)


def _first_matching_rule(text: Column, rules: list[tuple[str, str]]) -> Column:
    anchored = [
        (rf"(?is)\A(?:{pattern})\z", replacement) for pattern, replacement in rules
    ]
    cases = [
        (text.rlike(p), F.regexp_replace(text, p, replacement))
        for p, replacement in anchored
    ]
    return reduce(lambda acc, case: acc.when(*case), cases[1:], F.when(*cases[0]))
