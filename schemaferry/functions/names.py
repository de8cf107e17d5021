"""Expressions for splitting, normalizing and quoting object names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from schemaferry.model import KIND_TO_OBJECT_TYPE

# SHOW keywords that differ from the object type name.
SHOW_KEYWORDS = {"udf": "function"}

_MAX_FOLDER_NAME_CHARS = 128


def map_value(value: Column, mapping: Mapping) -> Column:
    """Look up ``value`` in a small constant mapping, returning null if the key is missing."""
    literals = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*literals), value)


def kind_to_object_type(kind: Column) -> Column:
    """Map a data dictionary kind code to its object type, or null if it is not extractable."""
    return map_value(kind, KIND_TO_OBJECT_TYPE)


def split_qualified_name(name: Column) -> tuple[Column, Column]:
    """Split ``db.name`` at its first dot and trim both parts. Without a dot the second is null."""
    parts = F.split(name, r"\.", 2)
    return F.trim(F.get(parts, 0)), F.trim(F.get(parts, 1))


def double_quote(text: Column) -> Column:
    """Wrap ``text`` in double quotes, doubling embedded quotes as SQL and CSV require."""
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def build_show_statement(db: Column, name: Column, object_type: Column) -> Column:
    """Build the statement that fetches an object's DDL, e.g. ``SHOW view SALES."Trip List"``.

    Any part that is not a simple identifier is quoted to prevent SQL injection.
    """

    def quote_if_needed(identifier: Column) -> Column:
        is_simple = identifier.rlike(r"\A[A-Za-z_$#][A-Za-z0-9_$#]*\z")
        return F.when(is_simple, identifier).otherwise(double_quote(identifier))

    keyword = F.coalesce(
        map_value(object_type, SHOW_KEYWORDS), quote_if_needed(object_type)
    )
    qualified_name = F.concat(quote_if_needed(db), F.lit("."), double_quote(name))
    return F.concat(F.lit("SHOW "), keyword, F.lit(" "), qualified_name)


def target_name(name: Column) -> Column:
    """Normalize a name for a target limited to lowercase ASCII letters, digits and underscores."""
    return F.lower(F.regexp_replace(name, r"\W", "_"))


def safe_folder_name(name: Column) -> Column:
    """Return ``name`` if it is a safe directory name, else a sanitized prefix plus its hash."""
    prefix = F.left(target_name(name), F.lit(_MAX_FOLDER_NAME_CHARS))
    is_safe = name.rlike(rf"\A[A-Za-z0-9][A-Za-z0-9_]{{0,{_MAX_FOLDER_NAME_CHARS}}}\z")
    return F.when(is_safe, name).otherwise(F.concat_ws("-", prefix, F.sha2(name, 256)))
