"""Fetch definitions from the source, recording failed requests as per-object errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemaferry.model import OBJECT_KEY
from schemaferry.sources.warehouse import DefinitionSource


def fetch_definitions(
    objects: DataFrame,
    source: DefinitionSource,
    all_reply_rows: bool = False,
    few: bool = False,
) -> DataFrame:
    """Fetch ``ddl_output`` and ``error_message`` once for each of the distinct ``objects``.

    A failed request yields empty text and the source's error message. A reply with no rows yields
    empty text and no error. The source splits long definitions across rows. By default only the
    first is kept, as in existing histories, and ``unread_rows`` counts the rest. Set
    ``all_reply_rows`` to concatenate them instead. ``few`` is passed through to the source.
    """
    has_reply = F.col("error_text").isNull() & F.col("reply_rows").isNotNull()
    if all_reply_rows:
        text, unread_count = _full_reply_text(), F.lit(0)
    else:
        text = _first_reply_text()
        unread_count = F.greatest(F.size("reply_rows") - 1, F.lit(0))
    return source.answer(objects.select(OBJECT_KEY), few).select(
        *OBJECT_KEY,
        F.when(has_reply, text).otherwise("").alias("ddl_output"),
        F.col("error_text").alias("error_message"),
        F.when(has_reply, unread_count).otherwise(0).alias("unread_rows"),
    )


def verify_definitions(definitions: DataFrame, source: DefinitionSource) -> DataFrame:
    """Compare stored definitions with the full current DDL in the source.

    The ``verdict`` is unavailable, same, cut_short (only the first reply row was stored) or
    changed.
    """
    source_chars = F.length("present").cast("long").alias("source_chars")
    compared = _compare_with_source(definitions, source)
    return compared.select(*OBJECT_KEY, "verdict", "stored_chars", source_chars)


def fetch_corrected_definitions(
    definitions: DataFrame, source: DefinitionSource
) -> DataFrame:
    """Return fetch results with the full current DDL of truncated or changed definitions."""
    stale = _compare_with_source(definitions, source).where(
        F.col("verdict").isin("cut_short", "changed")
    )
    null_error = F.lit(None).cast("string").alias("error_message")
    return stale.select(*OBJECT_KEY, F.col("present").alias("ddl_output"), null_error)


def _compare_with_source(definitions: DataFrame, source: DefinitionSource) -> DataFrame:
    """Add the current DDL (``present``) and a ``verdict``, passing on only the stored DDL's hash."""
    stored = definitions.select(
        *OBJECT_KEY,
        F.sha2("ddl_output", 256).alias("digest"),
        F.length("ddl_output").cast("long").alias("stored_chars"),
    )
    current_ddl = F.when(
        F.col("error_text").isNull(), F.nullif(_full_reply_text(), F.lit(""))
    )
    verdict = (
        F.when(F.col("present").isNull(), "unavailable")
        .when(F.sha2("present", 256) == F.col("digest"), "same")
        .when(F.sha2(_first_reply_text(), 256) == F.col("digest"), "cut_short")
        .otherwise("changed")
    )
    return (
        source.answer(stored)
        .withColumn("present", current_ddl)
        .withColumn("verdict", verdict)
    )


def _first_reply_text() -> Column:
    return _replace_carriage_returns(F.get("reply_rows", 0))


def _full_reply_text() -> Column:
    return _replace_carriage_returns(F.array_join("reply_rows", ""))


def _replace_carriage_returns(text: Column) -> Column:
    """Replace each CR with LF, so CRLF becomes two line feeds. Null becomes an empty string."""
    return F.coalesce(F.replace(text, F.lit("\r"), F.lit("\n")), F.lit(""))
