"""Find constructs in definitions that are specific to the source SQL dialect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemaferry.functions.sql_text import find_keywords
from schemaferry.model import OBJECT_KEY

# Source dialect keywords that need handling during conversion.
DIALECT_WORDS = (
    "SEL",
    "INS",
    "DEL",
    "QUALIFY",
    "LOCKING",
    "VOLATILE",
    "COLLECT",
    "MINUS",
    "ZEROIFNULL",
    "NULLIFZERO",
    "OREPLACE",
    "HASHROW",
    "COMPRESS",
    "PERIOD",
    "RANGE_N",
)


def count_dialect_features(
    definitions: DataFrame, keywords: Sequence[str] = DIALECT_WORDS
) -> DataFrame:
    """Count the occurrences (``uses``) of each dialect keyword (``feature``) per object."""
    matches = F.explode(find_keywords(F.col("ddl_output"), keywords))
    return (
        definitions.select(*OBJECT_KEY, matches.alias("word"))
        .groupBy(*OBJECT_KEY, F.upper("word").alias("feature"))
        .agg(F.count("*").alias("uses"))
    )
