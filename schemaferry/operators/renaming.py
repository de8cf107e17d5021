"""Assign each object a unique target name and rewrite references in definitions to match."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemaferry.functions.names import target_name
from schemaferry.functions.sql_text import (
    split_on_dotted_names,
    normalize_name_parts,
    extract_dotted_names,
)
from schemaferry.model import NAME_KEY
from schemaferry.operators.references import REFERENCE_KEY, as_reference
from schemaferry.operators.skew import join_skewed
from schemaferry.workspace import materialize, materialize_counting, release

_TARGET_KEY = ["target_db", "target_name"]
_SUFFIX_CHARS = 8


def assign_unique_target_names(objects: DataFrame) -> DataFrame:
    """Add ``target_db``, ``target_name`` and ``suffixed`` to distinct (db, object) pairs.

    On a collision, names changed by normalization get a suffix hashed from their source name, so
    adding objects rarely renames others. Suffixed names that still collide are rehashed.
    """
    base_names = {
        "target_db": target_name(F.col("db")),
        "target_name": target_name(F.col("object")),
    }
    has_changed = (base_names["target_db"] != F.col("db")) | (
        base_names["target_name"] != F.col("object")
    )
    names = materialize(objects.withColumns({**base_names, "suffixed": F.lit(False)}))
    for attempt in count():
        collisions = names.groupBy(_TARGET_KEY).count().where("count > 1")
        needs_suffix = F.col("count").isNotNull() & (
            F.col("suffixed") if attempt else has_changed
        )
        digest = F.sha2(F.to_json(F.array(*NAME_KEY, F.lit(str(attempt)))), 256)
        suffixed_name = F.concat_ws(
            "_", base_names["target_name"], F.left(digest, F.lit(_SUFFIX_CHARS))
        )
        renamed = join_skewed(names, collisions, _TARGET_KEY, "left").select(
            *NAME_KEY,
            "target_db",
            F.when(needs_suffix, suffixed_name)
            .otherwise(F.col("target_name"))
            .alias("target_name"),
            (F.col("suffixed") | needs_suffix).alias("suffixed"),
            needs_suffix.alias("has_yielded"),
        )
        previous = names
        names, counts = materialize_counting(renamed, moved=F.col("has_yielded"))
        release(previous)
        if not counts["moved"]:
            return names.drop("has_yielded")


def rewrite_references(definitions: DataFrame, names: DataFrame) -> DataFrame:
    """Return ``names`` with the rewritten ``ddl_output`` and a count of replaced ``mentions``.

    Only references to objects in ``names`` are rewritten. Comments and literals are unchanged.
    """
    parsed = materialize(
        definitions.withColumn("written", extract_dotted_names(F.col("ddl_output")))
    )
    raw_refs = parsed.select(
        *NAME_KEY, F.explode(F.array_distinct("written")).alias("spelling")
    )
    normalized_refs = raw_refs.withColumns(
        dict(zip(REFERENCE_KEY, normalize_name_parts(F.col("spelling"))))
    )
    new_name = F.concat_ws(".", *_TARGET_KEY).alias("new")
    new_names = as_reference(names).select(*REFERENCE_KEY, new_name)
    replacements = (
        join_skewed(normalized_refs, new_names, REFERENCE_KEY)
        .groupBy(NAME_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("spelling", "new"))).alias("new")
        )
    )

    def append_reference(segment: Column, name: Column) -> Column:
        return F.concat_ws("", segment, F.coalesce(F.col("new")[name], name))

    segments = F.zip_with(
        split_on_dotted_names(F.col("ddl_output")), "written", append_reference
    )
    replaced_refs = F.filter("written", lambda name: F.col("new")[name].isNotNull())
    return parsed.join(names.join(replacements, NAME_KEY, "left"), NAME_KEY).select(
        *names.columns,
        F.array_join(segments, "").alias("ddl_output"),
        F.size(replaced_refs).cast("long").alias("mentions"),
    )
