"""Near-duplicate document grouping using MinHash LSH, verification and star contraction.

A single LSH bucket can hold a third of the corpus, so its pairs are never enumerated. Instead:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Among representatives that share a bucket, those with too many unique shingles to reach the
   threshold are filtered out. This empties buckets caused only by shared boilerplate.
3. Each remaining document is assigned a ``leader``, the most central member of its buckets.
   Documents with the same leader are hashed into *primary groups* (``home``) of bounded size and
   compared with the leader and each other. This linear pass merges large sets of near duplicates.
4. Components with the same leader form a *cluster* (``clan``). Signatures are compared in tiles:
   once across the components of each cluster, and only across clusters within each bucket.
   Documents with candidate matches are then verified against those matches' primary groups.

Step 4 covers every pair that shares a bucket, so step 3 is only an optimization. The cost of step 4
for a cluster is its size times the number of members outside its largest component, spread over
many tasks.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemaferry.llm.arrays import make_text_udf
from schemaferry.llm.columns import broadcast_if_small, explode_range
from schemaferry.llm.minhash import BYTES_PER_MINIMUM, SKETCH_TYPE, MinHash
from schemaferry.llm.stars import connected_components
from schemaferry.operators.skew import join_skewed
from schemaferry.workspace import (
    materialize,
    materialize_counting,
    release,
    get_shuffle_partitions,
)


@dataclass(frozen=True)
class TilingConfig:
    """Size settings that control memory use per comparison. They do not affect the result."""

    signatures_per_block: int = 512
    documents_per_home: int = 256
    shingles_per_home: int = 250_000


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the
    shingle size yields one shingle. Every match is verified on the full shingle sets, stored as
    64-bit hashes. ``component_id`` is the smallest ID in the connected component, and that document
    is marked ``kept``.

    Null or blank texts have no shingles and match nothing. Rows with a null ID also match nothing
    and are kept with a null component. Rows that share an ID form one node with all their edges.
    """
    sketch_udf = make_text_udf(minhash.sketch, SKETCH_TYPE)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketched = texts.select("doc_id", sketch_udf("text").alias("sketch"))
    sketches = materialize(sketched.select("doc_id", "sketch.*"))
    classes = materialize(
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    class_ids = classes.select("digest", F.col("doc_id").alias("class_id"))
    exact_edges = join_skewed(sketches, class_ids, ["digest"]).select(
        "doc_id", "class_id"
    )
    with _find_duplicate_edges(classes, texts, minhash, tiling) as fuzzy_edges:
        components = connected_components(fuzzy_edges.union(exact_edges))
    release(classes)
    component_id = F.coalesce("root", "doc_id")
    return sketches.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group, breaking ties by text.

    All columns are preserved. Rows with a null ID are always kept.
    """
    retained_ids = (
        find_near_duplicate_groups(docs, minhash).where("kept").select("doc_id")
    )
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduplicated = (
        rows.join(retained_ids, "doc_id", "left_semi")
        .withColumn("place", row_number)
        .where("place = 1")
    )
    return deduplicated.select("row.*").union(docs.where("doc_id IS NULL"))


@contextmanager
def _find_duplicate_edges(
    classes: DataFrame, texts: DataFrame, minhash: MinHash, tiling: TilingConfig
) -> Iterator[DataFrame]:
    """Yield edges connecting near-duplicate representatives, releasing their tables on exit."""
    collisions, counts = materialize_counting(
        _find_bucket_collisions(classes, minhash), rows=F.lit(True)
    )
    texts = materialize(
        texts.where(F.col("text").rlike(r"\S"))
        .join(
            broadcast_if_small(collisions.select("doc_id"), counts["rows"]),
            "doc_id",
            "left_semi",
        )
        .withColumn("text_no", F.monotonically_increasing_id())
    )
    candidates = materialize(
        collisions.join(
            _filter_by_shared_shingles(texts, minhash), "doc_id", "left_semi"
        )
    )

    def verify_matches(assignments: DataFrame) -> DataFrame:
        tiles = _repartition_by_tile(
            join_skewed(assignments, texts, ["doc_id"]).select("tile", "node", "text")
        )
        return tiles.mapInArrow(minhash.confirm_links, "node long, root long")

    grouped_docs = materialize(_assign_primary_groups(candidates, tiling))
    primary_tiles = grouped_docs.select(
        F.col("home").alias("tile"),
        F.explode(F.array("doc_id", "leader")).alias("doc_id"),
    )
    primary_assignments = primary_tiles.distinct().withColumn("node", F.col("doc_id"))
    initial_components = connected_components(verify_matches(primary_assignments))

    members = _assign_clusters(grouped_docs, initial_components)
    signature_matches = _repartition_by_tile(
        _build_signature_tiles(_assign_comparison_groups(members), tiling)
    ).mapInArrow(
        minhash.verify_signatures, "doc_id long, node long, home long, other_home long"
    )
    group_pair_id = _tile_id(F.col("home"), F.col("other_home"))
    cross_group_assignments = signature_matches.select(
        group_pair_id.alias("tile"), "doc_id", "node"
    ).distinct()
    yield initial_components.union(verify_matches(cross_group_assignments))
    release(collisions, texts, candidates, grouped_docs, initial_components)


def _find_bucket_collisions(classes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return representatives that share LSH buckets, with those ``buckets`` and their total size."""
    band_bytes = minhash.band_rows * BYTES_PER_MINIMUM
    band = F.col("band").cast("int")
    bucket = F.xxhash64(
        band, F.substring("signature", band * band_bytes + 1, band_bytes)
    )
    members = classes.select(
        "doc_id", "signature", explode_range(minhash.bands).alias("band")
    ).select("doc_id", bucket.alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().where("count > 1")
    return (
        join_skewed(members, shared_buckets, ["bucket"])
        .groupBy("doc_id")
        .agg(
            F.collect_set("bucket").alias("buckets"), F.sum("count").alias("centrality")
        )
        .join(classes.drop("digest"), "doc_id")
    )


def _filter_by_shared_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep texts that share enough shingles with other texts to reach the similarity threshold.

    A text's fraction of shared shingles is an upper bound on its Jaccard similarity to any other.
    """
    shingles_udf = make_text_udf(minhash.shingles, "array<long>")
    shingle_sets = texts.select("text_no", shingles_udf("text").alias("set"))
    below_threshold = (
        shingle_sets.select(
            "text_no",
            F.size("set").alias("size"),
            F.explode_outer("set").alias("shingle"),
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("texts"),
            *(F.min(c).alias(c) for c in ("text_no", "size")),
        )
        .where("texts = 1")
        .groupBy("text_no", "size")
        .agg(F.count("*").alias("own"))
        .where(
            100 * (F.col("size") - F.col("own"))
            < minhash.percent * F.col("size").cast("long")
        )
    )
    return texts.join(below_threshold, "text_no", "left_anti")


def _assign_primary_groups(candidates: DataFrame, tiling: TilingConfig) -> DataFrame:
    """Assign each document a ``leader`` and one of that leader's primary groups (``home``).

    The leader is the other document that ranks first by centrality in the most of its buckets,
    falling back to the document itself.
    """
    members = candidates.select(
        "doc_id", "centrality", F.explode("buckets").alias("bucket")
    )
    most_central_id = F.min(F.struct(-F.col("centrality"), "doc_id"))["doc_id"]
    bucket_leaders = members.groupBy("bucket").agg(most_central_id.alias("head"))
    leaders = (
        join_skewed(members, bucket_leaders, ["bucket"])
        .groupBy("doc_id")
        .agg(F.mode(F.nullif("head", "doc_id"), deterministic=True).alias("leader"))
        .withColumn("leader", F.coalesce("leader", "doc_id"))
    )
    docs_with_leader = candidates.join(leaders, "doc_id")
    load_factor = F.greatest(
        F.count("*") / tiling.documents_per_home,
        F.sum("n_shingles") / tiling.shingles_per_home,
    )
    group_counts = (
        docs_with_leader.groupBy("leader")
        .agg(F.ceil(load_factor).alias("homes"))
        .where("homes > 1")
    )
    group_id = F.xxhash64(
        "leader", F.pmod(F.xxhash64("doc_id"), F.coalesce("homes", F.lit(1)))
    )
    return join_skewed(docs_with_leader, group_counts, ["leader"], "left").select(
        "doc_id", "signature", "buckets", "leader", group_id.alias("home")
    )


def _assign_clusters(grouped_docs: DataFrame, components: DataFrame) -> DataFrame:
    """Add each document's current ``component`` and cluster (``clan``), its root's leader."""
    members = grouped_docs.join(
        components, F.col("doc_id") == F.col("node"), "left"
    ).select(
        "doc_id",
        "home",
        "signature",
        "buckets",
        F.coalesce("root", "doc_id").alias("component"),
    )
    clusters = grouped_docs.select("doc_id", "leader").toDF("component", "clan")
    return join_skewed(members, clusters, ["component"])


def _assign_comparison_groups(members: DataFrame) -> DataFrame:
    """Return one row per document and comparison group (``arena``).

    Within a group, a document must be compared with all those outside its subgroup (``party``).
    """

    def make_assignment(group_id: Column, subgroup_col: str) -> Column:
        return F.struct(group_id.alias("arena"), F.col(subgroup_col).alias("party"))

    bucket_assignments = F.transform(
        "buckets", lambda bucket: make_assignment(bucket, "clan")
    )
    assignments = F.array_append(
        bucket_assignments, make_assignment(F.xxhash64("clan"), "component")
    )
    return members.select(
        "doc_id", "component", "home", "signature", F.inline(assignments)
    )


def _build_signature_tiles(assignments: DataFrame, tiling: TilingConfig) -> DataFrame:
    """Replicate documents into tiles covering every cross-subgroup pair in a comparison group.

    The largest subgroup gets dedicated blocks, which are never compared with each other. Blocks
    contain whole primary groups, so a document is matched to each primary group in only one tile.
    """

    def count_blocks(row_count: Column) -> Column:
        return F.ceil(row_count / tiling.signatures_per_block)

    subgroup_sizes = assignments.groupBy("arena", "party").count()
    layouts = subgroup_sizes.groupBy("arena").agg(
        F.max(F.struct("count", "party"))["party"].alias("main"),
        count_blocks(F.max("count")).alias("main_blocks"),
        count_blocks(F.sum("count") - F.max("count")).alias("rest_blocks"),
    )
    main_blocks = F.col("main_blocks")
    rest_blocks = F.col("rest_blocks")
    is_main = F.col("party") == F.col("main")
    salt = F.xxhash64("home")
    block = F.when(is_main, rest_blocks + F.pmod(salt, main_blocks))
    n_paired_blocks = rest_blocks + F.when(is_main, 0).otherwise(main_blocks)
    return (
        join_skewed(assignments, layouts.where("rest_blocks > 0"), ["arena"])
        .withColumn("block", block.otherwise(F.pmod(salt, rest_blocks)))
        .withColumn("partner", explode_range(n_paired_blocks))
        .withColumn(
            "tile", F.xxhash64("arena", _tile_id(F.col("block"), F.col("partner")))
        )
        .select("tile", "block", "party", "doc_id", "component", "home", "signature")
    )


def _tile_id(left: Column, right: Column) -> Column:
    return F.xxhash64(F.least(left, right), F.greatest(left, right))


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), "tile"
    ).sortWithinPartitions("tile")
