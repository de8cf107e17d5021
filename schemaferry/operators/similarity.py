"""Find tables with similar sets of column names using an exact set-similarity join.

Tables with identical name sets are first deduplicated into one layout, so duplicates add no search
cost. Layouts become candidates only if they share three of their rarest names (see
``_signatures``), and are then compared in full. No pair at or above the threshold is missed.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemaferry.functions.table_ddl import column_items, column_name
from schemaferry.graph.components import connected_components
from schemaferry.model import NAME_KEY
from schemaferry.operators.groups import label_components
from schemaferry.operators.layouts import table_texts
from schemaferry.operators.skew import join_many_to_many, join_skewed
from schemaferry.workspace import materialize, get_shuffle_partitions

# Wide layouts hash their names into one bucket per this many names, to limit the signature count.
_NAMES_PER_CLASS = 16


@dataclass(frozen=True)
class SimilarityCriteria:
    """Minimum Jaccard index (``threshold``) and column count (``min_names``) for similar tables."""

    threshold: Fraction = Fraction(4, 5)
    min_names: int = 5

    def __post_init__(self):
        if (
            not Fraction(1, 2) <= self.threshold <= 1
            or self.threshold * self.min_names <= 2
        ):
            raise ValueError(
                "alike tables must share half of their names, and at least three"
            )

    def is_reached(self, part: Column, whole: Column) -> Column:
        """Check whether ``part / whole`` meets the threshold, using exact arithmetic."""
        return part * self.threshold.denominator >= whole * self.threshold.numerator


def find_similar_table_pairs(
    definitions: DataFrame,
    likeness: SimilarityCriteria = SimilarityCriteria(),
    block_size: int = 250,
) -> DataFrame:
    """Return each pair of similar tables once, lower key first, with its ``similarity``.

    The output is quadratic in the number of tables that share a layout. Pairs are generated in
    tiles of about ``block_size`` by ``block_size`` tables, so no task processes a whole group.
    ``cluster_similar_tables`` gives nearly the same information in one row per table.
    """
    tables, layouts = _extract_layouts(definitions, likeness)
    signatures = materialize(_signatures(layouts, likeness))
    similar_pairs = _verified(
        _find_candidate_pairs(signatures, signatures, likeness, block_size),
        layouts,
        likeness,
    )
    self_pairs = layouts.where("copies > 1").selectExpr(
        "layout AS layout_a", "layout AS layout_b", "1D AS similarity"
    )
    blocks = materialize(_group_into_blocks(tables, layouts, block_size))
    pairs_with_block_a = join_skewed(
        similar_pairs.unionByName(self_pairs),
        _suffix_columns(blocks, "a"),
        ["layout_a"],
    )
    table_pairs = (
        join_many_to_many(
            _suffix_columns(blocks, "b"), pairs_with_block_a, ["layout_b"], block_size=1
        )
        .withColumn("table_a", F.explode("tables_a"))
        .withColumn("table_b", F.explode("tables_b"))
        .where("layout_a <> layout_b OR table_a < table_b")
    )
    min_key = F.least("table_a", "table_b")
    max_key = F.greatest("table_a", "table_b")
    return table_pairs.select(
        *[min_key[column].alias(f"{column}_a") for column in NAME_KEY],
        *[max_key[column].alias(f"{column}_b") for column in NAME_KEY],
        "similarity",
    )


def cluster_similar_tables(
    definitions: DataFrame,
    likeness: SimilarityCriteria = SimilarityCriteria(),
    block_size: int = 250,
) -> DataFrame:
    """Return the connected components of the similarity graph that have two or more tables.

    To avoid comparing all pairs in a cluster, each layout is first compared with one
    representative per signature. Among layouts that share a signature, only those left outside
    that signature's largest cluster are then compared with the others.
    """
    tables, layouts = _extract_layouts(definitions, likeness)
    signatures = materialize(_signatures(layouts, likeness))

    def build_edges(candidates: DataFrame) -> DataFrame:
        similar_pairs = _verified(candidates, layouts, likeness)
        return materialize(
            similar_pairs.selectExpr("layout_a AS node", "layout_b AS via")
        )

    initial_edges = build_edges(_pair_with_representatives(signatures))
    cross_cluster = _flag_cross_cluster_signatures(
        _with_component(signatures, initial_edges)
    )
    other_clusters = cross_cluster.where("is_outsider")
    main_cluster = cross_cluster.where("NOT is_outsider")
    additional_edges = build_edges(
        _find_candidate_pairs(
            other_clusters, cross_cluster, likeness, block_size
        ).unionByName(
            _find_candidate_pairs(main_cluster, other_clusters, likeness, block_size)
        )
    )
    members = _with_component(tables, initial_edges.unionByName(additional_edges)).drop(
        "layout"
    )
    return label_components(members).where("group_size > 1")


def _extract_layouts(
    definitions: DataFrame, likeness: SimilarityCriteria
) -> tuple[DataFrame, DataFrame]:
    """Return tables as (db, object, layout) and distinct layouts as (layout, names, copies)."""
    names = F.sort_array(
        F.array_distinct(F.transform(column_items(F.col("ddl")), column_name))
    )
    tables = materialize(
        table_texts(definitions)
        .select(*NAME_KEY, names.alias("names"))
        .withColumn("digest", F.sha2(F.to_json("names"), 256))
    )
    layouts = materialize(
        tables.where(F.size("names") >= likeness.min_names)
        .groupBy("digest", "names")
        .agg(F.count("*").alias("copies"))
        .withColumn("layout", F.monotonically_increasing_id())
    )
    tables_with_layout = join_skewed(
        tables, layouts.select("digest", "layout"), ["digest"]
    )
    return tables_with_layout.select(*NAME_KEY, "layout"), layouts.drop("digest")


def _group_into_blocks(
    tables: DataFrame, layouts: DataFrame, block_size: int
) -> DataFrame:
    """Group each layout's ``tables`` into arrays of about ``block_size`` elements."""
    block_counts = layouts.select(
        "layout", F.ceil(F.col("copies") / block_size).alias("blocks")
    )
    return (
        join_skewed(tables, block_counts, ["layout"])
        .groupBy("layout", F.pmod(F.xxhash64(*NAME_KEY), "blocks").alias("block"))
        .agg(F.collect_list(F.struct(*NAME_KEY)).alias("tables"))
    )


def _signatures(layouts: DataFrame, likeness: SimilarityCriteria) -> DataFrame:
    """Hash triples of column names so that any two similar layouts share a signature.

    Names are sorted by ascending frequency. If a similar layout lacks at most d of this layout's
    names, their first k shared names lie among its first d + k. If names are hashed into c
    buckets, any 2c + 1 shared names include three in one bucket. The triples within each bucket
    of that prefix therefore suffice (k-wise prefix filtering; Wang et al., SIGMOD 2016).
    Bucket counts are powers of two, so a wider layout's buckets only subdivide these.

    The narrower layout of a pair can have fewer unmatched names, so each signature is flagged as
    valid ``as_narrower`` and/or ``as_wider``. This avoids pairing the many tables that consist of
    a table-specific key and the same few standard columns.
    """
    threshold = likeness.threshold
    size = F.col("size")
    last_position = F.col("third.place")

    def scale_size(ratio: Fraction) -> Column:
        return F.floor(size * ratio.numerator / ratio.denominator)

    def num_buckets(width: Column) -> Column:
        return F.pow(
            2, F.floor(F.log2(F.greatest(width / _NAMES_PER_CLASS, F.lit(1))))
        ).cast("int")

    max_match_size = scale_size(1 / threshold)
    narrower_prefix_len = (
        scale_size((1 - threshold) / (1 + threshold))
        + 2 * num_buckets(max_match_size)
        + 1
    )
    wider_prefix_len = scale_size(1 - threshold) + 2 * num_buckets(size) + 1

    def is_shared_prefix_name(name: Column) -> Column:
        in_prefix = name["place"] < F.greatest("reach_as_narrower", "reach_as_wider")
        return in_prefix & (name["frequency"] > 1)

    prefixes = (
        _sort_names_by_frequency(layouts)
        .withColumns(
            {
                "reach_as_narrower": narrower_prefix_len,
                "reach_as_wider": wider_prefix_len,
            }
        )
        .withColumns(
            {
                "names": F.filter("names", is_shared_prefix_name),
                "classes": num_buckets(size),
            }
        )
    )
    return _generate_triples_by_bucket(prefixes).select(
        "layout",
        "size",
        F.xxhash64("first.name", "second.name", "third.name").alias("signature"),
        (last_position < F.col("reach_as_narrower")).alias("as_narrower"),
        (last_position < F.col("reach_as_wider")).alias("as_wider"),
    )


def _sort_names_by_frequency(layouts: DataFrame) -> DataFrame:
    """Return each layout's ``size`` and its ``names`` as (frequency, name, place), rarest first."""
    names = layouts.select("layout", F.explode("names").alias("name"))
    frequencies = names.groupBy("name").agg(F.count("*").alias("frequency"))
    sorted_names = F.sort_array(F.collect_list(F.struct("frequency", "name")))
    indexed_names = F.transform(
        sorted_names, lambda name, index: name.withField("place", index)
    )
    return (
        join_skewed(names, frequencies, ["name"])
        .repartition(get_shuffle_partitions(layouts.sparkSession), "layout")
        .groupBy("layout")
        .agg(indexed_names.alias("names"), F.count("*").cast("int").alias("size"))
    )


def _generate_triples_by_bucket(prefixes: DataFrame) -> DataFrame:
    """Generate all (``first``, ``second``, ``third``) name triples per layout and hash bucket."""

    def is_in_bucket(name: Column) -> Column:
        return F.pmod(F.xxhash64(name["name"]), F.col("classes")) == F.col("class")

    def slice_names(offset: Column) -> Column:
        return F.slice("names", offset + 1, F.col("size"))

    return (
        prefixes.withColumn(
            "class", F.explode(F.sequence(F.lit(0), F.col("classes") - 1))
        )
        .withColumn("names", F.filter("names", is_in_bucket))
        .select("*", F.posexplode("names").alias("i", "first"))
        .select("*", F.posexplode(slice_names(F.col("i") + 1)).alias("j", "second"))
        .select("*", F.explode(slice_names(F.col("i") + F.col("j") + 2)).alias("third"))
    )


def _find_candidate_pairs(
    narrower: DataFrame, wider: DataFrame, likeness: SimilarityCriteria, block_size: int
) -> DataFrame:
    """Return the (layout_a, layout_b) pairs that share a signature and pass the size filter."""
    left = narrower.where("as_narrower").selectExpr(
        "signature", "struct(size, layout) AS a"
    )
    right = wider.where("as_wider").selectExpr("signature", "struct(size, layout) AS b")
    return (
        join_many_to_many(left, right, ["signature"], block_size)
        .where(
            (F.col("a") < F.col("b"))
            & likeness.is_reached(F.col("a.size"), F.col("b.size"))
        )
        .selectExpr("a.layout AS layout_a", "b.layout AS layout_b")
    )


def _pair_with_representatives(signatures: DataFrame) -> DataFrame:
    """Pair each layout (``layout_b``) with the narrowest layout for each of its signatures."""
    narrowest = F.min_by("layout", F.struct("size", "layout")).alias("layout_a")
    representatives = (
        signatures.where("as_narrower").groupBy("signature").agg(narrowest)
    )
    return (
        join_skewed(signatures, representatives, ["signature"])
        .selectExpr("layout_a", "layout AS layout_b")
        .where("layout_a <> layout_b")
    )


def _verified(
    candidates: DataFrame, layouts: DataFrame, likeness: SimilarityCriteria
) -> DataFrame:
    """Return distinct candidates that meet the threshold, as (layout_a, layout_b, similarity)."""
    pairs = candidates.distinct()
    for side in "ab":
        pairs = join_skewed(pairs, _suffix_columns(layouts, side), [f"layout_{side}"])
    intersection_size = F.size(F.array_intersect("names_a", "names_b"))
    union_size = F.size("names_a") + F.size("names_b") - intersection_size
    return pairs.where(likeness.is_reached(intersection_size, union_size)).select(
        "layout_a", "layout_b", (intersection_size / union_size).alias("similarity")
    )


def _with_component(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each row's layout, using ``links`` as the edges."""
    components = connected_components(links).withColumnRenamed("node", "layout")
    return join_skewed(rows, components, ["layout"], "left").withColumn(
        "component", F.coalesce("component", "layout")
    )


def _flag_cross_cluster_signatures(signatures: DataFrame) -> DataFrame:
    """Return signatures spanning clusters, flagging rows outside the largest as ``is_outsider``."""
    main_clusters = (
        signatures.groupBy("signature", "component")
        .count()
        .groupBy("signature")
        .agg(
            F.max_by("component", F.struct("count", "component")).alias("main"),
            F.count("*").alias("families"),
        )
        .where("families > 1")
    )
    flagged = join_skewed(signatures, main_clusters, ["signature"]).withColumn(
        "is_outsider", F.col("component") != F.col("main")
    )
    return materialize(flagged.drop("component", "main", "families"))


def _suffix_columns(df: DataFrame, side: str) -> DataFrame:
    return df.toDF(*[f"{column}_{side}" for column in df.columns])
