"""Include and exclude lists as CSV files with the header ``object,object_type``.

Both fields are read as text and left untrimmed: a name such as ``1.50`` is not a number.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schemaferry.functions.names import double_quote
from schemaferry.model import LIST_SCHEMA
from schemaferry.operators.skew import join_skewed
from schemaferry.sources.folders import RAW_LOCAL_FS_OPTIONS, Folder
from schemaferry.sources.relations import empty_relation
from schemaferry.sources.text_files import write_text_files
from schemaferry.workspace import get_shuffle_partitions

# Spreadsheet-style CSV: quotes are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_HEADER = ",".join(LIST_SCHEMA.fieldNames())

# Hand-written lists are parsed line by line, so an unbalanced quote cannot corrupt later records.
# This marker file indicates that a folder's CSV is correctly quoted and safe to read as multiline.
_SOUND_QUOTING = "_SOUND_QUOTING"

# File name prefix for restored lists, followed by the URL-encoded list name.
_RESTORED = "part-list="

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_list(spark: SparkSession, path: str | None) -> DataFrame:
    """Read list entries from a file or directory. Return an empty DataFrame if no path is given."""
    if not path:
        return empty_relation(spark, LIST_SCHEMA)
    reader = spark.read.schema(LIST_SCHEMA).options(**_CSV_OPTIONS)
    if (Folder(spark, path) / _SOUND_QUOTING).exists():
        reader = reader.options(multiLine=True, lineSep="\n")
    return reader.csv(path)


def create_list(
    spark: SparkSession, entries: Iterable[tuple[str, str | None]]
) -> DataFrame:
    """A list from a few ``(object, object_type)`` pairs given in code."""
    return spark.createDataFrame(list(entries), LIST_SCHEMA)


def write_list(entries_df: DataFrame, path: str) -> None:
    """Write a list to a new directory in a format that round-trips through ``read_list``."""
    output_df = entries_df.select(LIST_SCHEMA.fieldNames())
    output_df.write.options(**_CSV_OPTIONS, **RAW_LOCAL_FS_OPTIONS).csv(path)
    Folder(entries_df.sparkSession, path).mark(_SOUND_QUOTING)


def read_list_folder(spark: SparkSession, path: str | None) -> DataFrame:
    """Recursively read all lists in a directory, adding each entry's source as ``list_file``."""
    if not path:
        return read_list(spark, path).select(
            F.lit(None).cast("string").alias("list_file"), "*"
        )
    reader = spark.read.schema(LIST_SCHEMA).options(
        **_CSV_OPTIONS, recursiveFileLookup=True
    )
    return _with_list_file(reader.csv(path))


def stream_list_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream list files as they arrive, with the same schema as ``read_list_folder``.

    By default Spark runs one listing task per file in a batch. If the session has no listing
    parallelism configured, it is set to the shuffle partition count and stays set for later batches.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_KEY, get_shuffle_partitions(spark))
    reader = spark.readStream.schema(LIST_SCHEMA).options(
        **_CSV_OPTIONS, recursiveFileLookup=True
    )
    return _with_list_file(reader.csv(path))


def write_list_lines(
    lines_df: DataFrame,
    path: str,
    subfolders: Sequence[str] = (),
    lines_per_piece: int = 1_000_000,
) -> None:
    """Restore list files from (list_file, line_no, line) rows into a new directory.

    On a mounted filesystem the lists are sibling files, so a single directory listing finds them.
    Elsewhere Spark cannot control file names, so each list becomes a ``list_file=<name>`` partition.
    The readers above support both layouts. Very long lists are split into chunks, each with a header.
    ``subfolders`` names additional partition columns that group whole lists into directories.
    """
    partition_cols = [*subfolders, "piece", "list_file"]
    # The CSV reader skips tab-only lines just like space-only lines, so quote them to preserve them.
    line = F.col("line")
    lines_df = lines_df.where(F.trim(line) != "").withColumn(
        "line",
        F.when(line.rlike(r"\A[\x00-\x20]+\z"), double_quote(line)).otherwise(line),
    )
    headers_df = lines_df.groupBy("list_file").agg(F.min("line_no").alias("header_no"))
    chunked_df = (
        join_skewed(lines_df, headers_df, ["list_file"])
        .withColumn("place", F.col("line_no").cast("long") - F.col("header_no"))
        .withColumn("piece", F.floor(F.col("place") / lines_per_piece))
        .select(*partition_cols, "place", "line")
    )
    chunk_headers_df = (
        chunked_df.where(F.col("piece") > 0)
        .select(*partition_cols, F.lit(0).alias("place"), F.lit(_HEADER).alias("line"))
        .distinct()
    )
    sorted_df = (
        chunked_df.unionByName(chunk_headers_df)
        .withColumn("list_file", _encode_file_name(F.col("list_file")))
        .repartition(get_shuffle_partitions(lines_df.sparkSession), *partition_cols)
        .sortWithinPartitions(*partition_cols, "place")
        .drop("place")
    )
    if Folder(lines_df.sparkSession, path).mounted_path():
        write_text_files(
            sorted_df, path, _restored_file_path([*subfolders, "piece"]), line
        )
    else:
        sorted_df.write.options(**RAW_LOCAL_FS_OPTIONS).partitionBy(
            partition_cols
        ).text(path)


def _encode_file_name(name: Column) -> Column:
    # Spark treats "*" as a glob, and decompresses or skips files based on their extension.
    escaped_name = F.replace(F.url_encode(name), F.lit("*"), F.lit("%2A"))
    return F.replace(escaped_name, F.lit("."), F.lit("%2E"))


def _restored_file_path(partition_cols: Sequence[str]) -> Column:
    """Build the path for the encoded ``list_file``, with one directory level per partition column."""
    parents = [
        F.concat_ws("=", F.lit(c), _encode_file_name(F.col(c).cast("string")))
        for c in partition_cols
    ]
    return F.concat_ws("/", *parents, F.concat(F.lit(_RESTORED), "list_file"))


def _with_list_file(entries_df: DataFrame) -> DataFrame:
    path = _percent_decode(F.col("_metadata.file_path"))
    file_name = F.substring_index(path, "/", -1)
    partition_value = F.regexp_extract(path, "/list_file=([^/]+)/[^/]+$", 1)
    list_name = (
        F.when(
            file_name.startswith(_RESTORED),
            F.url_decode(F.substr(file_name, F.lit(len(_RESTORED) + 1))),
        )
        .when(partition_value != "", F.url_decode(_percent_decode(partition_value)))
        .otherwise(file_name)
    )
    return entries_df.select(list_name.alias("list_file"), *LIST_SCHEMA.fieldNames())


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
