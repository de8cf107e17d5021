"""A Parquet table that supports merging batches, for clusters without a MERGE statement."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from schemaferry.sources.folders import VersionedOutput, Folder
from schemaferry.sources.relations import empty_relation

# Each version stores its rows in a directory named after its base version; 0 means no base.
_BASE_LAYER_PREFIX = "on-"


class MergedTable:
    """Stores the result of applying ``combine`` to all rows merged so far.

    ``combine`` must preserve the schema and be commutative, associative and idempotent, like a
    maximum per key. This makes late and replayed batches safe to merge.

    The table is a stack of layers. Each merge atomically writes one new layer, compacting the top
    layers into it if they are of similar size. This keeps the layer count low, and each row is
    rewritten about log n times. Layers written by this instance are deleted one merge after they
    are compacted, so a DataFrame returned by ``read`` stays valid throughout the next merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df.distinct(),
    ):
        self._spark = spark
        self._editions = VersionedOutput(spark, path)
        self._schema = schema
        self._combine = combine

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        layers = self._layers().values()
        return (
            self._combine(self._rows_of(layers))
            if len(layers) > 1
            else self._rows_of(layers)
        )

    def uncombined(self) -> DataFrame:
        """Read all layers without applying ``combine``, so callers can filter before shuffling."""
        return self._rows_of(self._layers().values())

    def merge(self, df: DataFrame) -> None:
        """Merge a batch into the table. An interrupted merge leaves the table unchanged."""
        layers = self._layers()
        self._editions.remove_own(keep=layers)
        num_to_compact = _count_layers_to_compact(
            [layer.size() for layer in layers.values()]
        )
        base_version = [*layers, 0][num_to_compact]
        to_compact_df = self._rows_of(list(layers.values())[:num_to_compact])
        df = df.select(self._schema.fieldNames()).unionByName(to_compact_df)
        with self._editions.publish() as version_dir:
            self._combine(df).write.parquet(
                (version_dir / f"{_BASE_LAYER_PREFIX}{base_version}").path
            )

    def _layers(self) -> dict[int, Folder]:
        """Return the active layers keyed by version, newest first."""
        layers, base_version = {}, None
        for version in self._editions.numbers():
            if base_version in (None, version) and (
                version_dir := self._editions.sealed(version)
            ):
                [name] = [
                    name
                    for name in version_dir.children()
                    if name.startswith(_BASE_LAYER_PREFIX)
                ]
                layers[version], base_version = version_dir / name, int(
                    name.removeprefix(_BASE_LAYER_PREFIX)
                )
        if base_version:
            raise FileNotFoundError(
                f"edition {base_version} of {self._editions.root.path} is missing"
            )
        return layers

    def _rows_of(self, layers: Collection[Folder]) -> DataFrame:
        if not layers:
            return empty_relation(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *[layer.path for layer in layers]
        )


def _count_layers_to_compact(layer_sizes: list[int]) -> int:
    """Count the top layers to compact: each is at most twice the total size of the newer layers."""
    count = 1
    while count < len(layer_sizes) and layer_sizes[count] <= 2 * sum(
        layer_sizes[:count]
    ):
        count += 1
    return count if count > 1 else 0
