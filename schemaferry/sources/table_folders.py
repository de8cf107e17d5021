"""Manage the data files of a history table that is partitioned by pass or unpartitioned."""

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schemaferry.sources.folders import Folder
from schemaferry.sources.table_names import TableName, sql_literal
from schemaferry.workspace import unique_name

# Formats whose partitions are plain directories, so their location can be changed in the catalog.
_PLAIN_FORMATS = {"parquet", "orc"}

# Labels in the DESCRIBE output of a table partitioned only by pass_number.
_PARTITION_HEADER = "# Partition Information"
_PASS_PARTITION_INFO = f"{_PARTITION_HEADER}\n# col_name\npass_number\n\n"

# Rewrites are staged in a sibling of the table directory that has this suffix.
_RETIRED_SUFFIX = ".retired"
_TEMP_LOCATION_PATTERN = re.compile(rf"{re.escape(_RETIRED_SUFFIX)}/\w+/(new|old)$")


@dataclass(frozen=True)
class TableFolders:
    """Registers partitions and replaces data files for the table at ``home``. Create it with ``of``.

    A *part* is the unit of replacement: one pass partition, or an entire unpartitioned table.
    """

    spark: SparkSession
    table: TableName
    file_format: str
    home: str
    is_by_pass: bool

    @classmethod
    def of(cls, spark: SparkSession, table: TableName) -> "TableFolders | None":
        """Return an instance for an existing table, or None for an unsupported layout or format."""
        description = _describe(spark, str(table))
        details = dict(description)
        labels = "\n".join(label for label, _ in description)
        file_format = details.get("Provider", "").lower()
        is_by_pass = _PASS_PARTITION_INFO in labels
        has_unsupported_layout = "Num Buckets" in details or (
            _PARTITION_HEADER in labels and not is_by_pass
        )
        if file_format not in _PLAIN_FORMATS or has_unsupported_layout:
            return None
        table_location = _TEMP_LOCATION_PATTERN.sub("", details["Location"].rstrip("/"))
        return cls(spark, table, file_format, table_location, is_by_pass)

    @property
    def part(self) -> Column:
        """A row's part number: its ``pass_number``, or 0 if the table is unpartitioned."""
        return F.col("pass_number") if self.is_by_pass else F.lit(0)

    def register(self, pass_numbers: Iterable[int]) -> None:
        """Add the partitions for the given passes to the catalog before they are written.

        Spark only registers them after the write. If a job is killed in between, its files would
        be invisible to the retry, then appear alongside the rows that the retry wrote again.
        """
        partition_specs = " ".join(map(self._partition, pass_numbers))
        self.spark.sql(f"ALTER TABLE {self.table} ADD IF NOT EXISTS {partition_specs}")

    def files(self) -> DataFrame:
        """Return ``part, file_path, file_size`` for each non-empty data file.

        ``is_away`` flags files that an interrupted rewrite left outside the table directory.
        """
        columns = [
            self.part.alias("part"),
            "_metadata.file_path",
            "_metadata.file_size",
        ]
        files_df = self._rows().select(columns).distinct()
        return files_df.withColumn(
            "is_away", F.col("file_path").contains(f"{_RETIRED_SUFFIX}/")
        )

    def replace(self, parts: Collection[int], df: DataFrame) -> str:
        """Overwrite the given parts with ``df`` and return the directory that holds the old files.

        New files are staged next to the table directory and then swapped with the old ones. While
        one set is being moved, the catalog points at the other, so each part is replaced atomically
        even if the job is interrupted. No files are deleted; cleanup is left to the table owner.
        """
        files_before = set(self._rows().inputFiles())
        staging_dir = Folder(self.spark, self.home + _RETIRED_SUFFIX) / unique_name(
            "rewrite"
        )
        writer = df.select(self._rows().columns).write.format(self.file_format)
        writer.save(
            (staging_dir / "new").path,
            partitionBy=["pass_number"] if self.is_by_pass else None,
        )
        if set(self._rows().inputFiles()) != files_before:
            raise RuntimeError(
                f"{self.table} changed during the rewrite and was left as it is"
            )

        base_dirs = [
            Folder(self.spark, self.home),
            staging_dir / "new",
            staging_dir / "old",
        ]
        for part in parts:
            if self.is_by_pass:
                (staging_dir / "old").create()
                self._swap(
                    part, *(base_dir / f"pass_number={part}" for base_dir in base_dirs)
                )
            else:
                self._swap(part, *base_dirs)
        return staging_dir.path

    def _swap(
        self, part: int, target_dir: Folder, new_dir: Folder, backup_dir: Folder
    ) -> None:
        previous_location = self._folder_of(part)
        new_dir.create()
        self._point(part, new_dir.path)
        if target_dir.exists():
            target_dir.move_to(backup_dir)
        self._point(
            part,
            (
                backup_dir.path
                if target_dir.is_at(previous_location)
                else previous_location
            ),
        )
        new_dir.move_to(target_dir)
        self._point(part, target_dir.path)

    def _point(self, part: int, path: str) -> None:
        location = sql_literal(path)
        self.spark.sql(
            f"ALTER TABLE {self.table} {self._partition(part)} SET LOCATION {location}"
        )

    def _folder_of(self, part: int) -> str:
        # Use the first match: DESCRIBE lists the partition, then its table under the same labels.
        description = _describe(self.spark, f"{self.table} {self._partition(part)}")
        return next(value for label, value in description if label == "Location")

    def _partition(self, part: int) -> str:
        return f"PARTITION (pass_number = {part:d})" if self.is_by_pass else ""

    def _rows(self) -> DataFrame:
        self.spark.catalog.refreshTable(str(self.table))
        return self.spark.table(str(self.table))


def _describe(spark: SparkSession, target: str) -> list[tuple[str, str]]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {target}").collect()
    return [(row.col_name, row.data_type) for row in rows]
