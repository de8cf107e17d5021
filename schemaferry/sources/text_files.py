"""Write large numbers of text files to a mounted filesystem directly from Spark tasks.

Spark's writer cannot control file names. It also reports every directory to the driver and commits
them one by one, and without Hadoop's native library it spawns a process per file and directory.
"""

import os
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemaferry.sources.folders import ManagedFolder


def write_text_files(
    df: DataFrame, path: str, file_path: Column, text: Column, line_sep: str = "\n"
) -> None:
    """Write each row's ``text`` and ``line_sep`` to its ``file_path`` under a new, mounted directory.

    The rows for each file must be contiguous within a single partition. Each file is written under
    a temporary name and renamed once complete, so task retries are safe.
    """
    output_dir = ManagedFolder(df.sparkSession, path)
    root_path = output_dir.mounted_path()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_name = f".draft-{uuid4().hex}"
        rows = (
            row
            for b in batches
            for row in zip(b["file"].to_pylist(), b["line"].to_pylist())
        )
        for relative_path, file_rows in groupby(rows, itemgetter(0)):
            target_path = os.path.join(root_path, relative_path)
            parent_dir = os.path.dirname(target_path)
            os.makedirs(parent_dir, exist_ok=True)
            with open(os.path.join(parent_dir, temp_name), "wb") as temp_file:
                temp_file.writelines(line for _, line in file_rows)
            os.replace(temp_file.name, target_path)
        return iter(())

    line = F.concat_ws("", text, F.lit(line_sep)).cast("binary")
    write_df = df.select(file_path.alias("file"), line.alias("line")).mapInArrow(
        write_partition, "n int"
    )
    write_df.write.format("noop").mode("append").save()
    output_dir.mark("_SUCCESS")
