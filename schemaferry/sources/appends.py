"""Append helpers that avoid duplicate rows after a killed write job.

Hadoop's output committer commits every completed task it finds under ``_temporary/<attempt>``,
and Spark always uses attempt 0. A plain append would therefore also commit the task output of a
job that was killed before cleanup, duplicating the rows it has just recomputed.
"""

import secrets

from pyspark.sql import DataFrame


def isolated_append_options() -> dict[str, str]:
    """Return write options that make an append commit only its own files."""
    return {"mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30))}


def insert_into(table: str, rows: DataFrame, **partition_spec: int) -> None:
    """Append to a catalog table, matching columns by name.

    If all rows go to one partition, pass a static ``partition_spec`` to avoid sorting by partition.
    """
    options = ", ".join(
        f"'{key}' = '{value}'" for key, value in isolated_append_options().items()
    )
    partition_sql = ", ".join(
        f"{column} = {value:d}" for column, value in partition_spec.items()
    )
    target = f"{table} WITH ({options})" + (
        f" PARTITION ({partition_sql})" if partition_spec else ""
    )
    escaped_target = target.replace("{", "{{").replace("}", "}}")
    statement = f"INSERT INTO {escaped_target} BY NAME SELECT * FROM {{rows}}"
    rows.sparkSession.sql(statement, rows=rows.drop(*partition_spec))
