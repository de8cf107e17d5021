"""Row-level predicates and expressions that expect the history table's column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from schemaferry.model import EXTRACTION, FAILURE, HISTORY_COLUMNS, SUCCESS

NO_ERROR_CODE = "none"


def has_object_name() -> Column:
    """Check that ``db`` and ``object`` are non-null; other tools sometimes write null names."""
    return F.col("db").isNotNull() & F.col("object").isNotNull()


def in_process(process: str) -> Column:
    """Check whether the row was logged by the given pipeline stage."""
    return F.col("process") == process


def is_extraction() -> Column:
    """Check whether the row records the extraction of a named object."""
    return in_process(EXTRACTION) & has_object_name()


def succeeded() -> Column:
    """Check whether the result is exactly Success."""
    return F.col("result") == SUCCESS


def failed() -> Column:
    """Check whether the result is exactly Failure. This is not equivalent to ``~succeeded()``."""
    return F.col("result") == FAILURE


def has_output() -> Column:
    """Check that ``ddl_output`` is neither null nor empty. Never evaluates to null."""
    return F.col("ddl_output").isNotNull() & (F.col("ddl_output") != "")


def has_definition() -> Column:
    """Check whether the row is a successful extraction with non-empty DDL."""
    return is_extraction() & succeeded() & has_output()


def row_digest() -> Column:
    """Return the SHA-256 hash of all ten columns, distinguishing nulls from empty strings."""
    overrides = {
        "ddl_output": F.sha2("ddl_output", 256),
        "timestamp": F.unix_micros("timestamp"),
    }
    fields = [
        overrides.get(column, F.col(column)).alias(column) for column in HISTORY_COLUMNS
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(fields)), 256))


def result_from_error(error_message: Column) -> Column:
    """Return Success if the message is null, else Failure. An empty message is still an error."""
    return F.when(error_message.isNull(), SUCCESS).otherwise(FAILURE)


def error_code(error_message: Column) -> Column:
    """Extract the code from the first ``[Error 1234]`` in a message, defaulting to ``none``."""
    digits = F.regexp_extract(error_message, r"\[Error ([0-9]+)\]", 1)
    return F.coalesce(F.nullif(digits, F.lit("")), F.lit(NO_ERROR_CODE))
