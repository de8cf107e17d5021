"""Shared migration constants and table schemas."""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructType,
    TimestampType,
)

# Maps the data dictionary's extractable ``tablekind`` codes to object types.
KIND_TO_OBJECT_TYPE = {
    "T": "table",
    "V": "view",
    "M": "macro",
    "P": "procedure",
    "F": "udf",
}
OBJECT_TYPES = list(KIND_TO_OBJECT_TYPE.values())

# In an object list, matches every object in a database.
WILDCARD = "*"

# Pipeline stages that log to the history table, in execution order.
EXTRACTION = "ddl_extraction"
TRANSPILE = "transpile"
APPLY = "ddl_apply"
PROCESSES = [EXTRACTION, TRANSPILE, APPLY]

# Valid ``result`` values for a history row. Any other spelling is neither success nor failure.
SUCCESS = "Success"
FAILURE = "Failure"

# Re-runs increment the pass number from FIRST_PASS; all selective runs use SELECTIVE_PASS.
FIRST_PASS = 0
SELECTIVE_PASS = -1

NAME_KEY = ["db", "object"]
OBJECT_KEY = [*NAME_KEY, "object_type"]
STATUS_KEY = [*OBJECT_KEY, "process", "catalog"]

DATABASES_SCHEMA = (
    StructType()
    .add("databasename", StringType())
    .add("dbkind", StringType())
    .add("ownername", StringType())
)

DICTIONARY_SCHEMA = (
    StructType()
    .add("databasename", StringType())
    .add("tablename", StringType())
    .add("tablekind", StringType())
    .add("createtimestamp", TimestampType())
    .add("lastaltertimestamp", TimestampType())
)

REPLIES_SCHEMA = (
    StructType()
    .add("db", StringType())
    .add("object", StringType())
    .add("object_type", StringType())
    .add("attempt", IntegerType())
    .add("reply_rows", ArrayType(StringType()))
    .add("error_text", StringType())
)

LIST_SCHEMA = StructType().add("object", StringType()).add("object_type", StringType())

LIST_LINES_SCHEMA = (
    StructType()
    .add("list_file", StringType())
    .add("line_no", IntegerType())
    .add("line", StringType())
)

HISTORY_SCHEMA = (
    StructType()
    .add("db", StringType())
    .add("object", StringType())
    .add("object_type", StringType())
    .add("ddl_output", StringType())
    .add("error_message", StringType())
    .add("pass_number", IntegerType())
    .add("process", StringType())
    .add("catalog", StringType())
    .add("timestamp", TimestampType())
    .add("result", StringType())
)
HISTORY_COLUMNS = HISTORY_SCHEMA.fieldNames()
