"""Group free-text errors by templates learned from the messages themselves.

Known variables are masked first: the object's own name, quoted text and numbers. The remaining
tokens are classified by frequency. A template's constant tokens co-occur, so within a message they
share one frequency, and much rarer tokens are variables (Nagappan and Vouk, MSR 2010).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemaferry.functions.history_rows import error_code, failed
from schemaferry.model import OBJECT_KEY
from schemaferry.operators.skew import join_skewed
from schemaferry.workspace import materialize

VARIABLE_PLACEHOLDER = "<*>"
NO_MESSAGE_PLACEHOLDER = "<no message>"
TRACE_PLACEHOLDER = "<trace>"

# A token is a variable if its frequency is below this share of its message's modal frequency.
_CONSTANT_TOKEN_MIN_SHARE = 0.5

_SHAPE_KEY = ["process", "error_code", "shape"]


def group_errors_by_template(history: DataFrame) -> DataFrame:
    """Return counts, a time range and an ``example`` per process, error code and ``template``."""
    failures = materialize(
        history.where(failed()).select(
            *OBJECT_KEY,
            "process",
            "timestamp",
            "error_message",
            error_code(F.col("error_message")).alias("error_code"),
            _masked_message().alias("masked"),
        )
    ).withColumn("shape", F.sha2("masked", 256))
    templates = _learn_templates(failures.groupBy(*_SHAPE_KEY, "masked").count())
    return (
        join_skewed(failures, templates, _SHAPE_KEY)
        .groupBy("process", "error_code", "template")
        .agg(
            F.count("*").alias("failure_rows"),
            F.count_distinct(*OBJECT_KEY).alias("objects"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            F.min("error_message").alias("example"),
        )
    )


def _masked_message() -> Column:
    """Return the message on one line, with stack frames, names, quoted text and numbers masked."""
    message = F.coalesce("error_message", F.lit(""))
    qualified_name = F.concat("db", F.lit("."), "object")
    message = F.replace(
        message, F.coalesce(qualified_name, F.lit("")), F.lit(VARIABLE_PLACEHOLDER)
    )
    for pattern, replacement in [
        (r"(?:\R[ \t]++at .*+)++", f" {TRACE_PLACEHOLDER}"),
        (r"""(?<!\w)(?:'[^'\n]*+'|"[^"\n]*+")""", VARIABLE_PLACEHOLDER),
        (r"(?<!\w|\[Error |\[State )(?=[A-Za-z_]*+\d)\w++", VARIABLE_PLACEHOLDER),
        (r"\s++", " "),
    ]:
        message = F.regexp_replace(message, pattern, replacement)
    return F.regexp_replace(F.trim(message), r"\A\z", NO_MESSAGE_PLACEHOLDER)


def _learn_templates(message_counts: DataFrame) -> DataFrame:
    """Infer the ``template`` of each distinct masked message, given its row ``count``."""
    token_key = ["process", "error_code", "word"]
    exploded_tokens = F.posexplode(F.split("masked", " ")).alias("place", "word")
    tokens = message_counts.select(
        *_SHAPE_KEY, F.col("count").alias("rows"), exploded_tokens
    )
    frequencies = (
        tokens.drop("place")
        .distinct()
        .groupBy(token_key)
        .agg(F.sum("rows").alias("frequency"))
    )
    frequency = F.col("frequency")
    # Tokens unique to this masked message are likely variables, so exclude them from the mode.
    shared_frequency = F.when(frequency > F.col("rows"), frequency)
    modal_frequency = F.mode(shared_frequency, deterministic=True).over(
        Window.partitionBy(_SHAPE_KEY)
    )
    shared_ratio = F.avg(shared_frequency.isNotNull().cast("int")).over(
        Window.partitionBy(_SHAPE_KEY)
    )
    is_rare = (shared_ratio > 0.5) & (
        frequency < modal_frequency * _CONSTANT_TOKEN_MIN_SHARE
    )
    is_variable = is_rare & (F.col("word") != TRACE_PLACEHOLDER)
    ordered_tokens = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return (
        join_skewed(tokens, frequencies, token_key)
        .withColumn(
            "word", F.when(is_variable, VARIABLE_PLACEHOLDER).otherwise(F.col("word"))
        )
        .groupBy(_SHAPE_KEY)
        .agg(_merge_variables(F.array_join(ordered_tokens, " ")).alias("template"))
    )


def _merge_variables(template: Column) -> Column:
    """Collapse adjacent tokens that contain a placeholder, since a name may span several tokens."""
    token = r"(?=\S*?<\*>)\S++"
    return F.regexp_replace(
        template, rf"(?<!\S){token}(?: {token})*+", VARIABLE_PLACEHOLDER
    )
