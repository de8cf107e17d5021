"""Match conversion events to subsequent apply events in the history stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from schemaferry.functions.history_rows import in_process, has_object_name, succeeded
from schemaferry.functions.times import HOUR_MICROS, period_number
from schemaferry.model import APPLY, HISTORY_SCHEMA, OBJECT_KEY, STATUS_KEY, TRANSPILE
from schemaferry.operators.skew import join_many_to_many
from schemaferry.sources.merged_table import MergedTable
from schemaferry.sources.relations import empty_relation
from schemaferry.streaming.runner import start_stream
from schemaferry.workspace import materialize

_CONVERSION_KEY = [*OBJECT_KEY, "transpiled_at"]
_PAIRS_SCHEMA = (
    "db STRING, object STRING, object_type STRING, "
    "transpiled_at TIMESTAMP, catalog STRING, applied_at TIMESTAMP"
)
_CONVERSIONS_PER_TASK = 500


class HandoffTracker:
    """Matches each successful conversion to its object's apply events in the next ``window_hours``.

    Either side can arrive first and arbitrarily late, so a stream-stream join would need unbounded
    state. Instead, events are stored in a table under ``path``, and each batch is joined only with
    the stored events for the same objects that fall within the time window.
    """

    def __init__(self, spark: SparkSession, path: str, window_hours: int = 168):
        self._path = path
        self._reach = window_hours * HOUR_MICROS
        empty_events_df = _events(empty_relation(spark, HISTORY_SCHEMA))
        self._events = MergedTable(spark, f"{path}/events", empty_events_df.schema)
        self._pairs = MergedTable(
            spark, f"{path}/pairs", StructType.fromDDL(_PAIRS_SCHEMA)
        )

    def start(
        self, history_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start matching events from the history stream."""
        return start_stream(
            _events(history_df).writeStream, self._absorb, self._path, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return all matched pairs, plus unmatched conversions with a null ``applied_at``."""
        return _get_distinct_conversions(self._events.read()).join(
            self._pairs.read(), _CONVERSION_KEY, "left"
        )

    def _absorb(self, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        event_micros = F.unix_micros("timestamp")
        min_micros, max_micros = batch_df.agg(
            F.min(event_micros), F.max(event_micros)
        ).first()
        if min_micros is None:
            return
        bounds = [
            F.timestamp_micros(F.lit(bound))
            for bound in (min_micros - self._reach, max_micros + self._reach)
        ]
        stored_events_df = (
            self._events.uncombined()
            .where(F.col("timestamp").between(*bounds))
            .join(batch_df, OBJECT_KEY, "left_semi")
        )
        events_df = (
            batch_df.withColumn("is_new", F.lit(True))
            .unionByName(stored_events_df.withColumn("is_new", F.lit(False)))
            .groupBy(batch_df.columns)
            .agg(F.max("is_new").alias("is_new"))
        )
        self._pairs.merge(self._new_pairs(materialize(events_df)))
        self._events.merge(batch_df)

    def _new_pairs(self, events_df: DataFrame) -> DataFrame:
        """Return the conversion-apply pairs in which at least one event has ``is_new`` set.

        Events are bucketed by the window length, and a conversion joins only its own bucket and the
        next. New conversions join all apply events there; stored conversions join only new ones.
        """
        is_new = F.col("is_new")
        time_bucket = period_number(F.col("timestamp"), self._reach)
        conversions_df = events_df.where(in_process(TRANSPILE)).select(
            *OBJECT_KEY,
            F.col("timestamp").alias("transpiled_at"),
            F.explode(F.array(time_bucket, time_bucket + 1)).alias("slot"),
            is_new.alias("conversion_is_new"),
        )
        conversion_flags = F.when(is_new, F.lit([True, False])).otherwise(F.lit([True]))
        applies_df = events_df.where(in_process(APPLY)).select(
            *OBJECT_KEY,
            "catalog",
            F.col("timestamp").alias("applied_at"),
            time_bucket.alias("slot"),
            F.explode(conversion_flags).alias("conversion_is_new"),
        )
        delay_micros = F.unix_micros("applied_at") - F.unix_micros("transpiled_at")
        join_keys = [*OBJECT_KEY, "slot", "conversion_is_new"]
        pairs_df = join_many_to_many(
            conversions_df, applies_df, join_keys, _CONVERSIONS_PER_TASK
        )
        return pairs_df.where(delay_micros.between(0, self._reach))


def _events(history_df: DataFrame) -> DataFrame:
    is_event = has_object_name() & succeeded() & F.col("process").isin(TRANSPILE, APPLY)
    return history_df.where(is_event).select(*STATUS_KEY, "timestamp")


def _get_distinct_conversions(events_df: DataFrame) -> DataFrame:
    conversions_df = events_df.where(in_process(TRANSPILE))
    return conversions_df.select(
        *OBJECT_KEY, F.col("timestamp").alias("transpiled_at")
    ).distinct()
