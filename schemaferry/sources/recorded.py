"""Definition sources that join against a table of recorded replies, such as a bulk export."""

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemaferry.model import OBJECT_KEY
from schemaferry.workspace import materialize

_REPLY_COLUMNS = ["reply_rows", "error_text"]


@dataclass(frozen=True)
class RecordedDefinitions:
    """Returns the first recorded reply for each object, or nulls if none was recorded."""

    replies: DataFrame

    def answer(self, objects_df: DataFrame, few: bool = False) -> DataFrame:
        replies_df = self.replies.where(F.col("attempt") == 1).select(
            *OBJECT_KEY, *_REPLY_COLUMNS
        )
        if few:
            objects_df = materialize(objects_df)
            replies_df = _filter_replies_by_objects(replies_df, objects_df)
        return objects_df.join(replies_df, OBJECT_KEY, "left")


@dataclass
class ReplayedDefinitions:
    """Replays recorded attempts in order to simulate a series of runs.

    The n-th request for an object returns its reply with the highest attempt number up to n.
    """

    replies: DataFrame
    _requests: list[DataFrame] = field(default_factory=list, init=False, repr=False)

    def answer(self, objects_df: DataFrame, few: bool = False) -> DataFrame:
        # Materialize now: the input usually derives from the history, which changes between calls.
        requested_df = materialize(self._with_request_number(objects_df))
        self._requests.append(requested_df.select(OBJECT_KEY))
        replies_df = self.replies.where(F.col("attempt") <= len(self._requests))
        if few:
            replies_df = _filter_replies_by_objects(replies_df, requested_df)
        eligible_attempt = F.when(
            F.col("attempt") <= F.col("request"), F.col("attempt")
        )
        return (
            requested_df.join(replies_df, OBJECT_KEY, "left")
            .groupBy(objects_df.columns)
            .agg(F.max_by(F.struct(*_REPLY_COLUMNS), eligible_attempt).alias("reply"))
            .select(*objects_df.columns, "reply.*")
        )

    def _with_request_number(self, objects_df: DataFrame) -> DataFrame:
        if not self._requests:
            return objects_df.withColumn("request", F.lit(1))
        request_counts_df = (
            reduce(DataFrame.unionByName, self._requests).groupBy(OBJECT_KEY).count()
        )
        request_number = (F.zeroifnull("count") + 1).alias("request")
        return objects_df.join(request_counts_df, OBJECT_KEY, "left").select(
            *objects_df.columns, request_number
        )


def _filter_replies_by_objects(
    replies_df: DataFrame, materialized_objects_df: DataFrame
) -> DataFrame:
    """Filter the replies to the given objects.

    An outer join cannot broadcast the objects and would shuffle every definition in the source.
    This semi join can, and Spark does so if the materialized objects are small enough.
    """
    return replies_df.join(materialized_objects_df, OBJECT_KEY, "left_semi")
