"""Source warehouse interface for extraction: databases, data dictionary and object definitions."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame


class DefinitionSource(Protocol):
    """Fetches the definitions for a DataFrame of objects."""

    def answer(self, objects_df: DataFrame, few: bool = False) -> DataFrame:
        """Add ``reply_rows`` and ``error_text`` to distinct (db, object, object_type) rows.

        ``reply_rows`` is the raw text, in as many rows as the source sent. ``error_text`` is
        null unless the request was refused. Every action on the result asks the source again.
        ``few`` is a hint that the objects are a small part of the source.
        """


@dataclass(frozen=True)
class Warehouse:
    """A source warehouse whose DataFrames follow ``DATABASES_SCHEMA`` and ``DICTIONARY_SCHEMA``."""

    databases: DataFrame
    dictionary: DataFrame
    definitions: DefinitionSource
