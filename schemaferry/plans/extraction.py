"""The extraction job: select objects, fetch their definitions and log one row per object."""

import warnings
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemaferry.functions.times import utc_now
from schemaferry.model import EXTRACTION, FIRST_PASS, OBJECT_KEY, SELECTIVE_PASS
from schemaferry.operators.coverage import find_unlogged_objects, find_outdated_objects
from schemaferry.operators.definitions import get_current_definitions
from schemaferry.operators.fetch import fetch_corrected_definitions, fetch_definitions
from schemaferry.operators.lists import union_lists, get_invalid_entries
from schemaferry.operators.scope import get_full_scope, get_selected_scope
from schemaferry.operators.status import get_pass_failures, get_last_numbered_pass
from schemaferry.sources.history_table import HistoryTable, RunMetadata, RunReport
from schemaferry.sources.list_files import read_list
from schemaferry.sources.warehouse import Warehouse
from schemaferry.workspace import materialize

_FIRST_PASS_STATE = "schemaferry.first_pass"


class ExtractionMode(StrEnum):
    """What a run extracts: everything, the last pass's failures, or an include list."""

    GENERIC = "generic"
    RERUN = "rerun"
    SELECTIVE = "selective"


class RunDecision(NamedTuple):
    """The extraction mode and pass number for the next run."""

    flow: ExtractionMode
    pass_number: int


def choose_extraction_mode(
    history: HistoryTable, has_include_list: bool
) -> RunDecision:
    """Choose selective given an include list, re-run if a first pass exists, otherwise generic."""
    if has_include_list:
        return RunDecision(ExtractionMode.SELECTIVE, SELECTIVE_PASS)
    last_pass = get_last_numbered_pass(history.read())
    if last_pass is None:
        return RunDecision(ExtractionMode.GENERIC, FIRST_PASS)
    return RunDecision(ExtractionMode.RERUN, last_pass + 1)


@dataclass(frozen=True)
class Extraction:
    """Runs extraction passes from a warehouse into a history table.

    Each definition is requested once, and object lists are never collected to the driver. A
    rejected request fails its row; a connection error fails the run, and nothing from the current
    batch is logged. Invalid list entries are written to ``<history>_rejects`` with the reason.

    ``all_reply_rows`` stores long definitions in full, instead of only the first response row.
    ``instalments`` splits a first pass into that many batches, so an interruption loses only one.
    """

    warehouse: Warehouse
    history: HistoryTable
    all_reply_rows: bool = False
    instalments: int = 1
    clock: Callable[[], datetime] = utc_now

    def __post_init__(self):
        if self.instalments < 1:
            raise ValueError("a pass takes at least one instalment")

    def run(
        self, include_path: str | None = None, exclude_path: str | None = None
    ) -> RunReport:
        """Run the next extraction in the mode selected by ``choose_extraction_mode``."""
        mode, pass_number = choose_extraction_mode(self.history, bool(include_path))
        if mode is ExtractionMode.SELECTIVE:
            return self.selective_pass(include_path, exclude_path)
        if mode is ExtractionMode.GENERIC:
            return self.first_pass(exclude_path)
        if self.history.note(_FIRST_PASS_STATE) == "open":
            warnings.warn(
                "the first pass stopped midway; resume it for the rest", stacklevel=2
            )
        return self._retry(pass_number - 1)

    def first_pass(self, exclude_path: str | None = None) -> RunReport:
        """Extract every object in scope that has no row in pass 0 yet.

        This covers the full scope on a new history, or the remainder after an interrupted pass.
        """
        run = self._start(FIRST_PASS, exclude_path=exclude_path)
        pending = find_unlogged_objects(
            self._full_scope(exclude_path), self.history.read(), FIRST_PASS
        )
        batches = (
            self._fetch(batch, few=False)
            for batch in _split_evenly(pending, self.instalments)
        )
        if self.instalments > 1:
            self.history.set_note(_FIRST_PASS_STATE, "open")
        report = self.history.log_in_parts(run, batches)
        self.history.set_note(_FIRST_PASS_STATE, "complete")
        return report

    def selective_pass(
        self, include_path: str, exclude_path: str | None = None
    ) -> RunReport:
        """Extract the objects in an include list, minus any exclusions."""
        run = self._start(SELECTIVE_PASS, include_path, exclude_path)
        include = self._list(include_path)
        exclude = self._list(exclude_path)
        return self._extract(
            run, get_selected_scope(include, exclude, self.warehouse.dictionary)
        )

    def incremental_pass(self, exclude_path: str | None = None) -> RunReport:
        """Run a selective pass over objects never extracted or altered since their extraction."""
        run = self._start(SELECTIVE_PASS, exclude_path=exclude_path)
        return self._extract(
            run,
            find_outdated_objects(self._full_scope(exclude_path), self.history.read()),
        )

    def repair_pass(self, earlier: DataFrame | None = None) -> RunReport:
        """Log corrections for truncated or stale definitions as a selective run.

        Every stored definition is fetched again and compared in full. If the source rejects the
        request, the stored definition is kept. ``earlier`` overrides the history to check;
        corrections are still written to ``self.history``.
        """
        stored = get_current_definitions(
            self.history.read() if earlier is None else earlier
        )
        corrections = fetch_corrected_definitions(stored, self.warehouse.definitions)
        return self.history.log(self._start(SELECTIVE_PASS), corrections)

    def rerun(self) -> RunReport | None:
        """Retry the failures of the last numbered pass; return None if there was no first pass.

        Include and exclude lists do not apply. If nothing failed, no rows are appended and the
        pass number is not consumed.
        """
        last_pass = get_last_numbered_pass(self.history.read())
        return None if last_pass is None else self._retry(last_pass)

    def rerun_until_settled(self) -> list[RunReport]:
        """Retry until no failures remain or a pass makes no progress."""
        reports = []
        report = self.rerun()
        while report and report.objects:
            reports.append(report)
            should_retry = 0 < report.failures < report.objects
            report = self._retry(report.run.pass_number) if should_retry else None
        return reports

    def _retry(self, failed_pass: int) -> RunReport:
        failures = get_pass_failures(self.history.read(), failed_pass)
        return self._extract(self._start(failed_pass + 1), failures)

    def _extract(self, run: RunMetadata, objects: DataFrame) -> RunReport:
        return self.history.log(run, self._fetch(objects, few=True))

    def _fetch(self, objects: DataFrame, few: bool) -> DataFrame:
        return fetch_definitions(
            objects, self.warehouse.definitions, self.all_reply_rows, few
        )

    def _start(
        self,
        pass_number: int,
        include_path: str | None = None,
        exclude_path: str | None = None,
    ) -> RunMetadata:
        """Create the run metadata and write invalid list entries to the rejects table."""
        run = RunMetadata(EXTRACTION, pass_number, self.clock())
        if include_path or exclude_path:
            self.history.create()
            entries = union_lists(self._list(include_path), self._list(exclude_path))
            (
                get_invalid_entries(entries, ["list_name"])
                .withColumn("timestamp", F.lit(run.started_at))
                .write.format(self.history.table_format)
                .mode("append")
                .saveAsTable(str(self.history.name.sibling("rejects")))
            )
        return run

    def _full_scope(self, exclude_path: str | None) -> DataFrame:
        warehouse = self.warehouse
        return get_full_scope(
            warehouse.databases, warehouse.dictionary, self._list(exclude_path)
        )

    def _list(self, path: str | None) -> DataFrame:
        return read_list(self.history.spark, path)


def _split_evenly(objects: DataFrame, num_batches: int) -> list[DataFrame]:
    """Hash-partition objects into similarly sized batches, reading the source listings once."""
    if num_batches == 1:
        return [objects]
    batch_id = F.pmod(F.xxhash64(*OBJECT_KEY), num_batches).alias("part")
    partitioned = materialize(
        objects.select(*OBJECT_KEY, batch_id), partition_by=["part"]
    )
    return [partitioned.where(F.col("part") == i) for i in range(num_batches)]
