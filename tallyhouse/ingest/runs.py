"""Extraction run metadata: the interval requested from the accounting system and the extraction time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit

from tallyhouse.periods import Period

# Backfill and weekly runs produce JSON responses; manual runs produce CSV records.
BACKFILL = "backfill"
WEEKLY = "weekly"
MANUAL = "manual"


@dataclass(frozen=True)
class Run:
    """One extraction: a full snapshot of the master tables, plus the invoices dated within `interval`."""

    run_id: int
    interval: Period
    extracted_at: datetime


def list_runs(runs_df: DataFrame, *kinds: str) -> list[Run]:
    """Return the runs of the given kinds, oldest first. Collects one row per extraction, regardless of its size."""
    rows = runs_df.filter(runs_df.run_kind.isin(*kinds)).collect()
    unique_runs = {
        Run(row.run_id, Period(row.interval_start, row.interval_end), row.extracted_at)
        for row in rows
    }
    return sorted(unique_runs, key=lambda run: run.run_id)


def find_run(
    runs_df: DataFrame, kind: str, interval: Period, run_id: int | None = None
) -> Run:
    """Return the latest run of this kind for the interval, restricted to `run_id` if given."""
    matches = [
        run
        for run in list_runs(runs_df, kind)
        if run.interval == interval and run_id in (None, run.run_id)
    ]
    if not matches:
        raise LookupError(f"no {kind} run has extracted {interval}")
    return matches[-1]


def extraction_time(runs: Sequence[Run]) -> Column:
    """Return a column that maps each row's `run_id` to its extraction timestamp."""
    # Pass timestamps as strings because a `datetime` literal would be shifted by the time zone.
    entries = [
        lit(value)
        for run in runs
        for value in (run.run_id, run.extracted_at.isoformat())
    ]
    return create_map(*entries).cast("map<bigint, timestamp_ntz>")[col("run_id")]
