"""Batches of typed rows staged for loading, and their pre-load validation checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from tallyhouse.functions.money import sum_columns
from tallyhouse.ingest.runs import Run
from tallyhouse.operators.frames import create_local_df, repeat_rows, union_all
from tallyhouse.sources.tables import INVOICE_TABLES, RawTable

# Maps each error flag to its row count column in `Batches.checks`.
_FLAG_COUNT_COLUMNS = {
    "malformed": "malformed_rows",
    "missing": "missing_rows",
    "too_long": "long_rows",
    "unfit": "unfit_rows",
}
_ERROR_COUNT_COLUMNS = [
    "broken_listings",
    *_FLAG_COUNT_COLUMNS.values(),
    "repeated_keys",
]


class SourceCoverage(NamedTuple):
    """The number of listings or files a batch was read from, and how many of them were truncated."""

    listings: int = 0
    broken_listings: int = 0

    @property
    def is_whole(self) -> bool:
        return self.listings > 0 and self.broken_listings == 0


@dataclass(frozen=True)
class Batches:
    """A collection of batches, one per run and table.

    Each DataFrame in `rows` is materialized in scratch storage. It has the table's columns plus `run_id`,
    the error flags and `copies`, the number of times the row occurs in the source.
    """

    runs: Sequence[Run]
    rows: Mapping[RawTable, DataFrame]
    coverage: Mapping[tuple[Run, RawTable], SourceCoverage]
    _checks: dict[tuple[int, str], Row] = field(
        default_factory=dict, init=False, repr=False
    )
    _checking: Lock = field(default_factory=Lock, init=False, repr=False)

    def batch(self, run: Run, table: RawTable) -> DataFrame:
        """Return the rows of a valid batch, projected to the table's columns."""
        return (
            self.rows[table]
            .filter(f"run_id = {run.run_id:d}")
            .selectExpr(*table.columns)
        )

    def as_given(self, runs: Sequence[Run], table: RawTable) -> DataFrame:
        """Return the runs' rows with their `run_id`, regardless of validity and including source duplicates."""
        df = self.rows[table].filter(col("run_id").isin([run.run_id for run in runs]))
        if table in INVOICE_TABLES:
            df = repeat_rows(df, "copies", "copy")
        return df.select("run_id", *table.columns)

    def complete_runs(self, table: RawTable) -> list[Run]:
        """Return the runs that fully extracted the table's batch, regardless of row validity."""
        return [run for run in self.runs if self.coverage[run, table].is_whole]

    def valid_runs(self, *tables: RawTable) -> list[Run]:
        """Return the runs whose batches pass validation for all the given tables."""
        return [run for run in self.runs if not self.objection(run, *tables)]

    def objection(self, run: Run, *tables: RawTable) -> str | None:
        """Return the reason the run's batches for these tables are rejected, or None if they are valid."""
        checks = (self.check(run, table) for table in tables)
        return (
            "; ".join(
                _format_batch_errors(check) for check in checks if not check.passed
            )
            or None
        )

    def check(self, run: Run, table: RawTable) -> Row:
        """Return one batch's row from `checks`. The first call validates all batches and caches the results."""
        with self._checking:
            if not self._checks:
                self._checks.update(
                    {
                        (check.run_id, check.entity): check
                        for check in self.checks().collect()
                    }
                )
        return self._checks[run.run_id, table.entity]

    def checks(self) -> DataFrame:
        """Return one row per batch with its row count, key range, error counts by type and `passed` flag."""
        flagged = union_all(
            df.withColumns({"entity": lit(table.entity), "key": col(table.key)}).select(
                "run_id", "entity", "key", "copies", *_FLAG_COUNT_COLUMNS
            )
            for table, df in self.rows.items()
        )
        key_stats = flagged.groupBy("run_id", "entity", "key").agg(
            F.sum("copies").alias("batch_rows"),
            *(
                F.sum(when(col(flag), col("copies"))).alias(name)
                for flag, name in _FLAG_COUNT_COLUMNS.items()
            ),
        )
        batch_stats = key_stats.groupBy("run_id", "entity").agg(
            *sum_columns("batch_rows", *_FLAG_COUNT_COLUMNS.values()),
            count(when(col("batch_rows") > 1, col("key"))).alias("repeated_keys"),
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
        )

        expected_batches = create_local_df(
            flagged.sparkSession,
            [
                (run.run_id, table.entity, *coverage)
                for (run, table), coverage in self.coverage.items()
            ],
            "run_id bigint, entity string, listings bigint, broken_listings bigint",
        )
        summary = expected_batches.join(
            batch_stats, ["run_id", "entity"], "left"
        ).fillna(0, ["batch_rows", *_ERROR_COUNT_COLUMNS])
        return summary.withColumn(
            "passed", (col("listings") > 0) & (greatest(*_ERROR_COUNT_COLUMNS) == 0)
        )


def _format_batch_errors(check: Row) -> str:
    errors = [
        f"{check[name]} {name.replace('_', ' ')}"
        for name in _ERROR_COUNT_COLUMNS
        if check[name]
    ]
    return f"{check.entity}: {', '.join(errors) or 'no listing'}"
