"""Crash-safe rewrites that span multiple Parquet tables."""

from __future__ import annotations

import json
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.files import read_control_file, write_control_file
from tallyhouse.sources.tables import Table


class AtomicPartitionRewrite:
    """Overwrites the same partitions of one or more tables as an all-or-nothing operation.

    Parquet has no transactions, so the rewrite stages every table, writes a commit marker, publishes the tables
    in order, and then clears the marker. A failure before the marker is written leaves the tables unchanged;
    after that point, `finish` completes the commit. Assumes a single writer.
    """

    def __init__(self, dataset: Dataset, *tables: Table):
        self._spark = dataset.spark
        self._targets = [dataset.stored(table) for table in tables]
        self._note = f"{self._targets[0].staging}.pending"

    def apply(
        self,
        *dfs: DataFrame,
        partitions: Collection[int] | None = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite `partitions` of each table with its DataFrame, or the whole table if `partitions` is None.

        Call `finish` before reading the tables to compute `dfs`.
        """
        if partitions is not None and not partitions:
            return
        writes = zip(self._targets, dfs, strict=True)
        run_concurrently(
            self._spark,
            [partial(target.stage, df, partitions, gathered) for target, df in writes],
        )
        self.commit(partitions)

    def commit(self, partitions: Collection[int] | None = None) -> None:
        """Write the commit marker and publish the tables, which must all be staged already."""
        write_control_file(
            self._spark,
            self._note,
            json.dumps({"partitions": partitions and sorted(partitions)}),
        )
        self.finish()

    def finish(self) -> None:
        """Complete the pending commit, if there is one."""
        commit_marker = read_control_file(self._spark, self._note)
        # A truncated marker means that publishing never started.
        if commit_marker.endswith("}"):
            for target in self._targets:
                target.publish(json.loads(commit_marker)["partitions"])
            write_control_file(self._spark, self._note, "")
