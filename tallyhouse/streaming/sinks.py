"""Streaming sinks that write micro-batches to stored tables idempotently."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.frames import distinct_values
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.files import exists
from tallyhouse.sources.rewrite import AtomicPartitionRewrite
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.tables import Table

BATCH_ID_COLUMN = "batch_id"


def create_batch_sink(
    stream_df: DataFrame,
    target: Dataset,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return an unstarted writer that calls `process_batch` on each micro-batch and checkpoints in `target`."""

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(target.spark):
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_in_scratch_scope).option(
        "checkpointLocation", f"{target.folder}/_checkpoints/{checkpoint_name}"
    )


def run_available_now(sink: DataStreamWriter) -> None:
    """Process everything that has arrived since the last checkpoint, then stop."""
    sink.trigger(availableNow=True).start().awaitTermination()


class BatchLog:
    """An append-only table with one partition per micro-batch. A replayed batch overwrites its own partition.

    For historical reads, every `fan_in` completed batches are also compacted into one folder, sorted by the first
    column, and every `fan_in` of those into the next level. The number of folders read is logarithmic in the batch count.
    """

    def __init__(self, target: Dataset, table: Table, fan_in: int = 16):
        self._spark = target.spark
        self._table = table
        self._stored = target.stored(table).create()
        self._merged = f"{target.folder}/merged_batches/{table.name}"
        self._fan_in = fan_in

    def write(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Overwrite the batch's partition and return its rows as read back from storage."""
        self._stored.overwrite_partition(batch_id, batch_df)
        return self.of(batch_id)

    def of(self, batch_id: int) -> DataFrame:
        return self._read([self._stored.folder_of(batch_id)])

    def before(self, batch_id: int) -> DataFrame:
        """Return the rows of all batches before `batch_id`. The result is the same on every replay of that batch."""
        folders, num_batches = [], 1
        while batch_id > 0:
            if batch_id % (num_batches * self._fan_in):
                batch_id -= num_batches
                folders.append(self._folder(batch_id, num_batches))
            else:
                num_batches *= self._fan_in
        return self._read(folders)

    def through(self, batch_id: int) -> DataFrame:
        return self.before(batch_id).unionByName(self.of(batch_id))

    def _folder(self, first_id: int, num_batches: int) -> str:
        """Return the folder for `num_batches` completed batches starting at `first_id`, compacting on first access."""
        if num_batches == 1:
            return self._stored.folder_of(first_id)
        folder = f"{self._merged}/{first_id}-{first_id + num_batches - 1}"
        step = num_batches // self._fan_in
        if not exists(self._spark, f"{folder}/_SUCCESS"):
            df = self._read(
                [
                    self._folder(start, step)
                    for start in range(first_id, first_id + num_batches, step)
                ]
            )
            sorted_df = df.hint("rebalance").sortWithinPartitions(
                self._table.columns[0]
            )
            sorted_df.write.parquet(folder, mode="overwrite")
        return folder

    def _read(self, folders: list[str]) -> DataFrame:
        existing_folders = [folder for folder in folders if exists(self._spark, folder)]
        return self._spark.read.schema(self._table.schema).parquet(*existing_folders)


class KeyedTable:
    """A partitioned table in which each micro-batch atomically replaces rows by key."""

    def __init__(self, target: Dataset, table: Table):
        self._partition = table.partition
        self._stored = target.stored(table).create()
        self._rewrite = AtomicPartitionRewrite(target, table)

    def read(self) -> DataFrame:
        self._rewrite.finish()
        return self._stored.read()

    def replace(self, keys_df: DataFrame, updates_df: DataFrame) -> None:
        """Replace all rows matching `keys_df` with `updates_df`, rewriting only the affected partitions.

        Both DataFrames are evaluated more than once. `updates_df` must include the partition column.
        """
        current_df = self.read()
        replaced_df = join_aggregate(current_df, keys_df, keys_df.columns, "left_semi")
        partitions = distinct_values(
            replaced_df.unionByName(updates_df), self._partition
        )
        unchanged_df = join_aggregate(
            current_df.filter(col(self._partition).isin(partitions)),
            keys_df,
            keys_df.columns,
            "left_anti",
        )
        self._rewrite.apply(unchanged_df.unionByName(updates_df), partitions=partitions)
