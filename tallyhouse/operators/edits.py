"""Delete and insert rows by key in a partitioned table with minimal shuffling."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tallyhouse.operators.frames import repartition_for_write

# Maximum number of integer keys to broadcast.
MAX_BROADCAST_KEYS = 2_000_000


class PartitionUpdate:
    """A key-based update to a subset of a table's partitions.

    `changes` is a materialized DataFrame with the `key` column, the partition of the key's existing rows
    (`leaving`) and the partition of its new rows (`entering`). Either partition may be null.

    A load typically inserts into a few recent partitions and deletes a few corrected rows from many older ones.
    Keys are counted per partition, and partitions with only a few deletes and no inserts are filtered with a
    broadcast anti join. Only the remaining partitions are shuffled.
    """

    def __init__(
        self,
        changes: DataFrame,
        key: str,
        partition: str,
        broadcast_keys: int = MAX_BROADCAST_KEYS,
    ):
        self._moves = changes
        self._key = key
        self._partition = partition
        partition_changes = changes.unpivot(
            [], ["leaving", "entering"], "end", "partition"
        ).dropna()
        counts = partition_changes.groupBy("end", "partition").count().collect()
        delete_counts = {
            partition: key_count
            for direction, partition, key_count in counts
            if direction == "leaving"
        }
        insert_partitions = {
            partition for direction, partition, _ in counts if direction == "entering"
        }
        self.partitions = sorted(insert_partitions.union(delete_counts))

        self._all_keys_fit = sum(delete_counts.values()) <= broadcast_keys
        self._trimmed = set()
        for candidate in sorted(
            delete_counts.keys() - insert_partitions, key=delete_counts.get
        ):
            broadcast_keys -= delete_counts[candidate]
            if broadcast_keys >= 0:
                self._trimmed.add(candidate)
        self._rebuilt = set(self.partitions) - self._trimmed

    def removed(self, existing_df: DataFrame) -> DataFrame:
        """Return the existing rows that this update removes."""
        delete_only_df, rebuilt_df = self._match(existing_df, "left_semi")
        return delete_only_df.unionByName(rebuilt_df)

    def content(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the updated contents of the affected `partitions`, clustered for writing."""
        delete_only_df, rebuilt_df = self._match(existing_df, "left_anti")
        return delete_only_df.unionByName(
            repartition_for_write(
                rebuilt_df.unionByName(new_df.selectExpr(*existing_df.columns)),
                self._partition,
            )
        )

    def _match(self, existing_df: DataFrame, how: str) -> tuple[DataFrame, DataFrame]:
        def filter_partitions(partitions: Collection[int]) -> DataFrame:
            return existing_df.filter(col(self._partition).isin(*partitions))

        def get_delete_keys(partitions: Collection[int]) -> DataFrame:
            return self._moves.filter(col("leaving").isin(*partitions)).select(
                self._key
            )

        if self._all_keys_fit:
            delete_only_keys = rebuilt_keys = broadcast(
                self._moves.filter("leaving IS NOT NULL").select(self._key)
            )
        else:
            delete_only_keys = broadcast(get_delete_keys(self._trimmed))
            rebuilt_keys = get_delete_keys(self._rebuilt)
        return filter_partitions(self._trimmed).join(
            delete_only_keys, self._key, how
        ), filter_partitions(self._rebuilt).join(rebuilt_keys, self._key, how)
