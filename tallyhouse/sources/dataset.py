"""A directory of Parquet tables, each at `<folder>/<name>.parquet`, read and written with explicit schemas."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.frames import repartition_for_write, create_local_df
from tallyhouse.session import apply_defaults
from tallyhouse.sources.files import exists, make_folder, move
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.tables import Table

# Spark readers ignore directories whose names start with an underscore.
_PREVIOUS = "_previous"


class Dataset:
    """The tables in one directory: landed extracts, the warehouse itself, or streaming state.

    Creating an instance applies any `SQL_DEFAULTS` not already set on the session. Marts built in this dataset are
    registered in the Spark catalog, in databases prefixed with `catalog_prefix`, unless the prefix is None.
    """

    def __init__(
        self, spark: SparkSession, folder: str, catalog_prefix: str | None = ""
    ):
        apply_defaults(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.catalog_prefix = catalog_prefix

    @classmethod
    def in_scratch(
        cls, spark: SparkSession, label: str, catalog_prefix: str | None = None
    ) -> Dataset:
        """Create an empty temporary dataset for results that need not outlive the application."""
        return cls(spark, create_scratch_folder(spark, label), catalog_prefix)

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read the table's declared columns from a single file or a partitioned directory."""
        df = self.spark.read.schema(table.schema).parquet(self.path(table))
        return df.drop(table.partition) if table.partition else df

    def read_all(self, *tables: Table) -> list[DataFrame]:
        return [self.read(table) for table in tables]

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a streaming file source."""
        reader = self.spark.readStream.schema(table.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source treats a plain path as a directory; a glob pattern can also match a single file.
        return reader.parquet(f"{self.folder}/{{{table.name}.parquet}}")

    def stored(self, table: Table) -> StoredTable:
        return StoredTable(self.spark, self.path(table), table)


class StoredTable:
    """A writable Parquet table. Its rows include the partition column, if one is declared.

    Partitioned writes call `repartition_for_write` first, unless `gathered` marks the input as already repartitioned.
    """

    def __init__(self, spark: SparkSession, path: str, table: Table):
        self.spark = spark
        self.path = path
        self.staging = f"{path.rpartition('/')[0]}/_staged/{table.name}"
        self.table = table
        self.schema = (
            f"{table.schema}, {table.partition} bigint"
            if table.partition
            else table.schema
        )

    def is_written(self) -> bool:
        """Return whether a full write of the table has completed, based on its `_SUCCESS` marker."""
        return exists(self.spark, f"{self.path}/_SUCCESS")

    def create(self) -> StoredTable:
        """Create an empty table if it does not exist."""
        if self.table.partition:
            make_folder(self.spark, self.path)
        elif not exists(self.spark, self.path):
            self.append(create_local_df(self.spark, [], self.schema))
        return self

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return (
            df
            if partitions is None
            else df.filter(col(self.table.partition).isin(*partitions))
        )

    def append(self, df: DataFrame) -> None:
        self._writer(df).parquet(self.path, mode="append")

    def overwrite(self, df: DataFrame, gathered: bool = False) -> None:
        """Overwrite the whole table. Existing data stays readable until the new data is fully written."""
        self.stage(df, gathered=gathered)
        self.publish()

    def overwrite_partition(self, partition: int, df: DataFrame) -> None:
        """Overwrite one partition with `df`. The write is idempotent."""
        df.select(*self.table.columns).write.parquet(
            self.folder_of(partition), mode="overwrite"
        )

    def overwrite_partitions(
        self, partitions: Collection[int], df: DataFrame, gathered: bool = False
    ) -> None:
        """Overwrite the given partitions with `df`. Those with no rows in `df` are emptied."""
        self.stage(df, partitions, gathered)
        self.publish(partitions)

    def stage(
        self,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        gathered: bool = False,
    ) -> None:
        """Write new data for the table, or some partitions, to staging. `df` may read from the table itself."""
        self._writer(df, gathered).option("partitionOverwriteMode", "static").parquet(
            self.staging, mode="overwrite"
        )
        for partition in partitions or ():
            make_folder(self.spark, self.folder_of(partition, self.staging))

    def read_staged(self) -> DataFrame:
        """Read the rows that are staged but not yet published."""
        return self.spark.read.schema(self.schema).parquet(self.staging)

    def publish(self, partitions: Collection[int] | None = None) -> None:
        """Replace the current data with the staged data by renaming directories. Call again if interrupted.

        The previous version is retained in the staging directory, under `_previous`, until the next write.
        """
        backup_path = f"{self.staging}/{_PREVIOUS}"
        if partitions is not None:
            for partition in partitions:
                self._swap(
                    *(
                        self.folder_of(partition, root)
                        for root in (self.staging, self.path, backup_path)
                    )
                )
        elif exists(self.spark, f"{self.staging}/_SUCCESS"):
            self._swap(self.staging, self.path, backup_path)
            if exists(self.spark, f"{self.path}/{_PREVIOUS}"):
                move(self.spark, f"{self.path}/{_PREVIOUS}", backup_path)

    def folder_of(self, partition: int, root: str | None = None) -> str:
        return f"{root or self.path}/{self.table.partition}={partition:d}"

    def _swap(self, staged_path: str, target_path: str, backup_path: str) -> None:
        if exists(self.spark, staged_path):
            if exists(self.spark, target_path):
                move(self.spark, target_path, backup_path)
            move(self.spark, staged_path, target_path)

    def _writer(self, df: DataFrame, gathered: bool = False) -> DataFrameWriter:
        partition_col = self.table.partition
        if partition_col is None:
            return df.selectExpr(*self.table.columns).write
        df = df.selectExpr(*self.table.columns, partition_col)
        df = df if gathered else repartition_for_write(df, partition_col)
        return df.sortWithinPartitions(partition_col, self.table.key).write.partitionBy(
            partition_col
        )
