"""Change history that the master snapshots do not retain: SCD Type 2 customer versions and list prices over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    isnull,
    lit,
    min_by,
    row_number,
    to_date,
)

from tallyhouse.ingest import documents
from tallyhouse.ingest.batches import Batches
from tallyhouse.ingest.responses import read_master_snapshots
from tallyhouse.ingest.runs import Run
from tallyhouse.marts.dimensions import with_validity_columns
from tallyhouse.marts.tables import CUSTOMER_HISTORY
from tallyhouse.operators.frames import create_local_df, union_all
from tallyhouse.operators.joins import as_of_join
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.rewrite import AtomicPartitionRewrite
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.tables import CUSTOMER, ITEM

# Raw customer columns mapped to their history column names. A change in any of them starts a new version.
_TRACKED_COLUMNS = {
    "name": "customer_name",
    "categoryname": "category_name",
    "billcity": "city",
    "termname": "term_name",
}
_HISTORY_COLUMN_MAPPING = {"id": "customer_nk", **_TRACKED_COLUMNS}


def update_customer_history(extracts: Dataset, warehouse: Dataset) -> None:
    """Update the history to the latest snapshot, initializing it from the stored customers on the first run."""
    AtomicPartitionRewrite(warehouse, CUSTOMER_HISTORY).finish()
    if not warehouse.stored(CUSTOMER_HISTORY).is_written():
        init_customer_history(warehouse, warehouse.read(CUSTOMER))
    last_run_id = _last_merged_run(warehouse.read(CUSTOMER_HISTORY))
    with scratch_scope(warehouse.spark):
        merge_customer_snapshots(
            warehouse, read_master_snapshots(extracts, CUSTOMER, after_run=last_run_id)
        )


def init_customer_history(marts: Dataset, customers: DataFrame) -> None:
    """Initialize the history with one current version per raw customer."""
    versions = with_validity_columns(
        customers.withColumnsRenamed(_HISTORY_COLUMN_MAPPING), "extractedat"
    )
    initial_metadata = {"version": lit(1), "merged_run": lit(None).cast("bigint")}
    marts.stored(CUSTOMER_HISTORY).overwrite(versions.withColumns(initial_metadata))


def merge_customer_snapshots(marts: Dataset, batches: Batches) -> None:
    """Merge all valid customer snapshots since the last merged run into the history in a single pass.

    A version stays open while the customer is unchanged in consecutive snapshots, and closes on the date of the
    first snapshot where the customer differs or is missing. A customer that reappears starts a new version.
    """
    rewrite = AtomicPartitionRewrite(marts, CUSTOMER_HISTORY)
    rewrite.finish()
    history = marts.read(CUSTOMER_HISTORY)
    last_run_id = _last_merged_run(history)
    runs = [
        run
        for run in batches.valid_runs(CUSTOMER)
        if last_run_id is None or run.run_id > last_run_id
    ]
    if not runs:
        return

    version_intervals = _find_version_intervals(
        history.filter("is_current"), batches.as_given(runs, CUSTOMER), runs
    )
    merge_metadata = {
        "is_current": isnull("end_date"),
        "merged_run": lit(runs[-1].run_id),
    }
    versions = union_all(
        [
            history.filter("NOT is_current"),
            version_intervals.withColumns(merge_metadata),
        ]
    )
    # Previously closed versions have a null step, so they sort first.
    version_window = Window.partitionBy("customer_nk").orderBy("step", "version")
    rewrite.apply(versions.withColumn("version", row_number().over(version_window)))


def get_price_observations(items: DataFrame, batches: Batches) -> DataFrame:
    """Return list prices from the stored items and every valid snapshot. Stored rows have a null `run_id`."""
    observations = union_all([items, batches.as_given(batches.valid_runs(ITEM), ITEM)])
    return observations.selectExpr(
        "id AS itemid",
        "unitprice AS list_price",
        "extractedat AS observed_at",
        "run_id",
    )


def get_lines_with_list_price(
    responses: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the lines of each invoice's latest document, with the list price as of the invoice date."""
    latest_documents = documents.with_invoice_date(
        documents.get_latest_documents(documents.parse_responses(responses))
    )
    lines = documents.flatten_lines(
        latest_documents, keep=["position", "transdate"], only=["itemid", "unitprice"]
    )
    priced_lines = as_of_join(
        materialize(
            lines.select("invoiceid", "position", "itemid", "transdate", "unitprice")
        ),
        observations,
        key="itemid",
        at=col("transdate"),
        valid_from=to_date("observed_at"),
        order=["observed_at", asc_nulls_first("run_id")],
    )
    return priced_lines.drop("run_id")


def _find_version_intervals(
    current_versions: DataFrame, snapshots: DataFrame, runs: Sequence[Run]
) -> DataFrame:
    """Collapse consecutive unchanged customer snapshots into intervals, with the next snapshot's `step` and `end_date`.

    Step 0 is the stored state. A valid snapshot has one row per customer, so window partitions stay small.
    """
    run_sequence = create_local_df(
        current_versions.sparkSession,
        [
            (run.run_id, step, run.extracted_at.date())
            for step, run in enumerate(runs, start=1)
        ],
        "run_id bigint, step int, day date",
    )
    sequenced_snapshots = snapshots.join(run_sequence, "run_id").withColumnsRenamed(
        {**_HISTORY_COLUMN_MAPPING, "extractedat": "effective_date"}
    )
    version_columns = list(_HISTORY_COLUMN_MAPPING.values())
    observations = union_all(
        df.select(*version_columns, "effective_date", "step")
        for df in (current_versions.withColumn("step", lit(0)), sequenced_snapshots)
    )
    # Gaps and islands: step minus row number is constant across consecutive snapshots with the same values.
    island_id = col("step") - row_number().over(
        Window.partitionBy(*version_columns).orderBy("step")
    )
    return (
        observations.withColumn("stretch", island_id)
        .groupBy(*version_columns, "stretch")
        .agg(
            min_by("effective_date", "step").alias("effective_date"),
            (F.max("step") + 1).alias("step"),
        )
        .join(run_sequence.selectExpr("step", "day AS end_date"), "step", "left")
    )


def _last_merged_run(history: DataFrame) -> int | None:
    return history.agg(F.max("merged_run")).first()[0]
