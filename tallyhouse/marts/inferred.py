"""Inferred members: customers, items, branches and warehouses that appear only on invoices.

A full refresh drops master records deleted in the source, which would leave their past sales without dimension keys.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.money import as_total, total
from tallyhouse.marts.tables import (
    DIM_BRANCH,
    DIM_CUSTOMER,
    DIM_ITEM,
    DIM_WAREHOUSE,
    FACT_SALES,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.files import exists, write_control_file
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.tables import INVOICE, INVOICE_DETAIL, RawTable, Table


class DimensionReference(NamedTuple):
    """A reference from the `source` table to a dimension through the columns `<subject>id` and `<subject>name`."""

    subject: str
    source: RawTable


DIMENSION_REFERENCES = {
    DIM_CUSTOMER: DimensionReference("customer", INVOICE),
    DIM_BRANCH: DimensionReference("branch", INVOICE),
    DIM_ITEM: DimensionReference("item", INVOICE_DETAIL),
    DIM_WAREHOUSE: DimensionReference("warehouse", INVOICE_DETAIL),
}

# A dimension with inferred members replaces the base table. Readers of the base schema ignore the extra column.
DIMENSIONS_WITH_INFERRED = {
    base: Table(base.name, {**base.types, "is_inferred": "boolean"})
    for base in DIMENSION_REFERENCES
}
# Empty marker file that identifies such a dimension. It is stored next to the data files and swapped with them.
_MARKER = "_COMPLETED"


def resolve_dimension_table(dimension: Table, marts: Dataset) -> Table:
    """Return the table definition with `is_inferred` if the stored dimension has the marker, otherwise `dimension`."""
    has_inferred = dimension in DIMENSIONS_WITH_INFERRED and exists(
        marts.spark, f"{marts.path(dimension)}/{_MARKER}"
    )
    return DIMENSIONS_WITH_INFERRED[dimension] if has_inferred else dimension


def stage_with_inferred_members(
    dimension: Table, members: DataFrame, raw: Dataset, marts: Dataset
) -> None:
    """Write the result of `add_inferred_members` and the marker file to the dimension's staging directory."""
    target = marts.stored(DIMENSIONS_WITH_INFERRED[dimension])
    with scratch_scope(marts.spark):
        target.stage(add_inferred_members(dimension, members, raw))
    write_control_file(marts.spark, f"{target.staging}/{_MARKER}", "")


def add_inferred_members(
    dimension: Table, members: DataFrame, raw: Dataset
) -> DataFrame:
    """Return `members` plus an `is_inferred` row for each id that invoices reference but the master data lacks.

    An inferred member takes the latest non-null name from the referencing rows, with ties broken by the highest
    primary key, and has no other attributes. It gets the same surrogate key as its master record would, so the fact
    stays valid when that record arrives. Null references and lines without a header are ignored.
    """
    subject, source = DIMENSION_REFERENCES[dimension]
    natural_key = f"{subject}_nk"
    name_column = f"{subject}name"
    source_df = raw.read(source).withColumnRenamed(f"{subject}id", natural_key)
    # Find the missing keys from a single column first, so that only their rows need the header join and name lookup.
    missing_keys = materialize(
        source_df.select(natural_key)
        .dropna()
        .distinct()
        .join(members, natural_key, "left_anti")
    )
    referencing_rows = source_df.join(missing_keys, natural_key, "left_semi")
    if source is INVOICE_DETAIL:
        referencing_rows = referencing_rows.join(
            raw.read(INVOICE), INVOICE.key, "left_semi"
        )
    inferred_members = referencing_rows.groupBy(natural_key).agg(
        max_by(
            name_column, when(isnotnull(name_column), struct("extractedat", source.key))
        ).alias(f"{subject}_name"),
        F.min("extractedat").alias("effective_date"),
    )
    inferred_columns = {
        "id": surrogate_key(natural_key),
        "is_current": lit(True),
        "is_inferred": lit(True),
    }
    all_members = union_all(
        [
            members.withColumn("is_inferred", lit(False)),
            inferred_members.withColumns(inferred_columns),
        ]
    )
    return all_members.select(*DIMENSIONS_WITH_INFERRED[dimension].columns)


def sales_by_member(marts: Dataset) -> DataFrame:
    """Return the line count and unconverted sales amount per member of the four dimensions with inferred members."""
    members = union_all(
        marts.read(DIMENSIONS_WITH_INFERRED[dimension])
        .select(lit(subject), f"{subject}_nk", "id", f"{subject}_name", "is_inferred")
        .toDF("dimension", "member_nk", "id", "member_name", "is_inferred")
        for dimension, (subject, _) in DIMENSION_REFERENCES.items()
    )
    foreign_keys = [
        col(f"{subject}_id").alias(subject)
        for subject, _ in DIMENSION_REFERENCES.values()
    ]
    sales_totals = (
        marts.read(FACT_SALES)
        .unpivot("sales_amount", foreign_keys, "dimension", "id")
        .groupBy("dimension", "id")
        .agg(
            count("*").alias("line_count"), total("sales_amount").alias("sales_amount")
        )
    )
    return members.join(sales_totals, ["dimension", "id"], "left").select(
        *members.columns,
        zeroifnull("line_count").alias("line_count"),
        as_total(zeroifnull("sales_amount")).alias("sales_amount"),
    )
