"""Build and query the stored star schema."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, zeroifnull

from tallyhouse.functions.money import sum_columns, total
from tallyhouse.marts.dimensions import derive_dimensions
from tallyhouse.marts.fact import (
    DIMENSION_LOOKUPS,
    build_fact_from_joined,
    join_dimension,
    sales_fact,
)
from tallyhouse.marts.inferred import (
    DIMENSIONS_WITH_INFERRED,
    resolve_dimension_table,
    stage_with_inferred_members,
)
from tallyhouse.marts.metastore import register_warehouse
from tallyhouse.marts.staging import publish_views
from tallyhouse.marts.tables import DIM_DATE, DIMENSIONS, FACT_KEYS, FACT_SALES
from tallyhouse.periods import CALENDAR, Period
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.rewrite import AtomicPartitionRewrite
from tallyhouse.sources.tables import INVOICE, INVOICE_DETAIL, Table

DATE_ROLES = {"invoice": "inv_date_id", "due": "due_date_id", "ship": "ship_date_id"}

_ADDITIVE_MEASURES = ("quantity", "gross_amount", "sales_amount")


@dataclass(frozen=True)
class StarSchema:
    """A sales fact table and the dimensions it references."""

    fact: DataFrame
    dimensions: Mapping[Table, DataFrame]

    @classmethod
    def stored(cls, marts: Dataset) -> StarSchema:
        """Read the star schema written by `build_marts`."""
        return cls(
            marts.read(FACT_SALES),
            {dimension: marts.read(dimension) for dimension in DIMENSIONS},
        )

    @classmethod
    def derived(
        cls,
        raw: Dataset,
        keys: Collection[str] = FACT_KEYS,
        calendar: Period = CALENDAR,
    ) -> StarSchema:
        """Derive a star schema on demand from raw tables, with only the given foreign keys and their dimensions."""
        dimensions = derive_dimensions(
            raw, [DIMENSION_LOOKUPS[key].dimension for key in keys], calendar
        )
        return cls(
            sales_fact(
                raw.read(INVOICE), raw.read(INVOICE_DETAIL), dimensions, keys=keys
            ),
            dimensions,
        )

    def with_attributes(self, attributes: Mapping[str, Sequence[str]]) -> DataFrame:
        """Return the fact joined to the dimension columns listed for each foreign key."""
        return self._described(self.fact, attributes)

    def sales_by(
        self, attributes: Sequence[str], date_role: str = "invoice"
    ) -> DataFrame:
        """Aggregate line count, quantity and amounts by the given dimension attributes.

        Attributes have the form `date.year` or `customer.city AS customer_city`. `date_role` selects the invoice,
        due or ship date. Lines without a matching dimension row are grouped under null, so totals always reconcile.
        """
        attributes_by_key = group_attributes_by_key(attributes, date_role)
        date_attributes = attributes_by_key.pop(DATE_ROLES[date_role], [])
        # Pre-aggregate by foreign key, so that a dimension too large to broadcast is joined only to the partial sums.
        partial_sums = (
            self._described(self.fact, {DATE_ROLES[date_role]: date_attributes})
            .groupBy(*map(attribute_name, date_attributes), *attributes_by_key)
            .agg(
                count("*").alias("line_count"),
                *(total(measure).alias(measure) for measure in _ADDITIVE_MEASURES),
            )
        )
        enriched_sums = self._described(partial_sums, attributes_by_key)
        return enriched_sums.groupBy(*map(attribute_name, attributes)).agg(
            *sum_columns("line_count", *_ADDITIVE_MEASURES)
        )

    def daily_sales(self, date_role: str = "invoice") -> DataFrame:
        """Return the full date dimension with the `sales_by` measures per day, zero-filled on days without sales."""
        calendar = self.dimensions[DIM_DATE]
        return calendar.join(
            self.sales_by(["date.date_day"], date_role), "date_day", "left"
        ).select(
            *calendar.columns,
            *(
                zeroifnull(name).alias(name)
                for name in ("line_count", *_ADDITIVE_MEASURES)
            ),
        )

    def _described(
        self, df: DataFrame, attributes: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        for key, columns in attributes.items():
            if columns:
                dimension = DIMENSION_LOOKUPS[key].dimension
                members = (
                    self.dimensions[dimension]
                    .withColumnRenamed("id", key)
                    .selectExpr(key, *columns)
                )
                df = join_dimension(df, dimension, members, key)
        return df


def attribute_name(attribute: str) -> str:
    """Return the output column name of an attribute, such as `year` for `date.year`."""
    return attribute.replace(".", " ").split()[-1]


def group_attributes_by_key(
    attributes: Sequence[str], date_role: str
) -> dict[str, list[str]]:
    """Group attributes such as `customer.city` by the fact's foreign key to their dimension."""
    if date_role not in DATE_ROLES:
        raise ValueError(
            f"the date role must be one of {', '.join(DATE_ROLES)}, not {date_role!r}"
        )
    attributes_by_key: dict[str, list[str]] = {}
    for attribute in attributes:
        dimension, _, column = attribute.partition(".")
        key = DATE_ROLES[date_role] if dimension == "date" else f"{dimension}_id"
        if key not in DIMENSION_LOOKUPS or not column:
            raise ValueError(
                f"{attribute!r} is no attribute of date, customer, item, branch or warehouse"
            )
        attributes_by_key.setdefault(key, []).append(column)
    return attributes_by_key


def write_dimensions(
    raw: Dataset,
    marts: Dataset,
    dimensions: Sequence[Table] = DIMENSIONS,
    calendar: Period = CALENDAR,
) -> dict[Table, DataFrame]:
    """Overwrite the given dimension tables and read them back."""

    def write_dimension(dimension: Table) -> DataFrame:
        marts.stored(dimension).overwrite(
            derive_dimensions(raw, [dimension], calendar)[dimension]
        )
        return marts.read(dimension)

    written_dfs = run_concurrently(
        raw.spark, [partial(write_dimension, dimension) for dimension in dimensions]
    )
    return dict(zip(dimensions, written_dfs, strict=True))


def write_star(
    raw: Dataset,
    marts: Dataset,
    calendar: Period = CALENDAR,
    built_at: datetime | None = None,
    infer_members: bool | None = None,
    joined_lines: DataFrame | None = None,
) -> dict[str, int | Decimal | None]:
    """Stage the five dimensions, then the fact that looks up its keys in them, and commit all six tables together.

    The existing marts are unchanged until everything is staged. `infer_members` adds dimension members that appear
    only on invoices; it defaults to the setting of the previous build. Callers that maintain a `JoinedLines` for
    the raw tables can pass its result as `joined_lines`.
    Returns the `fact_rows` and `fact_sales_amount` metrics observed while writing the fact.
    """

    def stage_dimension(dimension: Table) -> DataFrame:
        members = derive_dimensions(raw, [dimension], calendar)[dimension]
        should_infer = (
            resolve_dimension_table(dimension, marts) is not dimension
            if infer_members is None
            else infer_members
        )
        if should_infer and dimension in DIMENSIONS_WITH_INFERRED:
            stage_with_inferred_members(dimension, members, raw, marts)
        else:
            marts.stored(dimension).stage(members)
        return marts.stored(dimension).read_staged()

    recover_star(marts)
    staged_dfs = run_concurrently(
        raw.spark, [partial(stage_dimension, dimension) for dimension in DIMENSIONS]
    )
    dimensions = dict(zip(DIMENSIONS, staged_dfs, strict=True))
    if joined_lines is None:
        fact = sales_fact(
            raw.read(INVOICE),
            raw.read(INVOICE_DETAIL),
            dimensions,
            built_at,
            gathered=True,
        )
    else:
        fact = build_fact_from_joined(joined_lines, dimensions, built_at)
    observation = Observation()
    metrics = (
        count("*").alias("fact_rows"),
        total("sales_amount").alias("fact_sales_amount"),
    )
    marts.stored(FACT_SALES).stage(fact.observe(observation, *metrics), gathered=True)
    AtomicPartitionRewrite(marts, *DIMENSIONS, FACT_SALES).commit()
    register_warehouse(marts)
    return observation.get


def recover_star(marts: Dataset) -> None:
    """Recover from a rebuild or fact refresh that was interrupted during the table swap."""
    AtomicPartitionRewrite(marts, *DIMENSIONS, FACT_SALES).finish()
    AtomicPartitionRewrite(marts, FACT_SALES).finish()


def publish_star(raw: Dataset, marts: Dataset) -> StarSchema:
    """Register the staging views and stored mart tables as temporary views in this session."""
    publish_views(raw)
    star = StarSchema.stored(marts)
    for table, df in {**star.dimensions, FACT_SALES: star.fact}.items():
        df.createOrReplaceTempView(table.name)
    return star


def build_marts(
    raw: Dataset,
    marts: Dataset,
    calendar: Period = CALENDAR,
    built_at: datetime | None = None,
) -> StarSchema:
    """Rebuild the star schema from the raw tables, and register the staging and mart views."""
    write_star(raw, marts, calendar, built_at)
    return publish_star(raw, marts)
