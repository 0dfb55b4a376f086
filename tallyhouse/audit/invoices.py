"""Invoice anomaly detection and sampling for manual audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnull,
    least,
    left,
    length,
    lit,
    md5,
    regexp_extract,
    xxhash64,
)

from tallyhouse.operators.joins import join_aggregate
from tallyhouse.operators.ordered import (
    lower_medians,
    top_n_per_group,
    with_previous_row,
)
from tallyhouse.sources.scratch import materialize

_FINGERPRINT_COLUMNS = ("fingerprint_1", "fingerprint_2")

_TRAILING_DIGITS_PATTERN = r"(?<!\d)\d++\z"
# Serial numbers are compared as 64-bit integers, which can hold any 18-digit value.
_MAX_SERIAL_DIGITS = 18


def find_duplicate_invoices(
    headers: DataFrame, lines: DataFrame, within_days: int = 7
) -> DataFrame:
    """Return invoices dated at most `within_days` after another with the same customer and lines.

    Lines are compared by a 128-bit fingerprint made of two sums of line hashes. The sums are order-independent,
    account for repeated lines, and avoid collecting an invoice's lines in one partition. Each invoice is compared
    only with its predecessor, so many duplicates cost no more than the same number of distinct invoices.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [
        expr
        for column in ("itemid", "quantity", "unitprice")
        for expr in (isnull(column), column)
    ]
    hash_sums = (
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(19,0)"))
        for seed in (1, 2)
    )
    fingerprints = (
        lines.groupBy("invoiceid")
        .agg(count("*"), *hash_sums)
        .toDF("invoiceid", "line_count", *_FINGERPRINT_COLUMNS)
    )
    invoices = (
        headers.select("invoiceid", "customerid", "transdate")
        .dropna()
        .join(fingerprints, "invoiceid")
    )

    order_cols = ["transdate", "invoiceid"]
    return (
        with_previous_row(
            invoices,
            ["customerid", "line_count", *_FINGERPRINT_COLUMNS],
            order_cols,
            order_cols,
        )
        .select(
            "invoiceid",
            col("previous.invoiceid").alias("earlier_invoiceid"),
            "customerid",
            datediff("transdate", "previous.transdate").alias("days_apart"),
            "line_count",
        )
        .filter(col("days_apart") <= within_days)
    )


def find_number_gaps(headers: DataFrame) -> DataFrame:
    """Return the ranges of missing serial numbers (trailing digits) in each invoice number series."""
    serials = (
        headers.withColumn(
            "digits", regexp_extract("invoicenumber", _TRAILING_DIGITS_PATTERN, 0)
        )
        .filter(length("digits").between(1, _MAX_SERIAL_DIGITS))
        .select(
            left("invoicenumber", length("invoicenumber") - length("digits")).alias(
                "series"
            ),
            col("digits").try_cast("bigint").alias("serial"),
        )
        .distinct()
    )
    return (
        with_previous_row(serials, ["series"], ["serial"], ["serial"])
        .selectExpr(
            "series",
            "previous.serial + 1 AS first_missing",
            "serial - 1 AS last_missing",
            "serial - previous.serial - 1 AS missing_count",
        )
        .filter("missing_count > 0")
    )


def find_price_outliers(
    headers: DataFrame, lines: DataFrame, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Return lines priced more than `factor` times above or below the median for their item, unit and currency."""
    group_cols = ["itemid", "unitid", "currencycode"]
    priced_lines = materialize(
        lines.filter("itemid IS NOT NULL AND unitprice > 0")
        .join(headers.select("invoiceid", "currencycode"), "invoiceid")
        .select("detailid", "unitprice", *group_cols)
    )
    medians = lower_medians(priced_lines, group_cols, "unitprice").filter(
        col("size") >= min_lines
    )
    price = col("unitprice")
    median = col("median")
    return (
        join_aggregate(priced_lines, medians, group_cols)
        .filter((price > median * factor) | (price * factor < median))
        .selectExpr(
            "detailid",
            "itemid",
            "unitprice",
            "median AS median_price",
            "size AS group_lines",
        )
    )


def sample_by_branch(headers: DataFrame, per_branch: int = 50) -> DataFrame:
    """Return a stratified sample of up to `per_branch` invoices per branch, each with its sampling `weight`.

    Invoices are selected by a hash of their id, so the sample is deterministic.
    """
    hashed = headers.select(
        "invoiceid",
        "branchid",
        "totalamount",
        md5(col("invoiceid").cast("string")).alias("lot"),
    )
    sampled = top_n_per_group(
        hashed, ["branchid"], ["lot", "invoiceid"], per_branch, "draw"
    )
    stratum_sizes = headers.groupBy("branchid").agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(per_branch))
    return join_aggregate(sampled, stratum_sizes, ["branchid"]).select(
        "invoiceid", "branchid", "totalamount", "stratum_size", weight.alias("weight")
    )
