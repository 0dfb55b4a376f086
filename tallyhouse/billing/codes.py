"""Business codes such as ITM-0007, made of a prefix and a zero-padded key."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from tallyhouse.functions.keys import zero_pad
from tallyhouse.sources.tables import CUSTOMER, INVOICE, ITEM


class CodeFormat(NamedTuple):
    prefix: str
    least_digits: int


CODE_FORMATS = {
    ITEM: CodeFormat("ITM-", 4),
    CUSTOMER: CodeFormat("CUST-", 5),
    INVOICE: CodeFormat("INV-2026-", 5),
}


def with_code(df: DataFrame, key_col: str, code_format: CodeFormat) -> DataFrame:
    """Add a `code` column derived from `key_col`. Long keys are not truncated, so distinct keys never collide."""
    return df.withColumn(
        "code",
        concat(lit(code_format.prefix), zero_pad(key_col, code_format.least_digits)),
    )
