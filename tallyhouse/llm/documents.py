"""Document keys, used to compute filters on narrow rows and join the results back to the full documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, struct, xxhash64

_MANTISSA_BITS = 53


def document_key(documents: DataFrame) -> Column:
    """Build a composite key of document id and text hash, to distinguish rows with null or duplicate ids.

    Keys sort by id, nulls last. Duplicate rows have the same key.
    """
    doc_id = documents["doc_id"]
    return struct(
        doc_id.isNull().alias("unnumbered"),
        doc_id.alias("doc_id"),
        xxhash64(documents["text"]).alias("text_hash"),
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only `key` and `text`, so that other input columns cannot collide with intermediate columns."""
    return documents.select(document_key(documents).alias("key"), "text")


def semi_join_by_key(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep documents whose key appears in the `key` column of `keys_df`, preserving all columns."""
    return _filter_by_key(documents, keys_df, "left_semi")


def anti_join_by_key(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop documents whose key appears in the `key` column of `keys_df`, preserving all columns."""
    return _filter_by_key(documents, keys_df, "left_anti")


def seeded_uniform(seed: int, salt: str, *cols: Column | str) -> Column:
    """Hash `cols` to a uniform value in [0, 1), stable across task retries. Different salts give independent values."""
    bits = shiftrightunsigned(
        xxhash64(lit(salt), lit(seed), *cols), 64 - _MANTISSA_BITS
    )
    return bits / float(1 << _MANTISSA_BITS)


def _filter_by_key(documents: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return documents.join(keys_df, document_key(documents) == keys_df["key"], how)
