"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import create_local_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "kept",
    "n_words",
    "band",
    "count",
    "cell",
    "topic",
    "spans",
    "line",
    "number",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\x0b\x0c",
    "one",
    "Ünï ÜNÏ 😀 中文 x\x85y",
    "a\0b c\n\n\nc",
    "x" * 5000,
]

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (id, text) or (id, text, lang, source) rows and add `CONFLICTING_COLUMNS`."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    df = create_local_df(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    return with_conflicting_columns(df).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_rows(
    first_id: int, text: str
) -> list[tuple[int | None, str | None]]:
    """Return rows for `EDGE_CASE_TEXTS`, followed by duplicate rows of `text`, a reused id and null ids."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    duplicate_id = first_id + len(rows)
    return [
        *rows,
        (duplicate_id, text),
        (duplicate_id, text),
        (duplicate_id, "another text"),
        (None, text),
        (None, None),
    ]


def generate_words(rng: Random, num_words: int, vocabulary: int = 5000) -> list[str]:
    return [
        "".join(Random(rng.randrange(vocabulary)).choices(ascii_lowercase, k=5))
        for _ in range(num_words)
    ]


def edited(
    rng: Random, words: Sequence[str], num_edits: int, vocabulary: int = 5000
) -> list[str]:
    """Return a copy of `words` with `num_edits` random insertions, deletions or substitutions."""
    result = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(result) + 1)
        num_removed, num_added = rng.choice([(1, 0), (0, 1), (1, 1)])
        result[position : position + num_removed] = generate_words(
            rng, num_added, vocabulary
        )
    return result


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def read_table_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{folder}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def write_table(folder: Path, name: str, rows: Iterable[Sequence], schema: str) -> None:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(struct)),
        folder / f"{name}.parquet",
    )
