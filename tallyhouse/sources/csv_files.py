"""Read and write the CSV landing folders where extracts are staged before loading."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    equal_null,
    expr,
    get,
    length,
    lit,
    min_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    substr,
    transform,
    when,
    zip_with,
)

from tallyhouse.operators.frames import (
    with_column_computed_once,
    create_local_df,
    union_all,
)
from tallyhouse.periods import Period
from tallyhouse.sources.files import exists
from tallyhouse.sources.tables import INVOICE_TABLES, RawTable

# Quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default would treat NUL as an escape character.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long input.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"\r\n]*+)'
_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_UNQUOTED_RECORD_PATTERN = r'^[^"\r\n]*+\z'


class InvalidHeaderError(ValueError):
    """Raised when a CSV header has a duplicate column or one that is not in the table schema."""


def interval_folder(root: str, table: RawTable, interval: Period) -> str:
    """Return an interval's landing folder, named by start date for master data and by both dates for invoices."""
    days = (
        (interval.start, interval.end) if table in INVOICE_TABLES else (interval.start,)
    )
    return "_".join(
        [f"{root}/{table.entity}", *(day.isoformat().replace("-", "") for day in days)]
    )


def run_folder(root: str, table: RawTable, run_id: int | None = None) -> str:
    """Return a manual run's landing folder, or the parent folder of all runs if `run_id` is omitted."""
    return f"{root}/{table.entity}" + ("" if run_id is None else f"/run_id={run_id:d}")


def format_as_strings(df: DataFrame, table: RawTable) -> DataFrame:
    """Format typed columns as the strings that the loader expects, with day-first dates."""
    return df.selectExpr(
        *(
            f"{field.type.write_sql(field.name)} AS {field.name}"
            for field in table.fields
        )
    )


def write_csv(df: DataFrame, folder: str, *partition_by: str) -> None:
    """Overwrite the folder with CSV files that each have a header. Empty input produces a header-only file."""
    writer = df.write.options(
        **_CSV_OPTIONS, quoteAll=True, partitionOverwriteMode="static"
    )
    (writer.partitionBy(*partition_by) if partition_by else writer).csv(
        folder, mode="overwrite"
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Return null for malformed quoting, which Spark would silently repair."""
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(record.rlike(_UNQUOTED_RECORD_PATTERN), F.split(record, ",")).when(
        record.rlike(_RECORD_PATTERN), transform(quoted_fields, _unquote)
    )


def read_csv(
    spark: SparkSession,
    sources: str | Sequence[str],
    table: RawTable,
    extracted_at: datetime | None = None,
) -> DataFrame:
    """Read CSV files or folders into `fields` (the table's columns as strings), a `malformed` flag and `file`.

    Columns are matched by each file's header, in any order and case. Missing columns default to an empty string,
    except `extractedat`, which defaults to `extracted_at` or the current time. An unknown or duplicate column
    raises an error. So does a missing source, because loading it as an empty batch would delete valid data.

    Large files are read in parallel, even if they contain multiline values.
    """
    paths = [sources] if isinstance(sources, str) else list(sources)
    for path in paths:
        if not exists(spark, path):
            raise FileNotFoundError(f"no {table.entity} extract has landed at {path}")
    lines = spark.read.text(paths, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS line",
        """(length(value) - length(replace(value, '"'))) % 2 AS odd_quotes""",
    )
    first_line = min_by("line", when(col("split") == 0, col("place"))).alias("header")
    splits = sorted(
        lines.groupBy("file", "split").agg(F.sum("odd_quotes"), first_line).collect()
    )

    split_states = []
    odd_quote_lines = 0
    column_positions = None
    for file, split, odd_quotes, header in splits:
        if split == 0:
            odd_quote_lines = 0
            column_positions = _get_column_positions(file, header, table)
        split_states.append((file, split, odd_quote_lines, column_positions))
        odd_quote_lines += odd_quotes
    split_states_df = create_local_df(
        spark,
        split_states,
        "file string, split bigint, odd_before bigint, layout array<int>",
    )
    records = _assemble_multiline_records(
        lines.join(broadcast(split_states_df), ["file", "split"])
    )

    timestamp = (extracted_at or datetime.now()).isoformat(" ")
    defaults = lit(
        [timestamp if column == "extractedat" else "" for column in table.columns]
    )
    return with_column_computed_once(
        records, "given", split_fields(col("record"))
    ).select(
        zip_with(
            "layout",
            defaults,
            lambda index, default: coalesce(get("given", index), default),
        ).alias("fields"),
        (~equal_null(array_size("given"), array_max("layout") + 1)).alias("malformed"),
        "file",
    )


def _get_column_positions(file: str, header: str, table: RawTable) -> list[int | None]:
    """Validate the header and return each table column's index in it, or None if the column is missing."""
    names = [name.strip('"').lower() for name in header.removesuffix("\r").split(",")]
    if invalid_names := sorted(
        {name for name in names if name not in table.columns or names.count(name) > 1}
    ):
        raise InvalidHeaderError(
            f"the header of {file} has a column twice, or one that {table.name} lacks: {invalid_names}"
        )
    return [
        names.index(column) if column in names else None for column in table.columns
    ]


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Build records from non-header lines. Lines with odd quote counts alternately open and close a multiline record."""
    split_window = Window.partitionBy("file", "split").orderBy("place")
    data_lines = lines.withColumns(
        {
            "odd_so_far": col("odd_before") + F.sum("odd_quotes").over(split_window),
            "is_header": (col("split") == 0) & (row_number().over(split_window) == 1),
        }
    ).filter("NOT is_header")
    is_single_line = expr("odd_quotes = 0 AND odd_so_far % 2 = 0")
    multiline = data_lines.filter(~is_single_line).groupBy(
        "file", "layout", expr("(odd_so_far + 1) DIV 2")
    )
    multiline = multiline.agg(
        expr(r"listagg(line, '\n') WITHIN GROUP (ORDER BY split, place)").alias("line")
    )
    record = regexp_replace("line", r"\r\z", "").alias("record")
    return union_all(
        df.select("file", "layout", record)
        for df in (data_lines.filter(is_single_line), multiline)
    ).filter("record <> ''")


def _unquote(field: Column) -> Column:
    content = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
