"""The accounting system's value formats and the rules for parsing them into typed columns.

JSON and CSV extracts share these rules. Parsing never raises: invalid input becomes null.

The rules are Spark SQL templates because they apply to every field of wide tables: a SQL string needs
one JVM call per field, whereas `Column` expressions need one per operator.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.money import AMOUNT_TYPE

_INTEGER_PATTERN = r"^([-+]?\d+)(?:\.0+)?\z"
_NUMBER_PATTERN = r"^[-+]?\d+(?:\.\d+)?(?:[eE][-+]?\d{1,3})?\z"
_BOOLEAN_PATTERN = r"^(?i:true|false)\z"
_DAY_FIRST_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})"
_TIME_PATTERN = r", (\d{1,2}):(\d{1,2})"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d+)?\z"

_PLACEHOLDER = "<value>"


@dataclass(frozen=True)
class ValueType:
    """A column type with SQL templates for parsing and formatting its values.

    An unparseable value invalidates the row, except for `lenient` types, where it only becomes null.
    """

    sql_type: str
    reader: str
    writer: str = f"CAST({_PLACEHOLDER} AS string)"
    lenient: bool = False

    def read(self, col_name: str) -> Column:
        """Parse the named string column into this type."""
        return F.expr(self.read_sql(col_name))

    def read_sql(self, expr: str) -> str:
        return self.reader.replace(_PLACEHOLDER, expr)

    def write_sql(self, expr: str) -> str:
        return self.writer.replace(_PLACEHOLDER, expr)


def _cast_extracted(pattern: str, sql_type: str) -> str:
    # A failed cast throws internally, which is expensive, so skip the many empty fields.
    return f"CASE WHEN {_PLACEHOLDER} <> '' THEN try_cast(regexp_extract({_PLACEHOLDER}, r'{pattern}') AS {sql_type}) END"


def _cast_if_matches(pattern: str, sql_type: str, expr: str = _PLACEHOLDER) -> str:
    return f"CASE WHEN {_PLACEHOLDER} RLIKE r'{pattern}' THEN try_cast({expr} AS {sql_type}) END"


def _cast_reordered(pattern: str, iso_replacement: str, sql_type: str) -> str:
    return _cast_if_matches(
        pattern,
        sql_type,
        f"regexp_replace({_PLACEHOLDER}, r'{pattern}', '{iso_replacement}')",
    )


_DATE_PARTS_SQL = f"day({_PLACEHOLDER}), month({_PLACEHOLDER}), year({_PLACEHOLDER})"

TEXT = ValueType("string", f"CASE WHEN {_PLACEHOLDER} <> '' THEN {_PLACEHOLDER} END")
ID = ValueType("bigint", _cast_extracted(_INTEGER_PATTERN, "bigint"))
INTEGER = ValueType("int", _cast_extracted(_INTEGER_PATTERN, "int"))
AMOUNT = ValueType(AMOUNT_TYPE, _cast_if_matches(_NUMBER_PATTERN, AMOUNT_TYPE))
BOOLEAN = ValueType("boolean", _cast_if_matches(_BOOLEAN_PATTERN, "boolean"))
TIMESTAMP = ValueType(
    "timestamp_ntz", _cast_if_matches(_TIMESTAMP_PATTERN, "timestamp_ntz")
)
DAY_FIRST_DATE = ValueType(
    "date",
    _cast_reordered(rf"{_DAY_FIRST_DATE_PATTERN}\z", "$3-$2-$1", "date"),
    f"CASE WHEN {_PLACEHOLDER} IS NOT NULL THEN format_string('%02d/%02d/%04d', {_DATE_PARTS_SQL}) END",
    lenient=True,
)
DAY_FIRST_TIMESTAMP = ValueType(
    "timestamp_ntz",
    _cast_reordered(
        rf"{_DAY_FIRST_DATE_PATTERN}{_TIME_PATTERN}\z",
        "$3-$2-$1 $4:$5:00",
        "timestamp_ntz",
    ),
    f"CASE WHEN {_PLACEHOLDER} IS NOT NULL "
    f"THEN format_string('%02d/%02d/%04d, %02d:%02d', {_DATE_PARTS_SQL}, hour({_PLACEHOLDER}), minute({_PLACEHOLDER})) END",
    lenient=True,
)
