"""Conform extracted strings to a raw table's schema and flag rows that violate its constraints.

Field expressions are generated from the table definition as SQL strings, like the value parsing rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact

from tallyhouse.functions.values import TEXT
from tallyhouse.functions.variants import texts_at
from tallyhouse.operators.frames import with_column_computed_once
from tallyhouse.sources.tables import Field, RawTable

# Casting all fields in one projection generates a method too large for the JVM to compile.
_FIELDS_PER_PROJECTION = 8


def conform_json(
    df: DataFrame,
    fields: Sequence[Field],
    variant_col: str,
    keep: Sequence[str],
    inherited_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Flatten the JSON objects in `variant_col` into a typed column for each JSON-sourced field.

    `inherited_cols` maps additional field names to their own variant columns. The result has the
    `keep` columns, the typed columns and the error flags from `conform`.
    """
    json_fields = [field for field in fields if field.in_json]
    variant_exprs = {
        field: f"try_variant_get({variant_col}, '$.{field.json_path}')"
        for field in json_fields
    }
    raw_exprs = {field: f"_texts.{field.json_path}" for field in json_fields}
    for field in fields:
        if inherited_col := (inherited_cols or {}).get(field.name):
            variant_exprs[field], raw_exprs[field] = (
                inherited_col,
                f"CAST({inherited_col} AS string)",
            )
    # A serialized object or array would be accepted as a string; all other types already reject it.
    reject_conditions = {
        field: _is_container(variant_exprs[field], expr)
        for field, expr in raw_exprs.items()
        if field.type is TEXT
    }
    extracted = with_column_computed_once(
        df, "_texts", texts_at(variant_col, (field.json_path for field in json_fields))
    )
    return conform(extracted, raw_exprs, keep, reject_conditions)


def conform_csv(records: DataFrame, table: RawTable, keep: Sequence[str]) -> DataFrame:
    """Cast CSV records to the table's schema. Their `fields` array must be in table column order."""
    return conform(records, csv_field_exprs(table), keep)


def csv_field_exprs(table: RawTable) -> dict[Field, str]:
    """Map each table field to the SQL expression that reads its raw string from a record's `fields`."""
    return {field: f"get(fields, {index})" for index, field in enumerate(table.fields)}


def conform(
    df: DataFrame,
    raw_exprs: Mapping[Field, str],
    keep: Sequence[str],
    reject_conditions: Mapping[Field, str] | None = None,
) -> DataFrame:
    """Parse each field from its raw string expression, or set it to null if its reject condition is true.

    No rows are dropped. Three flags mark validation errors: `missing` (a required value is null), `too_long`
    (a string exceeds its length limit) and `unfit` (a value is invalid for its type and was set to null).
    """
    typed_exprs = {
        field: field.type.read_sql(expr) for field, expr in raw_exprs.items()
    }
    for field, condition in (reject_conditions or {}).items():
        typed_exprs[field] = f"if({condition}, NULL, {typed_exprs[field]})"
    typed = df
    for chunk in batched(
        (f"{expr} AS _{field.name}" for field, expr in typed_exprs.items()),
        _FIELDS_PER_PROJECTION,
    ):
        typed = typed.selectExpr("*", f"inline(array(struct({', '.join(chunk)})))")

    missing = _any_true_sql(
        f"_{field.name} IS NULL" for field in raw_exprs if field.required
    )
    too_long = _any_true_sql(
        f"length(_{field.name}) > {field.limit}" for field in raw_exprs if field.limit
    )
    type_mismatch = _any_true_sql(
        f"_{field.name} IS NULL AND {expr} <> ''"
        for field, expr in raw_exprs.items()
        if not field.type.lenient
    )
    return typed.selectExpr(
        *keep,
        *(f"_{field.name} AS {field.name}" for field in raw_exprs),
        f"{missing} AS missing",
        f"{too_long} AS too_long",
        f"{type_mismatch} AS unfit",
    )


def rule_violations(table: RawTable) -> Column:
    """Return the `column_name` and violated `rule` for each invalid value in a CSV record's `fields`."""
    return array_compact(
        array(
            *(
                F.expr(_rule_violation_sql(field, expr))
                for field, expr in csv_field_exprs(table).items()
            )
        )
    )


def _rule_violation_sql(field: Field, raw_expr: str) -> str:
    conditions = {"required": f"{field.required} AND {raw_expr} = ''"}
    if field.limit:
        conditions["length"] = f"length({raw_expr}) > {field.limit}"
    if field.type is not TEXT and not field.type.lenient:
        conditions["type"] = (
            f"{raw_expr} <> '' AND {field.type.read_sql(raw_expr)} IS NULL"
        )
    cases = (
        f"WHEN {condition} THEN struct('{field.name}' AS column_name, '{rule}' AS rule)"
        for rule, condition in conditions.items()
    )
    return f"CASE {' '.join(cases)} END"


def _is_container(variant_expr: str, raw_expr: str) -> str:
    """Build a SQL test for an object or array. Checking the first character avoids inspecting most variants."""
    return f"(ascii({raw_expr}) IN (ascii('{{'), ascii('[')) AND schema_of_variant({variant_expr}) <> 'STRING')"


def _any_true_sql(conditions: Iterable[str]) -> str:
    """Build a SQL predicate that is true if any condition is true and false otherwise, never null."""
    return f"coalesce({' OR '.join(f'({condition})' for condition in conditions) or 'false'}, false)"
