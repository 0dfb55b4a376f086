"""Expressions for JSON stored in `variant` columns.

`from_json` parses numbers as floating point and drops a whole array if one element has the wrong type.
A variant keeps decimals exact and allows per-element validation. A path such as `$.item.id` returns null
if a segment is missing or its parent is not an object.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    exists,
    isnotnull,
    isnull,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from tallyhouse.functions.columns import ColumnOrName


def is_object(value: ColumnOrName, path: str = "$") -> Column:
    """Check whether the value at the path is a JSON object; never null."""
    return isnotnull(try_variant_get(value, path, "struct<>"))


def variant_at(value: ColumnOrName, path: str) -> Column:
    """Extract the variant at the path. This copies it, so prefer a more specific path for large values."""
    return try_variant_get(value, path, "variant")


def text_at(value: ColumnOrName, path: str) -> Column:
    """Extract the value at the path as a string; null for a JSON null."""
    return try_variant_get(value, path, "string")


def array_at(value: ColumnOrName, path: str) -> Column:
    """Extract the array at the path, copying its elements; null if the value is not an array."""
    return try_variant_get(value, path, "array<variant>")


def array_shape_at(value: ColumnOrName, path: str) -> Column:
    """Return the array at the path with objects replaced by empty structs and other elements by null."""
    return try_variant_get(value, path, "array<struct<>>")


def non_objects_at(value: ColumnOrName, path: str) -> Column:
    """Return the 1-based `position` and JSON `text` of each non-object array element; null if there are none."""

    def describe_non_object(element: Column, index: Column) -> Column:
        return when(
            ~is_object(element),
            struct((index + 1).alias("position"), to_json(element).alias("text")),
        )

    has_non_objects = exists(array_shape_at(value, path), isnull)
    return when(
        has_non_objects,
        array_compact(transform(array_at(value, path), describe_non_object)),
    )


def texts_at(value: ColumnOrName, paths: Iterable[str]) -> Column:
    """Extract the dotted paths into a nested struct of strings in a single pass over the object."""
    return try_variant_get(
        value, "$", _build_struct_type([path.split(".") for path in paths])
    )


def _build_struct_type(paths: list[list[str]]) -> str:
    children: dict[str, list[list[str]]] = {}
    for key, *rest in paths:
        children.setdefault(key, []).extend([rest] if rest else [])
    fields = (
        f"`{key}`: {_build_struct_type(subpaths) if subpaths else 'string'}"
        for key, subpaths in children.items()
    )
    return f"struct<{', '.join(fields)}>"
