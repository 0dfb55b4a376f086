"""Count the values in response bodies by JSON path and type.

The traversal runs in Python because Spark's JSON functions expand one level at a time and limit depth and size.
"""

from __future__ import annotations

import json
import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tallyhouse.ingest.bodies import JSON_STRING_PATTERN

_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}
# Matches a closing bracket, or an optional key followed by a scalar value or an opening bracket.
_TOKEN_PATTERN = rf"[\]}}]|(?:({JSON_STRING_PATTERN})\s*:\s*)?([\[{{]|{JSON_STRING_PATTERN}|[^\s,\]}}]+)"

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_paths(bodies: DataFrame) -> DataFrame:
    """Return partial sums of `value_count` by `run_id`, `entity`, `path` and `json_type` for each Arrow batch.

    Each `body` must be a valid JSON object: a list of records under `d` if `is_page` is true, otherwise a single
    record, optionally wrapped in `d`. Paths are relative to the record, e.g. `detailItem[].item.id`. Types are not
    coerced, so a quoted number is a string. If an object has duplicate keys, the last value is used.
    """
    schema = "run_id bigint, entity string, path string, json_type string, value_count bigint"
    return bodies.select("run_id", "entity", "is_page", "body").mapInArrow(
        _count_paths_in_batches, schema
    )


def _count_paths_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[tuple[int, str], Counter] = defaultdict(Counter)
        for row in zip(*batch.columns, strict=True):
            run_id, entity, is_page, body = (value.as_py() for value in row)
            for record in _extract_records(_parse(body), is_page):
                counts[run_id, entity].update(_iter_typed_paths(record))
        rows = [
            {
                "run_id": run_id,
                "entity": entity,
                # Replace unpaired surrogates with a question mark to match Spark's parser.
                "path": path.encode(errors="replace").decode(),
                "json_type": _TYPE_NAMES[value_type],
                "value_count": count,
            }
            for (run_id, entity), path_counts in counts.items()
            for (path, value_type), count in path_counts.items()
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _extract_records(body: dict[str, Any], is_page: bool) -> list[dict[str, Any]]:
    payload = body.get("d")
    if is_page:
        return [element for element in payload if isinstance(element, dict)]
    return [payload if isinstance(payload, dict) else body]


def _iter_typed_paths(record: dict[str, Any]) -> Iterator[tuple[str, type]]:
    stack = list(record.items())
    while stack:
        path, value = stack.pop()
        yield path, type(value)
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]


def _parse(text: str) -> Any:
    """Parse valid JSON of any depth. Numbers become placeholder integers, since only their type matters."""
    try:
        return json.loads(text, parse_int=len, parse_float=len)
    except RecursionError:
        return _parse_deep(text)


def _parse_deep(text: str) -> Any:
    stack: list[Any] = [[]]
    for match in re.finditer(_TOKEN_PATTERN, text):
        key, token = match.groups()
        if token is None:
            stack.pop()
            continue
        value = {} if token == "{" else [] if token == "[" else _parse(token)
        if key:
            stack[-1][_parse(key)] = value
        else:
            stack[-1].append(value)
        if isinstance(value, dict | list):
            stack.append(value)
    return stack[0][0]
