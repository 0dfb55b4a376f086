"""Parse saved response bodies as JSON without precision loss, including those that exceed Spark's parser limits."""

from __future__ import annotations

import json
import re
import sys
from uuid import uuid4

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, try_parse_json, udf, when
from pyspark.sql.types import VariantType, VariantVal
from pyspark.sql.variant_utils import VariantBuilder

from tallyhouse.functions.variants import is_object, text_at
from tallyhouse.operators.frames import with_column_computed_once

# Spark's parser stops after the first value, so each body is wrapped in an array and followed by a sentinel
# to detect trailing content. The sentinel is random so that it cannot collide with body content.
BODY_PATH = "$[0]"
_BODY_END_SENTINEL = uuid4().hex

JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_SMALL_INTEGER_PATTERN = r"(?:0|-?[1-9][0-9]{0,17}+)(?![0-9.eE])"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
# Captures the next unquoted number that the parser might round or reformat, along with the preceding text.
_LOSSY_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|{JSON_STRING_PATTERN}|{_SMALL_INTEGER_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'

# Spark's parser limits string length, key length and nesting (1,000 levels). Shorter bodies cannot hit these limits.
_MIN_OVER_LIMIT_LENGTH = 1990
_MAX_VARIANT_BYTES = 128 << 20
_MAX_NESTING_DEPTH = 100

# Pickle the fallback parser by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Add a `json` variant column with the parsed `body` at `BODY_PATH`; null unless it is exactly one JSON object.

    Numbers with a fraction, an exponent or many digits become strings to preserve their original text. The rare
    body that exceeds Spark's parser limits falls back to a Python parser. A valid body that is still too large
    for a variant fails the job, because treating it as malformed would make a load delete the stored invoice.
    """

    def wrap_with_sentinel(body_expr: str) -> str:
        return f"""concat('[', {body_expr}, ',"{_BODY_END_SENTINEL}"]')"""

    quoted_expr = f"""regexp_replace(body, r'{_LOSSY_NUMBER_PATTERN}', '$1"$2"')"""
    parsed = with_column_computed_once(
        responses, "json", try_parse_json(expr(wrap_with_sentinel(quoted_expr)))
    )
    fallback_input = expr(
        f"if(json IS NULL AND octet_length(body) >= {_MIN_OVER_LIMIT_LENGTH}, {wrap_with_sentinel('body')}, NULL)"
    )
    fallback_json = udf(_parse_beyond_limits, VariantType(), useArrow=True)(
        fallback_input
    )
    is_single_object = is_object("json", BODY_PATH) & (
        text_at("json", "$[1]") == _BODY_END_SENTINEL
    )
    with_fallback = parsed.withColumn("json", coalesce("json", fallback_json))
    return with_fallback.withColumn("json", when(is_single_object, col("json")))


class _WideVariantBuilder(VariantBuilder):
    """Uses the four-byte offsets that the format allows. PySpark's builder is limited to three bytes (16 MB)."""

    def _get_integer_size(self, value: int) -> int:
        return 4


def _parse_beyond_limits(text: str | None) -> VariantVal | None:
    if text is None:
        return None
    try:
        value = _parse_json(_truncate_nesting(text))
    except ValueError:
        return None
    # Replace unpaired surrogates with a question mark to match Spark's parser.
    sanitized_json = (
        json.dumps(value, ensure_ascii=False).encode(errors="replace").decode()
    )
    return VariantVal(*_WideVariantBuilder(_MAX_VARIANT_BYTES).build(sanitized_json))


def _truncate_nesting(text: str) -> str:
    """Validate values nested far deeper than any column, then replace them with `[]` to limit parser recursion."""
    buffer_stack, depth, offset = [[]], 0, 0
    for token in re.finditer(rf"{JSON_STRING_PATTERN}?|[\[\]{{}}]", text):
        if token[0] in ("[", "{"):
            depth += 1
            if depth % _MAX_NESTING_DEPTH == 0:
                buffer_stack[-1].append(text[offset : token.start()])
                buffer_stack.append([])
                offset = token.start()
        elif token[0] in ("]", "}"):
            if depth == 0:
                raise ValueError("a bracket closes nothing")
            if depth % _MAX_NESTING_DEPTH == 0:
                _parse_json("".join([*buffer_stack.pop(), text[offset : token.end()]]))
                buffer_stack[-1].append("[]")
                offset = token.end()
            depth -= 1
    if depth:
        raise ValueError("a bracket stays open")
    return "".join([*buffer_stack[0], text[offset:]])


def _parse_json(text: str) -> object:
    """Parse JSON, keeping numbers as strings. `parse_constant=int` rejects NaN and Infinity, which are invalid JSON."""
    return json.loads(text, parse_float=str, parse_int=str, parse_constant=int)
