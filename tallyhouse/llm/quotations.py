"""Reconstruct conversations from email and forum threads by linking each quote to its source message.

The quote level increases by one for each leading `>`, each enclosing pair of `[quote]` tags, and each preceding
"Original Message" divider. Every line and sentence is normalised and hashed, so a quote still matches after
trimming, rewrapping or case changes. Quoted passages are joined to original passages on these hashes to find each
message's parent. No step requires a whole thread to fit in one task.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby, zip_longest
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    inline,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.storage import keeps_only_result, store
from tallyhouse.llm.words import rebatch_by_size
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.operators.ordered import with_row_number, with_previous_row

_QUOTE_PREFIX = re.compile(r"(?:[ \t]*+>)*+")
# Attribution lines such as "On Monday, Ann wrote:" in English, French, German and Spanish.
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|a écrit|schrieb\b[^:]{0,80}|escribió)\s?:\s*+$", re.IGNORECASE
)
# Divider titles that email clients insert above the quoted message, in the same languages.
_DIVIDER_TITLES = (
    "original message|message d'origine|ursprüngliche nachricht|mensaje original"
)
# Match `>`-prefixed lines and code first so that tags inside them are skipped.
_QUOTE_MARKUP = re.compile(
    r"^[ \t]*+>.*|```(?s:.*?)```|`[^`\n]*+`"
    r"|(?P<opens>\[quote(?:[= ][^\[\]\n]*+)?\])|(?P<closes>\[/quote\][ \t\r]*+\n?)"
    rf"|(?P<divides>^[ \t]*+--++ ?(?:{_DIVIDER_TITLES}) ?--++[ \t\r]*+\n(?:[ \t]*+[\w-]++ ?:.*\n)*+)",
    re.IGNORECASE | re.MULTILINE,
)
_SENTENCE_END = re.compile(r"[.!?]\s|[。！？]")
_WORD = re.compile(r"\w+")
_CODE_FENCE = "```"

_QUOTE = pa.struct({"level": pa.int32(), "passage": pa.int64(), "weight": pa.int32()})
_PARSED = pa.struct(
    {"text": pa.string(), "passages": pa.list_(pa.int64()), "quotes": pa.list_(_QUOTE)}
)


def link_conversations(messages: DataFrame) -> DataFrame:
    """Return one row per (`thread_id`, `message_id`, `role`, `text`) message with its position in a conversation.

    Message ids must increase over time. A passage's source is the first message in the thread that contains it
    unquoted. A quote level's source is the earlier message that matches most of its text, with ties going to the
    later message. The source of the outermost matched level becomes `parent_id`. A message with no matched quotes
    has its parent inferred from nested quotes in other messages, or otherwise starts a new conversation.

    `conversation_id` is the id of the root message, and `depth` is the distance from it. `turn` is the zero-based
    pre-order position: each message is followed by its replies, oldest first. `text` has quotes and attribution
    lines removed; fenced code and unpaired tags are not treated as quotes. `quote_levels` and `linked_levels` count
    the quote levels detected and those linked to a source.

    Null text stays null, and text containing only quotes becomes empty. Null thread ids form one thread. Null
    message ids sort last, rows with the same id are ordered by content hash, and duplicate rows remain separate
    messages. Other columns are ignored.
    """
    parsed = _parse_messages(messages)
    sources = store(_find_quote_sources(parsed))
    parents = store(_resolve_parents(sources))
    id_lookup = parsed.select("number", "message_id")
    reply_positions = (
        _compute_reply_order(parents)
        .join(id_lookup.toDF("root", "root_id"), "root")
        .join(parents.join(id_lookup.toDF("parent", "parent_id"), "parent"), "number")
    )
    return (
        parsed.join(reply_positions, "number", "left")
        .join(sources, "number", "left")
        .selectExpr(
            "thread_id",
            "if(root IS NULL, message_id, root_id) AS conversation_id",
            "zeroifnull(turn) AS turn",
            "zeroifnull(depth) AS depth",
            "message_id",
            "parent_id",
            "role",
            "text",
            "quote_levels",
            "zeroifnull(array_size(sources)) AS linked_levels",
        )
    )


def split_quotes(text: str) -> list[tuple[int, list[str]]]:
    """Split text into (quote level, lines) blocks, stripping quote markers and attribution lines."""
    blocks = [
        (outer_level + prefix_level + inner_level, part.split("\n"))
        for outer_level, segment in _split_quoted_segments(text)
        for prefix_level, lines in groupby(
            _iter_lines_with_quote_level(segment), itemgetter(0)
        )
        for inner_level, part in _split_quoted_segments(
            "\n".join(line for _, line in lines)
        )
    ]
    for (level, lines), (next_level, _) in zip_longest(
        blocks, blocks[1:], fillvalue=(0, [])
    ):
        if next_level > level:
            while lines and not lines[-1].strip():
                lines.pop()
            if lines and _ATTRIBUTION.search(lines[-1]):
                lines.pop()
    return blocks


def _split_quoted_segments(text: str) -> Iterator[tuple[int, str]]:
    """Split text on paired quote tags and dividers, yielding (nesting depth, segment) pairs."""
    open_tags, boundaries = [], []
    for match in _QUOTE_MARKUP.finditer(text) if "[/" in text or "--" in text else ():
        if match["divides"] and not open_tags:
            boundaries.append((*match.span(), 1))
        elif match["opens"]:
            open_tags.append(match.span())
        elif match["closes"] and open_tags:
            boundaries += [(*open_tags.pop(), 1), (*match.span(), -1)]
    offset = depth = 0
    for start, end, depth_delta in sorted(boundaries):
        yield depth, text[offset:start]
        offset, depth = end, depth + depth_delta
    yield depth, text[offset:]


def _iter_lines_with_quote_level(text: str) -> Iterator[tuple[int, str]]:
    in_code = False
    for line in text.split("\n"):
        in_code ^= (
            line.lstrip().startswith(_CODE_FENCE) and line.count(_CODE_FENCE) == 1
        )
        prefix = "" if in_code else _QUOTE_PREFIX.match(line)[0]
        yield prefix.count(">"), line[len(prefix) :]


def _hash_passages(lines: list[str]) -> dict[int, int]:
    """Normalise each line and sentence to case-folded words and return a mapping of hash to length."""
    block = unicodedata.normalize("NFKC", "\n".join(lines)).casefold()
    passages = (
        " ".join(_WORD.findall(passage))
        for passage in {*block.split("\n"), *_SENTENCE_END.split(block)}
    )
    return {
        xxh3_64_intdigest(passage.encode()) - 2**63: len(passage)
        for passage in passages
        if passage
    }


def _parse(text: str | None) -> dict:
    unquoted_lines, passages, quotes = [], {}, set()
    for level, lines in split_quotes(text or ""):
        if level:
            quotes.update(
                (level, *passage) for passage in _hash_passages(lines).items()
            )
        else:
            unquoted_lines += lines
            passages |= _hash_passages(lines)
    unquoted_text = None if text is None else "\n".join(unquoted_lines).strip("\r\n")
    return {"text": unquoted_text, "passages": list(passages), "quotes": list(quotes)}


@keeps_only_result
def _parse_messages(messages: DataFrame) -> DataFrame:
    """Assign each message a chronological `number` and extract its unquoted `text` and `passages`, plus `quotes`."""

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            parts = pa.array(
                [_parse(text) for text in batch["text"].to_pylist()], _PARSED
            )
            yield batch.drop_columns("text").append_column("parts", parts)

    sort_keys = ["thread_id", asc_nulls_last("message_id"), xxhash64("role", "text")]
    numbered = with_row_number(
        messages.select("thread_id", "message_id", "role", "text"), sort_keys, "number"
    )
    base_schema = numbered.drop("text").schema
    parsed = numbered.mapInArrow(
        parse_partition,
        StructType([*base_schema, StructField("parts", from_arrow_type(_PARSED))]),
    )
    parsed = parsed.select(*base_schema.names, "parts.*")
    return parsed.withColumn("quote_levels", size(array_distinct("quotes.level")))


def _find_quote_sources(parsed: DataFrame) -> DataFrame:
    """Return `sources` per message `number`: the `origin` of each matched quote `level`, outermost first."""
    passages = parsed.select(
        "thread_id", "number", explode("passages").alias("passage")
    )
    originals = passages.groupBy("thread_id", "passage").agg(
        F.min("number").alias("origin")
    )
    quotes = parsed.select("thread_id", "number", inline("quotes"))
    return (
        join_aggregate(quotes, originals, ["thread_id", "passage"])
        .where("origin < number")
        .repartition("number")
        .groupBy("number", "level", "origin")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("number", "level")
        .agg(F.max(struct("weight", "origin")).origin.alias("origin"))
        .groupBy("number")
        .agg(sort_array(collect_list(struct("level", "origin"))).alias("sources"))
    )


def _resolve_parents(sources: DataFrame) -> DataFrame:
    """Resolve each reply's `parent`. Its own quotes take precedence over nested quotes in other messages."""
    candidates = sources.select("*", posexplode("sources").alias("hearsay", "source"))
    candidates = candidates.withColumn("quoting", get("sources", col("hearsay") - 1))
    return (
        candidates.where(
            "quoting IS NULL OR (quoting.level + 1 = source.level AND source.origin < quoting.origin)"
        )
        .groupBy(coalesce("quoting.origin", "number").alias("number"))
        .agg(
            max_by("source.origin", struct(-col("hearsay"), "source.origin")).alias(
                "parent"
            )
        )
    )


@keeps_only_result
def _compute_reply_order(parents: DataFrame) -> DataFrame:
    """Compute each reply's `root`, `turn` and `depth` by list ranking on the Euler tours of the reply trees.

    A tour enters a message, visits its replies and exits. Each step points to its predecessor (`before`), and each
    round of pointer jumping doubles the distance covered. The number of rounds is logarithmic in the size of the
    largest conversation. Each step has only one successor, so a message with many replies does not create a hot key.
    """
    siblings = with_previous_row(parents, ["parent"], ["number"], ["number"])
    last_replies = parents.groupBy(col("parent").alias("number")).agg(
        F.max("number").alias("last")
    )
    root_steps = last_replies.join(parents, "number", "left_anti").selectExpr(
        "2 * number AS step",
        "bigint(NULL) AS before",
        "number AS root",
        "0L AS turn",
        "0L AS depth",
    )
    entry_steps = siblings.selectExpr(
        "2 * number", "coalesce(2 * previous.number + 1, 2 * parent)", "NULL", "1", "1"
    )
    exit_steps = parents.join(last_replies, "number", "left").selectExpr(
        "2 * number + 1", "coalesce(2 * last + 1, 2 * number)", "NULL", "0", "-1"
    )

    steps = store(root_steps.union(entry_steps).union(exit_steps))
    resolved_steps = []
    while not steps.where("root IS NULL AND step % 2 = 0").isEmpty():
        all_steps = union_all([steps, *resolved_steps]).alias("known")
        resolved_steps.append(steps.where("root IS NOT NULL"))
        joined = (
            steps.where("root IS NULL")
            .alias("own")
            .join(all_steps, expr("own.before = known.step"))
        )
        steps = store(
            joined.selectExpr(
                "own.step",
                "known.before",
                "known.root",
                "own.turn + known.turn AS turn",
                "own.depth + known.depth AS depth",
            )
        )
    reply_entries = union_all([steps, *resolved_steps]).where(
        "step % 2 = 0 AND turn > 0"
    )
    return reply_entries.selectExpr("step DIV 2 AS number", "root", "turn", "depth")
