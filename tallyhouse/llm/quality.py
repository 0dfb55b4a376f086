"""Quality rules as a ledger: measure each text once, then decide and compare policies on the stored bits.

Reading the texts is the costly part. The ledger keeps a dozen counts and one bit per failed rule, so another
policy, or the question what a rule is worth, never needs the texts again. All of it is built-in expressions,
and the ledger needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    bit_and,
    bit_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    greatest,
    inline,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tallyhouse.llm.arrays import let, drop_first
from tallyhouse.llm.storage import store

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_REPEAT_WINDOW = 3


class QualityRule(NamedTuple):
    name: str
    fails: Callable[[Column], Column]


# A rule's place is its bit in stored ledgers. Add rules at the end, and a changed limit as a new rule.
RULES = (
    QualityRule("too_short", lambda text: text.n_words < 50),
    QualityRule(
        "repeated_phrases", lambda text: 100 * text.n_repeat_words > 50 * text.n_words
    ),
    QualityRule(
        "odd_word_length",
        lambda text: ~text.word_chars.between(2 * text.n_words, 12 * text.n_words),
    ),
    QualityRule("many_symbols", lambda text: 100 * text.n_symbols > 10 * text.n_words),
    QualityRule(
        "repeated_lines", lambda text: 100 * text.n_dup_lines > 50 * text.n_lines
    ),
    QualityRule(
        "few_letters", lambda text: 100 * text.n_letters < 60 * text.word_chars
    ),
    QualityRule("shouting", lambda text: 100 * text.n_capitals > 40 * text.n_letters),
    QualityRule(
        "bullet_list", lambda text: 100 * text.n_bullet_lines > 90 * text.n_lines
    ),
    QualityRule(
        "cut_off_lines", lambda text: 100 * text.n_ellipsis_lines > 30 * text.n_lines
    ),
    QualityRule(
        "broken_encoding", lambda text: 100 * text.n_broken_chars > text.word_chars
    ),
)
RULE_BITS = {rule.name: 1 << place for place, rule in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A named set of rules. It rejects a document that fails any of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy("base-1", ("too_short", "repeated_phrases"))
PROSE_POLICY = QualityPolicy(
    "prose-1",
    (
        *BASE_POLICY.rules,
        "odd_word_length",
        "many_symbols",
        "repeated_lines",
        "few_letters",
        "shouting",
        "bullet_list",
        "cut_off_lines",
        "broken_encoding",
    ),
)


def write_quality_metrics(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Store and return, per input row, `doc_id`, the measurements and `failure_bits`.

    Words are what lies between ASCII white space, and lines count if they have a word. A null or empty text
    measures 0 throughout and is too short. Texts of any length are measured whole. Null and repeated ids
    pass through, and other columns are ignored. `folder` must be new; the default is a scratch folder.
    """
    entry = let(
        _compute_text_metrics(col("text")),
        lambda text: text.withField("failure_bits", _failure_bits(text)),
    )
    return store(documents.select("doc_id", inline(array(entry))), folder)


def apply_policy(ledger: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """Add `policy`, its verdict `kept`, and the `reasons` for a rejection as comma-joined rule names."""
    bits = col("failure_bits")
    failed = (
        when(bits.bitwiseAND(RULE_BITS[name]) != 0, name) for name in policy.rules
    )
    return ledger.withColumns(
        {
            "policy": lit(policy.version),
            "kept": policy.keeps(bits),
            "reasons": concat_ws(",", *failed),
        }
    )


def filter_by_policy(
    documents: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """The rows whose failure bits the policy accepts, with all their columns. This needs no shuffle."""
    return documents.filter(
        policy.keeps(let(_compute_text_metrics(col("text")), _failure_bits))
    )


def ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = (BASE_POLICY, PROSE_POLICY)
) -> DataFrame:
    """What each rule means to each policy, from the ledger alone. An empty ledger gives no rows.

    `failing` documents fail the rule. `decided` ones, with `decided_words`, fail no other rule of the policy:
    they would come back if an `enforced` rule were lifted, or go if another were enforced. `always_with` and
    `ever_with` are the bits of the rules that all, or any, of the failing documents fail as well.
    """
    patterns = ledger.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    cases = [
        struct(
            lit(policy.version).alias("policy"),
            lit(name).alias("rule"),
            lit(name in policy.rules).alias("enforced"),
            lit(bit).alias("bit"),
            lit(policy.mask & ~bit).alias("other_rules"),
        )
        for policy in policies
        for name, bit in RULE_BITS.items()
    ]
    fails = expr("failure_bits & bit != 0")
    decides = fails & expr("failure_bits & other_rules = 0")
    companions = when(fails, expr("failure_bits ^ bit"))
    return (
        patterns.select("*", inline(array(*cases)))
        .groupBy("policy", "rule", "enforced")
        .agg(
            F.sum(when(fails, col("documents")).otherwise(0)).alias("failing"),
            F.sum(when(decides, col("documents")).otherwise(0)).alias("decided"),
            F.sum(when(decides, col("words")).otherwise(0)).alias("decided_words"),
            zeroifnull(bit_and(companions)).alias("always_with"),
            zeroifnull(bit_or(companions)).alias("ever_with"),
        )
    )


def _failure_bits(measured: Column) -> Column:
    return sum(
        when(rule.fails(measured), RULE_BITS[rule.name]).otherwise(0) for rule in RULES
    ).cast("long")


def _compute_text_metrics(text: Column) -> Column:
    text = coalesce(text, lit(""))

    def counts(parts: Column) -> Column:
        words = parts.words
        lines = parts.lines
        marks = parts.marks
        word_chars = length(array_join(words, ""))
        measured = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": regexp_count(marks, lit(r"[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_word_ngrams(words), _count_words_in_repeated_ngrams),
            "n_lines": size(lines),
            "n_letters": word_chars - regexp_count(marks, lit(r"\P{Lu}")),
            "n_capitals": regexp_count(marks, lit(r"\p{Lu}")),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: substring(ltrim(line), 1, 1).isin(*"-*•"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
            "n_broken_chars": regexp_count(marks, lit(r"[\p{Cc}�]")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in measured.items())
        )

    # Few characters are neither small letters nor white space, so counting among those `marks` is cheap.
    marks = regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "")
    parts = struct(
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_replace(marks, r"[\p{L}\p{M}&&\P{Lu}]+", "").alias("marks"),
    )
    return let(parts, counts)


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _word_ngrams(words: Column) -> Column:
    windows = words
    for offset in range(1, _REPEAT_WINDOW):
        windows = zip_with(
            windows,
            drop_first(words, offset),
            lambda start, word: concat(start, lit(" "), word),
        )
    return F.slice(windows, 1, greatest(size(words) - (_REPEAT_WINDOW - 1), lit(0)))


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Sorting the windows, each followed by its place, makes equal ones neighbours."""

    def place(entry: Column) -> Column:
        return substring_index(entry, "\n", -1).cast("int")

    def places_if_equal(entry: Column, following: Column) -> Column:
        equal = substring_index(entry, "\n", 1) == substring_index(following, "\n", 1)
        return when(equal, array(place(entry), place(following)))

    entries = transform(
        windows, lambda window, index: concat(window, lit("\n"), index.cast("string"))
    )
    pairs = let(
        sort_array(entries),
        lambda ordered: zip_with(ordered, drop_first(ordered, 1), places_if_equal),
    )
    starts = array_distinct(flatten(array_compact(pairs)))
    covered = flatten(
        transform(starts, lambda start: sequence(start, start + (_REPEAT_WINDOW - 1)))
    )
    return when(
        size(array_distinct(windows)) < size(windows), size(array_distinct(covered))
    ).otherwise(0)
