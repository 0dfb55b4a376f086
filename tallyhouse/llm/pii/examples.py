"""Synthetic training data for bootstrapping a PII model when no annotated texts are available.

Synthetic PII and similar-looking non-PII codes are inserted into short corpus passages, with and without
context keywords. Real annotations produce a better model when available.
"""

from __future__ import annotations

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    replace,
    sequence,
    split,
    substr,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import let
from tallyhouse.llm.documents import seeded_uniform
from tallyhouse.llm.pii.candidates import passes_luhn, passes_mod_97

# Alphabet for each mask placeholder. `!` marks a Luhn check digit, and `!!` marks IBAN check digits.
_ALPHABETS = {
    "#": digits,
    "~": "12345",
    "?": ascii_lowercase,
    "^": ascii_uppercase + digits,
    "%": digits + "abcdef",
    "*": ascii_letters + digits,
}

# Each template is (PII kind or None for negative examples, context prefixes, value masks).
_TEMPLATES = (
    (
        "email",
        ("", "mail: ", "write to "),
        ("?????? [at] ????? [dot] org", "????.????(at)??????.com"),
    ),
    (
        "ip",
        ("", "client ", "IP: "),
        ("2001:db8:%%%%:%%:%%%%:%%%:%%%%:%%%%", "fe80::%%%%:%%%%:%%", "2001:db8::%%%"),
    ),
    (
        "card",
        ("", "card ", "Visa: "),
        ("4###.####.####.###!", "5### #### #### ###!", "4##############!"),
    ),
    ("card", ("card ", "card number: "), ("4### #### #### ####", "5###############")),
    (
        "phone",
        ("", "call ", "Tel: "),
        ("(~##) ###-####", "~##-###-####", "~##.###.####", "0~ ## ## ## ##"),
    ),
    (
        "phone",
        ("phone ", "Telefon: ", "call me on "),
        ("0~# #######", "~#########", "0~##/######", "~##-####"),
    ),
    ("national_id", ("", "SSN ", "SSN: "), ("~##-~#-###~",)),
    ("national_id", ("SSN: ", "social security number "), ("~########", "~## ## ####")),
    (
        "iban",
        ("", "IBAN: ", "account "),
        ("DE!! #### #### #### #### ##", "GB!!BANK##############", "NO!!###########"),
    ),
    (
        "secret",
        ("", "key=", 'token: "'),
        ("AKIA" + "^" * 16, "ghp_" + "*" * 35 + "#", "sk-#" + "*" * 31),
    ),
    (
        "secret",
        ('token = "', "api_key=", "password: ", "Bearer "),
        ("%" * 32, "%" * 40, "?#" + "*" * 14, "#" + "*" * 39),
    ),
    (
        None,
        ("", "order ", "tracking: "),
        ("#" * 9, "#" * 10, "#" * 13, "#" * 16, "#" * 22, "####-####-####-####"),
    ),
    (
        None,
        ("invoice ", "part no. ", "ref: "),
        ("~##-###-####", "~##-~#-###~", "~## ## ####"),
    ),
    (
        None,
        ("", "date: ", "call on "),
        ("20##-0~-1#", "1#.0~.20##", "0~/1#/19##", "19##-20##", "1#:~#:~#"),
    ),
    (
        None,
        ("", "total ", "$"),
        (
            "~ ### ###",
            "~##.###.###",
            "~#######.##",
            "0.########",
            "## ## ## ## ## ## ## ##",
        ),
    ),
    (
        None,
        ("", "ISBN ", "version "),
        (
            "978-#-###-#####-#",
            "#.##.9###.##",
            "9##.###.#.##",
            "+~.## (#.#)",
            "9##-##-####",
        ),
    ),
    (
        None,
        ("", "commit ", "checksum: "),
        ("%" * 32, "%" * 40, "%" * 64, "%%%%%%%%-%%%%-4%%%-a%%%-%%%%%%%%%%%%"),
    ),
    (
        None,
        ("", "serial ", "see "),
        ("XK##^^^^^^^^^^^^", "????-????????-20##-?????", "????/??????/?????_v#"),
    ),
    (None, ("",), ("?" * 9 + "#" + "?" * 8, "?" * 20 + "##", "?????? (at) ##.##")),
)
_PASSAGE_PATTERN = r"(?<!\p{L})((?:\p{L}{1,30}[,.]? ){3})((?:\p{L}{1,30}[,.]? ){2})"
_NUM_EMPTY_PASSAGES = 8


def generate_synthetic_examples(
    documents: DataFrame, passages: int = 32, seed: int = 0
) -> DataFrame:
    """Generate `text` and ground-truth `spans` by inserting every template into up to `passages` corpus passages.

    Some extra rows have no surrounding passage, so a model can be trained even on an empty corpus.
    """
    sample = documents.select(
        "text", seeded_uniform(seed, "examples", "doc_id", "text").alias("draw")
    )
    # Prefilter so that each partition does not send its own top N texts to the task that applies the limit.
    sample = sample.filter(col("draw") * documents.count() < 4 * passages)
    context_columns = (
        regexp_extract("text", _PASSAGE_PATTERN, group) for group in (1, 2)
    )
    contexts = (
        sample.filter("text IS NOT NULL")
        .orderBy("draw")
        .limit(passages)
        .select("draw", *context_columns)
    )
    empty_contexts = documents.sparkSession.range(
        0, _NUM_EMPTY_PASSAGES, 1, 1
    ).selectExpr("double(id)", "''", "''")

    cases = [
        f"{kind or ''}|{prefix}|{mask}"
        for kind, prefixes, masks in _TEMPLATES
        for prefix in prefixes
        for mask in masks
    ]
    rows = contexts.union(empty_contexts).toDF("draw", "before", "after")
    rows = rows.withColumn("case", explode(split(lit("\n".join(cases)), "\n")))
    kind, prefix, mask = (split("case", r"\|")[index] for index in range(3))
    value = let(
        _fill_mask(mask, xxhash64(lit(seed), "draw", "case")), _with_check_digits
    )
    rows = rows.select(
        kind.alias("kind"),
        concat("before", prefix).alias("before"),
        value.alias("value"),
        "after",
    )
    span = "named_struct('kind', kind, 'start', length(before), 'end', length(before) + length(value))"
    return rows.selectExpr(
        "concat(before, value, if(endswith(before, '\"'), '\" ', ' '), after) AS text",
        f"if(kind = '', array(), array({span})) AS spans",
    )


def _fill_mask(mask: Column, seed: Column) -> Column:
    alphabets = create_map(
        *(lit(part) for entry in _ALPHABETS.items() for part in entry)
    )

    def sample_char(symbol: Column, index: Column) -> Column:
        choices = coalesce(alphabets[symbol], symbol)
        return substr(choices, 1 + pmod(xxhash64(seed, index), length(choices)), lit(1))

    return array_join(transform(split(mask, ""), sample_char), "")


def _with_check_digits(value: Column) -> Column:
    def enumerate_completions(width: int) -> Column:
        numbers = sequence(lit(0), lit(10**width - 1)).cast("array<string>")
        return transform(
            numbers,
            lambda number: replace(value, lit("!" * width), lpad(number, width, "0")),
        )

    return (
        when(value.contains("!!"), F.filter(enumerate_completions(2), passes_mod_97)[0])
        .when(value.contains("!"), F.filter(enumerate_completions(1), passes_luhn)[0])
        .otherwise(value)
    )
