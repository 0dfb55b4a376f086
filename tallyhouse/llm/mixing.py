"""Sample a corpus to joint source, language and topic targets using iterative proportional fitting (raking).

Token counts are aggregated per cell, a combination of margin values. Raking rescales the cell weights to fit
each margin in turn until convergence. A cell's weight, capped at 1, is the sampling probability of its
documents, so the expected token counts meet every target without oversampling any document.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.llm.documents import semi_join_by_key, seeded_uniform
from tallyhouse.llm.storage import keeps_only_result, store
from tallyhouse.llm.topics import describe_documents
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_aggregate

# Rake in memory up to this many cells. Larger inputs use distributed joins, which give the same result.
MAX_LOCAL_CELLS = 200_000

_TOLERANCE = 1e-3
# Keeps the weights finite when targets conflict.
_MAX_WEIGHT = 1e9

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Margin:
    """The target marginal distribution of one column.

    If `weights` is given, shares are proportional to the weights, and unlisted values get a zero share. Otherwise
    shares are proportional to each value's token count raised to `exponent`: 1 preserves the natural
    distribution, and 0 makes it uniform.
    """

    column: str
    weights: Mapping[Any, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if self.exponent < 0 or any(
            weight < 0 for weight in (self.weights or {}).values()
        ):
            raise ValueError("weights and exponents must not be negative")

    def weight(self, value: Column, tokens: Column) -> Column:
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        cases = (
            when(value.eqNullSafe(name), float(weight))
            for name, weight in self.weights.items()
        )
        return coalesce(*cases, lit(0.0))


# Downweight large sources, languages and topics relative to small ones while preserving their rank order.
TEMPERED_MARGINS = (
    Margin("source", exponent=0.5),
    Margin("lang", exponent=0.7),
    Margin("topic", exponent=0.5),
)


def sample_mixture(
    described: DataFrame,
    margins: Sequence[Margin] = TEMPERED_MARGINS,
    token_share: float = 0.6,
    seed: int = 0,
) -> DataFrame:
    """Add a sampling `probability` and a `sampled` flag to rows with `key`, `n_tokens` and the margin columns.

    The random draw depends only on the key and seed, so duplicate rows get the same result. Null is treated as
    a regular margin value, and null token counts as 0. Existing `probability` and `sampled` columns are replaced.
    """
    rows = described.drop("probability", "sampled")
    cells = fit_probabilities(rows, margins, token_share).select("cell", "probability")
    joined = rows.select(struct("*").alias("row"), _cell_key(margins)).join(
        cells, "cell"
    )
    is_sampled = seeded_uniform(seed, "mixture", "row.key") < col("probability")
    return joined.select("row.*", "probability", is_sampled.alias("sampled"))


def mix_documents(
    documents: DataFrame,
    margins: Sequence[Margin] = TEMPERED_MARGINS,
    token_share: float = 0.6,
    seed: int = 0,
) -> DataFrame:
    """Sample documents using the token counts and topics from `describe_documents`, preserving all columns."""
    mixture = sample_mixture(
        describe_documents(documents, seed=seed), margins, token_share, seed
    )
    return filter_sampled_documents(documents, mixture)


def filter_sampled_documents(documents: DataFrame, mixture: DataFrame) -> DataFrame:
    """Return the documents flagged as sampled in a `sample_mixture` result, preserving all columns."""
    return semi_join_by_key(
        documents, store(mixture.filter("sampled").select("key").distinct())
    )


def compute_mixture_shares(
    mixture: DataFrame, margins: Sequence[Margin] = TEMPERED_MARGINS
) -> DataFrame:
    """Compute the token shares for each `margin` and `value` in a `sample_mixture` result.

    `natural_share` is the share in the corpus, `planned_share` is the expected share under the probabilities,
    and `sampled_share` is the share in the actual sample. A share is null if its token total is zero.
    """
    tokens = zeroifnull("n_tokens")
    weights = {
        "natural": lit(1),
        "planned": col("probability"),
        "sampled": col("sampled").cast("int"),
    }
    cells = store(
        mixture.groupBy(_cell_key(margins)).agg(
            *(F.sum(tokens * weights[name]).alias(name) for name in weights)
        )
    )
    totals = cells.agg(*(F.sum(name).alias(name) for name in weights)).first()
    shares = [
        try_divide(F.sum(name), lit(totals[name])).alias(f"{name}_share")
        for name in weights
    ]
    return union_all(
        cells.groupBy(
            lit(column).alias("margin"),
            col("cell")[column].cast("string").alias("value"),
        ).agg(*shares)
        for column in (margin.column for margin in margins)
    )


@keeps_only_result
def fit_probabilities(
    described: DataFrame,
    margins: Sequence[Margin],
    token_share: float,
    max_sweeps: int = 100,
    max_local_cells: int = MAX_LOCAL_CELLS,
) -> DataFrame:
    """Fit sampling probabilities that select `token_share` of all tokens while matching the margins.

    Returns each `cell` with its `tokens` and `probability`. A value with fewer tokens than its target is included
    in full, and the shortfall is redistributed to the other values. If the margins conflict, raking stops after
    `max_sweeps` with a warning, and the result fits the last margin most closely.
    """
    if not margins or not 0 < token_share <= 1 or max_sweeps < 1:
        raise ValueError(
            "give at least one margin and one sweep, and a token share above 0 and up to 1"
        )
    tokens = zeroifnull(F.sum("n_tokens")).cast("double").alias("tokens")
    cells = store(described.groupBy(_cell_key(margins)).agg(tokens))
    num_cells, total_tokens = cells.agg(count("*"), zeroifnull(F.sum("tokens"))).first()

    problem = cells
    for axis, margin in enumerate(margins):
        value = col("cell")[margin.column].alias("value")
        targets = _targets(
            cells.groupBy(value).agg(F.sum("tokens").alias("tokens")),
            margin,
            token_share * total_tokens,
        )
        problem = join_aggregate(problem.select("*", value), targets, ["value"])
        problem = problem.withColumnsRenamed(
            {"value": f"value_{axis}", "target": f"target_{axis}"}
        )
    problem = problem.withColumn("weight", lit(float(token_share)))

    rake = _rake_in_memory if num_cells <= max_local_cells else _rake_by_joins
    fitted, max_error = rake(problem, len(margins), max_sweeps)
    if max_error > _TOLERANCE:
        _log.warning(
            "after %d sweeps, a target is still missed by %.2f%%",
            max_sweeps,
            100 * max_error,
        )
    return fitted.select(
        "cell", "tokens", least("weight", lit(1.0)).alias("probability")
    )


def _cell_key(margins: Sequence[Margin]) -> Column:
    return struct(*(margin.column for margin in margins)).alias("cell")


def _targets(values: DataFrame, margin: Margin, budget: float) -> DataFrame:
    """Allocate the token budget by weight, capping each value at its token count and redistributing the excess."""
    values = values.withColumn("share", margin.weight(col("value"), col("tokens")))
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = col("tokens") <= scale * col("share")
        num_capped, capped_tokens, uncapped_weight = values.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("tokens"))),
            F.sum(when(~is_capped, col("share"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return values.select(
                "value", least("tokens", scale * col("share")).alias("target")
            )
        scale = max(scale, (budget - (capped_tokens or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def _rake_in_memory(
    problem: DataFrame, axes: int, max_sweeps: int
) -> tuple[DataFrame, float]:
    cells = problem.toArrow()
    tokens = cells["tokens"].to_numpy()
    weight = cells["weight"].to_numpy()
    groups = [
        cells[f"value_{axis}"].combine_chunks().dictionary_encode("encode").indices
        for axis in range(axes)
    ]
    for _ in range(max_sweeps):
        max_error = 0.0
        for axis, group in enumerate(map(np.asarray, groups)):
            expected = np.bincount(group, tokens * np.minimum(weight, 1))[group]
            factor = cells[f"target_{axis}"].to_numpy() / np.where(
                expected > 0, expected, np.inf
            )
            max_error = np.abs(factor - 1).max(initial=max_error, where=expected > 0)
            weight = np.minimum(weight * factor, _MAX_WEIGHT)
        if max_error <= _TOLERANCE:
            break
    fitted = cells.select(["cell", "tokens"]).append_column("weight", pa.array(weight))
    return problem.sparkSession.createDataFrame(fitted), max_error


def _rake_by_joins(
    problem: DataFrame, axes: int, max_sweeps: int
) -> tuple[DataFrame, float]:
    for _ in range(max_sweeps):
        problem = problem.withColumn("misfit", lit(0.0))
        for axis in range(axes):
            sums = problem.groupBy(f"value_{axis}").agg(
                expr("sum(tokens * least(weight, 1))").alias("expected")
            )
            factor = try_divide(f"target_{axis}", "expected")
            updates = {
                "misfit": greatest("misfit", F.abs(factor - 1)),
                "weight": least(col("weight") * zeroifnull(factor), lit(_MAX_WEIGHT)),
            }
            problem = store(
                join_aggregate(problem, sums, [f"value_{axis}"])
                .withColumns(updates)
                .drop("expected")
            )
        max_error = problem.agg(zeroifnull(F.max("misfit"))).first()[0]
        if max_error <= _TOLERANCE:
            break
    return problem, max_error
