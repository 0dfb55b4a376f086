"""Gradient-boosted tree classifier for PII candidates, calibrated on held-out texts and exported as SQL."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, inline_outer, struct

from tallyhouse.llm.documents import seeded_uniform
from tallyhouse.llm.pii.candidates import FEATURES, PII_KINDS, generate_candidates
from tallyhouse.llm.storage import store
from tallyhouse.sources.scratch import scratch_scope

MAX_TRAINING_TEXTS = 20_000

_HOLDOUT_FRACTION = 0.3
_TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class SpanModel:
    """A trained classifier for candidate PII spans.

    `probability` is a SQL expression over a struct named `candidate`, and `thresholds` maps each kind to the
    minimum probability for redaction. Both are plain values, so a model can be serialized to JSON and reviewed.
    """

    probability: str
    thresholds: dict[str, float]

    @property
    def accepts(self) -> str:
        cases = " ".join(
            f"WHEN '{kind}' THEN {threshold}"
            for kind, threshold in self.thresholds.items()
        )
        return f"{self.probability} >= CASE candidate.kind {cases} END"


def train_span_model(
    labelled: DataFrame,
    max_texts: int = MAX_TRAINING_TEXTS,
    num_trees: int = 12,
    max_depth: int = 5,
    false_negative_cost: float = 2.0,
    seed: int = 0,
) -> SpanModel:
    """Fit a model on at most `max_texts` rows of `text` and `spans`, an array of (`kind`, `start`, `end`).

    A candidate is labelled positive if it lies within a span of the same kind. The trees are trained on 70% of
    the texts. The rest are used to calibrate scores into probabilities with logistic regression and to select the
    minimum-cost threshold for each kind, where a false negative costs `false_negative_cost` false positives.
    """
    spark = labelled.sparkSession
    sample = (
        labelled.select("text", "spans")
        .orderBy(seeded_uniform(seed, "training", "text"))
        .limit(max_texts)
    )
    candidates = sample.repartition(spark.sparkContext.defaultParallelism).select(
        "spans",
        (seeded_uniform(seed, "held out", "text") < _HOLDOUT_FRACTION).alias(
            "held_out"
        ),
        inline_outer(generate_candidates(col("text"))),
    )
    is_positive = expr(
        "exists(spans, span -> span.kind = kind AND span.start <= start AND end <= span.end) IS TRUE"
    )
    # Aggregate candidates with identical features into one weighted row, and sort so training is reproducible.
    grouped = candidates.filter("NOT certain").groupBy(
        "held_out",
        is_positive.cast("double").alias("label"),
        struct("kind", *FEATURES).alias("candidate"),
    )
    with scratch_scope(spark):
        examples = store(
            grouped.count()
            .repartition(1)
            .sortWithinPartitions("held_out", "label", "candidate")
        )
        if examples.select("held_out", "label").distinct().count() < 4:
            raise ValueError(
                "too few texts: training and calibration each need true and false candidates"
            )
        features = array_to_vector(
            array(*(col("candidate")[name].cast("double") for name in FEATURES))
        )
        booster = GBTClassifier(
            maxIter=num_trees,
            maxDepth=max_depth,
            stepSize=0.3,
            weightCol="count",
            seed=seed,
        )
        score_sql = _model_to_sql(
            booster.fit(
                examples.filter("NOT held_out").withColumn("features", features)
            )
        )

        held_out = store(
            examples.filter("held_out").selectExpr(
                "candidate.kind", "label", "count", f"{score_sql} AS score"
            )
        )
        calibrator = LogisticRegression(weightCol="count", regParam=1e-3, maxIter=20)
        calibrator = calibrator.fit(
            held_out.withColumn("features", array_to_vector(array("score")))
        )
        sigmoid_template = f"1 / (1 + exp(-({float(calibrator.coefficients[0])}D * ({{}}) + {calibrator.intercept}D)))"
        percent = floor(100 * expr(sigmoid_template.format("score"))).alias("percent")
        histogram = (
            held_out.groupBy("kind", "label", percent)
            .agg(F.sum("count").alias("candidates"))
            .collect()
        )
    thresholds = {
        kind: _select_min_cost_threshold(
            [row for row in histogram if row.kind == kind], false_negative_cost
        )
        for kind in PII_KINDS
    }
    return SpanModel(sigmoid_template.format(score_sql), thresholds)


def _select_min_cost_threshold(
    histogram: Sequence[Row], false_negative_cost: float
) -> float:
    """Return the minimum-cost threshold, breaking ties by distance to the optimum for a perfectly calibrated model."""

    def cost(percent: int) -> tuple[float, float]:
        false_negatives = sum(
            row.candidates for row in histogram if row.label and row.percent < percent
        )
        false_positives = sum(
            row.candidates
            for row in histogram
            if not row.label and row.percent >= percent
        )
        return false_negative_cost * false_negatives + false_positives, abs(
            percent - 100 / (1 + false_negative_cost)
        )

    return min(range(1, 100), key=cost) / 100


def _model_to_sql(model: GBTClassificationModel) -> str:
    """Convert the trees to a weighted sum of nested SQL conditionals, so that scoring does not require MLlib."""

    def node_to_sql(lines: Iterator[str]) -> str:
        line = next(lines)
        if split := _TREE_SPLIT_PATTERN.fullmatch(line):
            return f"if(candidate.{FEATURES[int(split[1])]} <= {split[2]}D, {node_to_sql(lines)}, {node_to_sql(lines)})"
        return f"{float(line.removeprefix('Predict: '))}D"

    tree_dumps = (
        re.findall(r"(?:If|Predict:) .*", tree.toDebugString) for tree in model.trees
    )
    weighted_trees = zip(model.treeWeights, tree_dumps, strict=True)
    return " + ".join(
        f"{weight}D * {node_to_sql(iter(tree_dump))}"
        for weight, tree_dump in weighted_trees
    )
