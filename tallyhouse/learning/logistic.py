"""Logistic regression with the model persisted to a directory between training and scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.frames import create_local_df, union_all
from tallyhouse.sources.scratch import materialize

_PRIOR_WEIGHT = 0.01


@dataclass(frozen=True)
class LogisticClassifier:
    """Binary classifier that predicts the boolean column `outcome` from non-null numeric `features`."""

    outcome: str
    features: Sequence[str]
    penalty: float = 0.01

    def train(self, training_df: DataFrame, model_dir: str) -> None:
        """Fit the model and save it to `model_dir`, which must not exist yet."""
        label = col(self.outcome).cast("double")
        weighted_df = training_df.select(
            *self.features, label.alias("label"), lit(1.0).alias("weight")
        )
        # A weak 50/50 prior keeps the fit well-defined when the training data is empty or has only one class.
        prior_df = create_local_df(
            training_df.sparkSession,
            [(0.0, _PRIOR_WEIGHT), (1.0, _PRIOR_WEIGHT)],
            "label double, weight double",
        )
        augmented_df = materialize(union_all([weighted_df, prior_df]).fillna(0))
        estimator = LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=self.penalty,
            maxIter=50,
            tol=1e-5,
        )
        estimator.fit(self._assembled(augmented_df)).save(model_dir)

    def score(self, df: DataFrame, model_dir: str, output_col: str) -> DataFrame:
        """Load the saved model and add each row's positive-class probability as `output_col`."""
        predictions = LogisticRegressionModel.load(model_dir).transform(
            self._assembled(df)
        )
        return predictions.select(
            *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
        )

    def _assembled(self, df: DataFrame) -> DataFrame:
        return VectorAssembler(
            inputCols=list(self.features), outputCol="features"
        ).transform(df)
