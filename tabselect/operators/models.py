"""Fitted classifiers that score plain numeric columns and can be saved and loaded.

Linear and naive Bayes models hold a list of weights and score with SQL expressions. Tree models wrap MLlib.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import classification
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, expr

from tabselect.functions.columns import array_of, linear_combination, literal, quoted
from tabselect.functions.execution import add_codegen_barrier, with_pushdown_barrier
from tabselect.sources import files

VECTOR_COLUMN = "_features"

_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class Model(ABC):
    """Base class for classifiers. Values of ``features`` must be finite and, for naive Bayes, non-negative."""

    features: Sequence[str]

    @property
    @abstractmethod
    def threshold(self) -> float:
        """The decision threshold: scores above it predict class 1."""

    @abstractmethod
    def with_score(self, df: DataFrame, output: str, raw: bool = False) -> DataFrame:
        """Add a score column where higher values favor class 1. With ``raw``, use MLlib's class 1 raw prediction."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and ``prediction`` (1.0 or 0.0) columns to a batch or streaming DataFrame."""
        scored_df = self.with_score(df, "score").withColumn(
            "score", with_pushdown_barrier(col("score"))
        )
        return scored_df.withColumn(
            "prediction", (col("score") > self.threshold).cast("double")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory that ``load_model`` can read."""
        files.write_json(
            spark,
            files.join(path, _METADATA_FILE),
            {"kind": type(self).__name__, **self._state(path)},
        )

    def _state(self, path: str) -> dict:
        return asdict(self)

    @classmethod
    def _restore(cls, path: str, state: dict) -> Model:
        return cls(**state)


@dataclass(frozen=True)
class LinearModel(Model):
    """A linear classifier. If ``logistic``, the margin is the log-odds and the score is the probability."""

    weights: Sequence[float]
    intercept: float
    logistic: bool

    @property
    def threshold(self) -> float:
        return 0.5 if self.logistic else 0.0

    def with_score(self, df: DataFrame, output: str, raw: bool = False) -> DataFrame:
        margin = linear_combination(self.features, self.weights, self.intercept)
        return df.withColumn(
            output, 1 / (1 + exp(-margin)) if self.logistic and not raw else margin
        )


@dataclass(frozen=True)
class NaiveBayesModel(Model):
    """Multinomial naive Bayes. The score is the log-odds, because the probabilities usually saturate at 0 or 1."""

    log_priors: Sequence[float]
    log_weights: Sequence[Sequence[float]]

    @classmethod
    def from_sums(
        cls,
        features: Sequence[str],
        rows: Sequence[int],
        feature_sums: Sequence[Sequence[float]],
        smoothing: float = 1.0,
    ) -> NaiveBayesModel:
        """Build a model from the row counts and per-feature sums of classes 0 and 1."""

        def compute_log_probs(counts: Sequence[float]) -> list[float]:
            total = math.fsum(counts) + smoothing * len(counts)
            return [math.log((count + smoothing) / total) for count in counts]

        return cls(
            features,
            compute_log_probs(rows),
            [compute_log_probs(class_sums) for class_sums in feature_sums],
        )

    @property
    def threshold(self) -> float:
        return 0.0

    def with_score(self, df: DataFrame, output: str, raw: bool = False) -> DataFrame:
        if raw:
            return df.withColumn(
                output,
                linear_combination(
                    self.features, self.log_weights[1], self.log_priors[1]
                ),
            )
        weights = [positive - negative for negative, positive in zip(*self.log_weights)]
        return df.withColumn(
            output,
            linear_combination(
                self.features, weights, self.log_priors[1] - self.log_priors[0]
            ),
        )


@dataclass(frozen=True)
class TreeModel(Model):
    """A decision tree, random forest or gradient-boosted trees model. The score is the probability of class 1."""

    trees: classification.ProbabilisticClassificationModel

    @property
    def threshold(self) -> float:
        return 0.5

    def with_score(self, df: DataFrame, output: str, raw: bool = False) -> DataFrame:
        raw_prediction_col = self.trees.getRawPredictionCol()
        probability_col = self.trees.getProbabilityCol()
        score = vector_to_array(col(raw_prediction_col if raw else probability_col))[1]
        scored_df = self.trees.transform(with_vector(df, self.features)).withColumn(
            output, score
        )
        return scored_df.drop(
            VECTOR_COLUMN,
            raw_prediction_col,
            probability_col,
            self.trees.getPredictionCol(),
        )

    def _state(self, path: str) -> dict:
        folder = files.unique_path("", "trees")
        self.trees.save(files.join(path, folder))
        return {
            "features": self.features,
            "learner": type(self.trees).__name__,
            "folder": folder,
        }

    @classmethod
    def _restore(cls, path: str, state: dict) -> Model:
        return cls(
            state["features"],
            getattr(classification, state["learner"]).load(
                files.join(path, state["folder"])
            ),
        )


def as_vector(values: Column, size: int) -> Column:
    """Convert an array column to an MLlib vector.

    Features are not marked as categorical in the metadata, so tree models accept codes of any cardinality.
    """
    return array_to_vector(values).alias(
        VECTOR_COLUMN, metadata={"ml_attr": {"num_attrs": size}}
    )


def with_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the features as an MLlib vector."""
    return df.select("*", as_vector(array_of(features), len(features)))


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether a fully saved model exists at ``path``."""
    return files.exists(spark, files.join(path, _METADATA_FILE))


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``Model.save``."""
    state = files.read_json(spark, files.join(path, _METADATA_FILE))
    model_classes = {
        model_cls.__name__: model_cls
        for model_cls in (LinearModel, NaiveBayesModel, TreeModel)
    }
    return model_classes[state.pop("kind")]._restore(path, state)


def predict_all(
    models: Mapping[str, Model],
    df: DataFrame,
    passthrough_cols: Sequence[str],
    model_col: str = "classifier",
    raw: bool = False,
) -> DataFrame:
    """Score a DataFrame with multiple models in a single scan.

    Returns one row per input row and model, with ``passthrough_cols``, the model name in ``model_col``,
    ``score`` and, unless ``raw`` is set, ``prediction``.
    """
    df, stack_args = add_codegen_barrier(df), []
    for i, (model_name, model) in enumerate(models.items()):
        score_col = f"_score{i}"
        df = model.with_score(df, score_col, raw)
        stack_args.append(
            f"{literal(model_name)}, {score_col}, {literal(model.threshold)}"
        )
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS ({quoted(model_col)}, score, _threshold)"
    scores_df = df.selectExpr(*map(quoted, passthrough_cols), stack_expr)
    if not raw:
        scores_df = scores_df.withColumn(
            "prediction", expr("double(score > _threshold)")
        )
    return scores_df.drop("_threshold")
