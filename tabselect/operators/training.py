"""Train the six classifiers on the full training set or with one fold held out."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, expr, lit, xxhash64

from tabselect.concurrency import (
    DEFAULT_PARALLELISM,
    run_once,
    room_to_cache,
    run_concurrently,
)
from tabselect.functions.columns import array_of, column, posexplode_columns, quoted
from tabselect.functions.draws import DEFAULT_SEED
from tabselect.operators.cleaning import sanitize
from tabselect.operators.joins import find_hot_keys
from tabselect.operators.models import (
    VECTOR_COLUMN,
    LinearModel,
    Model,
    NaiveBayesModel,
    TreeModel,
    as_vector,
)
from tabselect.operators.roles import LabelledTable
from tabselect.operators.sampling import with_fold
from tabselect.sources.scratch import checkpoint, scratch_scope

log = logging.getLogger(__name__)

CLASSIFIERS = ("logistic", "tree", "forest", "gbt", "naive_bayes", "svm")
FOLD = "_fold"
TARGET = "_target"
WEIGHT = "_weight"

# MLlib estimators with their default hyperparameters.
_ESTIMATORS = {
    "logistic": partial(LogisticRegression, maxIter=100, regParam=0.0),
    "svm": partial(LinearSVC, maxIter=100, regParam=0.0),
    "tree": partial(DecisionTreeClassifier, maxDepth=5, maxBins=32, impurity="gini"),
    "forest": partial(
        RandomForestClassifier, numTrees=20, maxDepth=5, maxBins=32, impurity="gini"
    ),
    "gbt": partial(GBTClassifier, maxIter=20, stepSize=0.1, maxDepth=5, maxBins=32),
}
_LINEAR = ("logistic", "svm")
_SLOWEST_FIRST = ("gbt", "svm", "logistic", "forest", "tree", "naive_bayes")

# Below these minimum row counts, scheduling overhead exceeds a task's compute time per iteration.
_MIN_ROWS_PER_TREE_TASK = 10_000
_FEWEST_ROWS_PER_LINEAR_TASK = 250_000
_MOST_ROWS_PER_LINEAR_TASK = 1_000_000
_MOST_BYTES_PER_LINEAR_TASK = 256 << 20
_MOST_ROWS_PER_TASK = 250_000

# Estimator cache overhead per row, in bytes, on top of the feature values.
_LINEAR_ROW_BYTES = 16
_TREE_ROW_BYTES = 300
_FEATURE_BYTES = 8

# Trees compute bin boundaries from a sample, so cap the weight of any single row.
_MAX_COPIES_PER_ROW = 32
# These parameters make an estimator sample or count rows, so weights are no longer equivalent to duplicates.
_ROW_WISE_PARAMS = {"subsamplingRate", "minInstancesPerNode"}
_COPIES = "_copies"


@dataclass(frozen=True)
class Candidate:
    """A classifier from ``CLASSIFIERS``, with optional MLlib ``params`` that override the defaults.

    ``weighted`` weights each class by the other class's proportion. By default only logistic regression is weighted.
    """

    classifier: str
    params: Mapping[str, Any] = field(default_factory=dict)
    weighted: bool | None = None

    def __post_init__(self) -> None:
        if self.classifier not in CLASSIFIERS:
            raise ValueError(
                f"the classifier must be one of {', '.join(CLASSIFIERS)}, not {self.classifier}"
            )

    @property
    def uses_weights(self) -> bool:
        return self.classifier == "logistic" if self.weighted is None else self.weighted

    @property
    def needs_every_copy(self) -> bool:
        return self.classifier == "forest" or not _ROW_WISE_PARAMS.isdisjoint(
            self.params
        )


def standard_candidates(
    classifiers: Iterable[str] = CLASSIFIERS,
) -> dict[str, Candidate]:
    """Return candidates with default hyperparameters, keyed by classifier name."""
    return {name: Candidate(name) for name in classifiers}


def prepare_model_input(
    df: DataFrame,
    label: str,
    key: str | None = None,
    features: Iterable[str] | None = None,
) -> LabelledTable:
    """Build the input for any classifier: a 0/1 label and sanitised ``features`` (default: all numeric columns)."""
    table = LabelledTable.of(df, label, key, fill=False)
    features = table.numbers if features is None else tuple(features)
    if not features or not set(features) <= set(table.numbers):
        raise ValueError(
            f"the features must be some of the numeric columns {', '.join(table.numbers)}"
        )
    projected = table.only(features)
    return replace(projected, rows=sanitize(projected.rows, features), numbers=features)


@dataclass(frozen=True)
class _FoldStats:
    """Row counts per (fold, class), and the sum, minimum and maximum per (fold, class, feature)."""

    rows: np.ndarray
    sums: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], label: str, folds: int
    ) -> _FoldStats:
        shape = (folds, 2, len(features))
        counts = np.zeros(shape[:2], np.int64)
        sums = np.zeros(shape)
        mins = np.full(shape, np.inf)
        maxs = np.full(shape, -np.inf)
        values_df = df.select(
            FOLD, column(label).alias(TARGET), posexplode_columns(features)
        )
        stats_df = values_df.groupBy(FOLD, TARGET, "position").agg(
            F.count("*"), F.sum("value"), F.min("value"), F.max("value")
        )
        for fold, target, position, *aggregates in stats_df.collect():
            index = fold, target, position
            counts[fold, target], sums[index], mins[index], maxs[index] = aggregates
        return cls(counts, sums, mins, maxs)

    def without(self, fold: int | None) -> _FoldStats:
        mask = np.arange(len(self.rows)) != fold
        return _FoldStats(
            self.rows[mask], self.sums[mask], self.lowest[mask], self.highest[mask]
        )

    @property
    def class_sizes(self) -> np.ndarray:
        return self.rows.sum(axis=0)

    @property
    def varies(self) -> np.ndarray:
        return self.lowest.min(axis=(0, 1)) < self.highest.max(axis=(0, 1))


class TrainingSet:
    """Training data from ``prepare_model_input``, prepared lazily and reused across fits.

    A single scan computes class counts and each feature's sum and range per fold, which is enough for class
    weights and naive Bayes. The other estimators make hundreds of passes over the data, so they share one
    checkpoint of vectors in which duplicates are merged into weighted rows. On oversampled data this nearly
    halves each pass. Each estimator also caches its own representation, so a fit blocks until memory is available.

    For a ``single_fit`` of a linear model across multiple tasks, the checkpoint does not justify its shuffle: the
    estimator does no sampling and combines partial sums in arbitrary order. It reads the input directly instead.
    """

    def __init__(
        self,
        table: LabelledTable,
        folds: int = 1,
        seed: int = DEFAULT_SEED,
        single_fit: bool = False,
    ):
        self.table = table
        self.folds = folds
        self.seed = seed
        self.single_fit = single_fit
        if folds > 1:
            self.rows = with_fold(table.rows, table.key, folds, seed, FOLD)
        else:
            self.rows = table.rows.withColumn(FOLD, lit(0))
        self._summary = run_once(
            lambda: _FoldStats.of(self.rows, table.numbers, table.label, folds)
        )
        self._vectors = run_once(self._store_vectors)
        self._vectors_per_fold = run_once(
            lambda: self._vectors().groupBy(FOLD).count().collect()
        )
        self._has_vectors = False

    def fit(self, candidate: Candidate, held_out: int | None = None) -> Model:
        """Fit a candidate on all rows, excluding the ``held_out`` fold if one is given."""
        if held_out is not None and self.folds < 2:
            raise ValueError("cross-validation needs at least two folds")
        features = self.table.numbers
        name = candidate.classifier
        stats = self._summary().without(held_out)
        class_sizes = stats.class_sizes
        class_weights = (
            class_sizes[::-1] / max(class_sizes.sum(), 1)
            if candidate.uses_weights
            else np.ones(2)
        )
        if name == "naive_bayes":
            weighted_sums = stats.sums.sum(axis=0) * class_weights[:, None]
            return NaiveBayesModel.from_sums(
                features, class_sizes * class_weights, weighted_sums, **candidate.params
            )
        if not (
            class_sizes.all()
            if name in _LINEAR
            else (class_sizes * class_weights).any()
        ):
            log.warning(
                "the training rows lack a class, so %s gives every row the same score",
                name,
            )
            log_odds = math.log((class_sizes[1] + 1) / (class_sizes[0] + 1))
            return LinearModel(
                features, [0.0] * len(features), log_odds, logistic=name != "svm"
            )

        skip_checkpoint = (
            self.single_fit
            and name in _LINEAR
            and self._size > _FEWEST_ROWS_PER_LINEAR_TASK
        )
        vectors_df = self._every_copy() if skip_checkpoint else self._vectors()
        if held_out is not None:
            vectors_df = vectors_df.where(col(FOLD) != held_out)
        if candidate.needs_every_copy:
            vectors_df = vectors_df.withColumn(
                _COPIES, explode(array_repeat(lit(1), _COPIES))
            )
        vectors_df = vectors_df.withColumn(
            WEIGHT, col(_COPIES) * lit(class_weights.tolist())[col(TARGET)]
        )
        settings = {
            "featuresCol": VECTOR_COLUMN,
            "labelCol": TARGET,
            "weightCol": WEIGHT,
            **candidate.params,
        }
        row_bytes = (
            _LINEAR_ROW_BYTES if name in _LINEAR else _TREE_ROW_BYTES
        ) + _FEATURE_BYTES * len(features)
        num_rows = int(class_sizes.sum())
        if self.folds > 1 and not (skip_checkpoint or candidate.needs_every_copy):
            num_rows = sum(
                count for fold, count in self._vectors_per_fold() if fold != held_out
            )
        with room_to_cache(self.table.spark, num_rows * row_bytes):
            if name in _LINEAR:
                num_partitions = self._linear_tasks(num_rows, row_bytes)
                return self._fit_linear(
                    name, vectors_df.coalesce(num_partitions), settings, stats.varies
                )
            estimator = _ESTIMATORS[name](**{"seed": self.seed, **settings})
            estimator.setRawPredictionCol("_raw").setProbabilityCol(
                "_probability"
            ).setPredictionCol("_prediction")
            return TreeModel(features, estimator.fit(vectors_df))

    def fit_all(
        self,
        candidates: Mapping[str, Candidate],
        held_out: Sequence[int | None],
        parallelism: int = DEFAULT_PARALLELISM,
    ) -> list[dict[str, Model]]:
        """Fit all candidates concurrently and return one name-to-model mapping per ``held_out`` entry."""
        names = sorted(
            candidates, key=lambda name: slowest_first_key(candidates[name].classifier)
        )
        fits = {
            (name, fold): partial(self.fit, candidates[name], fold)
            for name in names
            for fold in held_out
        }
        models = dict(
            zip(fits, run_concurrently(self.table.spark, fits.values(), parallelism))
        )
        return [{name: models[name, fold] for name in candidates} for fold in held_out]

    def fold_rows(self, fold: int, copies: str) -> DataFrame:
        """Return a fold's features and label, with each row's frequency weight in the ``copies`` column.

        Reads the checkpointed vectors if an earlier fit created them, which avoids recomputing fold assignments.
        """
        if not self._has_vectors:
            return self.rows.where(col(FOLD) == fold).withColumn(copies, lit(1))
        df = (
            self._vectors()
            .where(col(FOLD) == fold)
            .withColumn("_values", vector_to_array(col(VECTOR_COLUMN)))
        )
        feature_exprs = (
            f"_values[{i}] AS {quoted(name)}"
            for i, name in enumerate(self.table.numbers)
        )
        label_expr = f"{TARGET} AS {quoted(self.table.label)}"
        return df.selectExpr(
            *feature_exprs, label_expr, FOLD, f"{_COPIES} AS {quoted(copies)}"
        )

    def _linear_tasks(self, rows: int, row_bytes: int) -> int:
        """Return the number of tasks per iteration for fitting a linear model on ``rows`` vectors.

        Launching small tasks and shuffling their partial sums costs more than the iteration itself, but can still
        speed up a fit that runs alone. Concurrent cross-validation fits saturate the cores, so they use large tasks.
        """
        if self.folds == 1:
            return math.ceil(rows / _FEWEST_ROWS_PER_LINEAR_TASK)
        return math.ceil(
            max(
                rows / _MOST_ROWS_PER_LINEAR_TASK,
                rows * row_bytes / _MOST_BYTES_PER_LINEAR_TASK,
            )
        )

    def _fit_linear(
        self, name: str, vectors_df: DataFrame, settings: dict, has_variance: np.ndarray
    ) -> LinearModel:
        if not has_variance.all():
            # Mask constant features: MLlib divides by the standard deviation, which under weights is noise, not 0.
            mask = ElementwiseProduct(
                scalingVec=Vectors.dense(has_variance * 1.0),
                inputCol=VECTOR_COLUMN,
                outputCol="_varying",
            )
            vectors_df = mask.transform(vectors_df)
            settings = {**settings, "featuresCol": "_varying"}
        model = _ESTIMATORS[name](**settings).fit(vectors_df)
        coefficients = model.coefficients.toArray().tolist()
        return LinearModel(
            self.table.numbers,
            coefficients,
            model.intercept,
            logistic=name == "logistic",
        )

    @property
    def _size(self) -> int:
        return int(self._summary().rows.sum())

    @property
    def _arrays(self) -> DataFrame:
        values = array_of(self.table.numbers).alias("_values")
        target = column(self.table.label).alias(TARGET)
        return self.rows.select(values, target, FOLD)

    def _every_copy(self) -> DataFrame:
        """Return one vector per input row, repartitioning only if the input has too few partitions."""
        df = self._arrays
        if df.rdd.getNumPartitions() * _MOST_ROWS_PER_LINEAR_TASK < self._size:
            df = df.repartition(math.ceil(self._size / _FEWEST_ROWS_PER_LINEAR_TASK))
        return self._as_vectors(df, lit(1))

    def _store_vectors(self) -> DataFrame:
        vectors_df = checkpoint(self._merge_copies())
        self._has_vectors = True
        return vectors_df

    def _merge_copies(self) -> DataFrame:
        """Merge duplicates into weighted vectors in one hash shuffle, deriving the partition count from the row count.

        Estimators sample per partition and in row order. Both partitioning and order depend only on the data here,
        so models are reproducible regardless of input layout or cluster size.
        """
        df = self._arrays
        salted_df = _salt_skewed_rows(
            df.withColumn("_hash", xxhash64(*df.columns)), self._size
        )
        target_partitions = round(math.sqrt(self._size / _MIN_ROWS_PER_TREE_TASK))
        num_partitions = max(
            target_partitions, math.ceil(self._size / _MOST_ROWS_PER_TASK), 1
        )
        keys = ["_hash", *df.columns]
        # A constant in the partitioning key would make Spark shuffle again, into about one partition per core.
        counts_df = (
            salted_df.repartition(num_partitions, "_hash")
            .groupBy(*keys)
            .agg(F.sum("_rows").alias("_rows"))
        )
        remaining_count = expr(f"explode(sequence(_rows, 1, -{_MAX_COPIES_PER_ROW}))")
        chunks_df = counts_df.sortWithinPartitions(*keys).withColumn(
            "_rest", remaining_count
        )
        return self._as_vectors(
            chunks_df, expr(f"int(least(_rest, {_MAX_COPIES_PER_ROW}))")
        )

    def _as_vectors(self, arrays_df: DataFrame, copies: Column) -> DataFrame:
        return arrays_df.select(
            as_vector(col("_values"), len(self.table.numbers)),
            col(TARGET).alias(
                TARGET, metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
            ),
            FOLD,
            copies.alias(_COPIES),
        )


def _salt_skewed_rows(rows: DataFrame, size: int) -> DataFrame:
    """Add a ``_rows`` count, splitting rows with too many duplicates for one task into chunks with a salted ``_hash``.

    Hot keys are detected from a sample. A false positive is pre-aggregated but still yields a single chunk.
    """
    unsalted_df = rows.withColumn("_rows", lit(1).cast("long"))
    hot_keys = find_hot_keys(rows, "_hash") if size > _MOST_ROWS_PER_TASK else []
    if not hot_keys:
        return unsalted_df
    is_hot = xxhash64("_hash").isin(hot_keys)
    counts_df = (
        rows.where(is_hot).groupBy(*rows.columns).agg(F.count("*").alias("_rows"))
    )
    hot_df = counts_df.withColumn(
        "_share", expr(f"explode(sequence(0L, _rows - 1, {_MOST_ROWS_PER_TASK}))")
    )
    hot_df = hot_df.withColumn(
        "_rows", expr(f"least(_rows - _share, {_MOST_ROWS_PER_TASK})")
    )
    return unsalted_df.where(~is_hot).unionByName(
        hot_df.withColumn("_hash", expr("_hash ^ _share")).drop("_share")
    )


def slowest_first_key(classifier: str) -> int:
    """Return a sort key that schedules the slowest fits first, to avoid stragglers."""
    return _SLOWEST_FIRST.index(classifier)


@scratch_scope()
def train(
    table: LabelledTable,
    classifier: str,
    seed: int = DEFAULT_SEED,
    weighted: bool | None = None,
    **params: Any,
) -> Model:
    """Fit one classifier on all rows of a table from ``prepare_model_input``."""
    return TrainingSet(table, seed=seed, single_fit=True).fit(
        Candidate(classifier, params, weighted)
    )


@scratch_scope()
def train_all(
    table: LabelledTable,
    candidates: Mapping[str, Candidate],
    seed: int = DEFAULT_SEED,
    parallelism: int = DEFAULT_PARALLELISM,
) -> dict[str, Model]:
    """Fit the named candidates concurrently on all rows of a table from ``prepare_model_input``."""
    return TrainingSet(table, seed=seed).fit_all(candidates, [None], parallelism)[0]
