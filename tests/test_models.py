import time
from contextlib import nullcontext

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from tabselect.operators.models import (
    VECTOR_COLUMN,
    load_model,
    predict_all,
    with_vector,
)
from tabselect.operators.sampling import with_fold
from tabselect.operators.training import (
    CLASSIFIERS,
    Candidate,
    TrainingSet,
    prepare_model_input,
    standard_candidates,
    train,
    train_all,
)
from tabselect.sources.tables import create_small_table
from tests.comparison import assert_same_rows, pairwise_auc, values


def noisy_rows(spark, seed: int, num_rows: int = 2000):
    """Generate imbalanced model input with one positively and one negatively correlated feature.

    Also includes a constant column and a 40-value category code mixed with negative and non-finite values.
    """
    rng = np.random.default_rng(seed)
    x_pos, x_neg = rng.uniform(0, 10, (2, num_rows))
    labels = rng.random(num_rows) < 1 / (1 + np.exp(5 - x_pos + x_neg))
    codes = rng.choice([*range(40), -3, np.nan, np.inf], num_rows)
    rows = zip(
        range(num_rows),
        x_pos.tolist(),
        x_neg.tolist(),
        codes.tolist(),
        [2020] * num_rows,
        labels.tolist(),
    )
    df = create_small_table(
        spark,
        rows,
        "key int, up double, `going.down` double, code double, year int, y boolean",
    )
    return prepare_model_input(df, "y", "key")


@pytest.fixture(scope="module")
def training(spark):
    return noisy_rows(spark, 1)


@pytest.fixture(scope="module")
def held_out(spark):
    return noisy_rows(spark, 2)


@pytest.fixture(scope="module")
def models(training):
    return train_all(training, standard_candidates())


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifier_exceeds_min_auc_and_round_trips_through_save_and_load(
    spark, models, held_out, tmp_path, name
):
    scored_df = models[name].predict(held_out.rows)
    assert scored_df.columns == [*held_out.rows.columns, "score", "prediction"]
    pdf = scored_df.toPandas()
    assert pairwise_auc(pdf.y, pdf.score) > 0.85
    assert (
        pdf.prediction == (pdf.score > (0 if name in ("svm", "naive_bayes") else 0.5))
    ).all()
    models[name].save(spark, str(tmp_path))
    assert_same_rows(
        load_model(spark, str(tmp_path)).predict(held_out.rows).collect(),
        scored_df.collect(),
    )


def test_predict_all_matches_individual_predictions(models, held_out):
    expected = [
        (row.key, name, row.score, row.prediction)
        for name, model in models.items()
        for row in model.predict(held_out.rows).collect()
    ]
    assert_same_rows(predict_all(models, held_out.rows, ["key"]).collect(), expected)


def test_naive_bayes_matches_mllib(training):
    model = train(training, "naive_bayes", smoothing=2.5)
    vectors_df = with_vector(training.rows, training.numbers)
    expected = NaiveBayes(featuresCol=VECTOR_COLUMN, labelCol="y", smoothing=2.5).fit(
        vectors_df
    )
    assert model.log_priors == pytest.approx(expected.pi.toArray(), rel=1e-12)
    assert np.array(model.log_weights) == pytest.approx(
        expected.theta.toArray(), rel=1e-10
    )


@pytest.mark.parametrize("value", [0, 1])
def test_models_trained_on_single_class_predict_that_class(training, held_out, value):
    fitted_models = train_all(training.where(col("y") == value), standard_candidates())
    del fitted_models["naive_bayes"]
    assert set(values(predict_all(fitted_models, held_out.rows, []), "prediction")) == {
        value
    }


def test_partitions_scale_with_row_count_and_spread_skewed_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr("tabselect.operators.training._MOST_ROWS_PER_TASK", 1000)
    monkeypatch.setattr("tabselect.operators.joins.HOT_ROWS", 200)
    df = spark.range(0, 30_000, 1, 1).selectExpr(
        "if(id % 3 = 0, 0, id) AS x", "id % 3 = 1 AS y"
    )
    vectors_df = TrainingSet(prepare_model_input(df, "y"))._vectors()
    partition_sizes = values(
        vectors_df.groupBy(spark_partition_id()).agg(F.sum("_copies").alias("rows")),
        "rows",
    )
    assert (
        len(partition_sizes) == 30 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 4000


def test_partitions_scale_with_row_count_without_skew(spark, monkeypatch):
    monkeypatch.setattr("tabselect.operators.training._MOST_ROWS_PER_TASK", 1000)
    df = spark.range(0, 30_000, 1, 1).selectExpr("id AS x", "id % 3 = 1 AS y")
    vectors_df = TrainingSet(prepare_model_input(df, "y"))._vectors()
    partition_sizes = values(
        vectors_df.groupBy(spark_partition_id()).agg(F.sum("_copies").alias("rows")),
        "rows",
    )
    assert (
        len(partition_sizes) == 30
        and sum(partition_sizes) == 30_000
        and max(partition_sizes) < 1200
    )


def test_tree_and_forest_scores_are_independent_of_input_file_count(
    spark, held_out, tmp_path
):
    df, scores = noisy_rows(spark, 3, 30_000).rows, []
    for num_files in (1, 4):
        df.union(df.where("y = 1")).repartition(num_files).write.parquet(
            str(tmp_path / str(num_files))
        )
        table = prepare_model_input(
            spark.read.parquet(str(tmp_path / str(num_files))), "y", "key"
        )
        fitted_models = train_all(table, standard_candidates(["tree", "forest"]))
        scores.append(
            sorted(predict_all(fitted_models, held_out.rows, ["key"]).collect())
        )
    assert scores[0] == scores[1]


@pytest.mark.parametrize(("row_bytes", "together"), [(16, 3), (10**9, 1)])
def test_models_train_concurrently_only_if_data_fits_in_memory(
    training, monkeypatch, row_bytes, together
):
    active_fits, concurrency_samples = [], []

    def fake_fit(*args):
        active_fits.append(args)
        time.sleep(1)
        concurrency_samples.append(len(active_fits))
        active_fits.pop()

    monkeypatch.setattr("tabselect.operators.training._LINEAR_ROW_BYTES", row_bytes)
    monkeypatch.setattr(TrainingSet, "_fit_linear", fake_fit)
    train_all(training, dict.fromkeys("abc", Candidate("logistic")))
    assert (len(concurrency_samples), max(concurrency_samples)) == (3, together)


@pytest.fixture(scope="module")
def oversampled(training):
    """Return a two-fold training set with up to 40 copies of each positive row (7,541 rows, 2,061 merged vectors)."""
    copies_expr = "explode(sequence(0, y * (key % 40))) AS copy"
    return TrainingSet(
        training.with_rows(training.rows.selectExpr("*", copies_expr).drop("copy")),
        folds=2,
    )


@pytest.mark.parametrize(
    ("most_rows", "most_bytes", "tasks"),
    [(2061, 10**6, 1), (700, 10**6, 3), (2061, 50_000, 2)],
)
def test_linear_cross_validation_sizes_partitions_by_merged_rows(
    oversampled, monkeypatch, most_rows, most_bytes, tasks
):
    monkeypatch.setattr("tabselect.operators.training._MOST_ROWS_PER_TASK", 500)
    monkeypatch.setattr(
        "tabselect.operators.training._FEWEST_ROWS_PER_LINEAR_TASK", 500
    )
    monkeypatch.setattr(
        "tabselect.operators.training._MOST_ROWS_PER_LINEAR_TASK", most_rows
    )
    monkeypatch.setattr(
        "tabselect.operators.training._MOST_BYTES_PER_LINEAR_TASK", most_bytes
    )
    monkeypatch.setattr(
        TrainingSet, "_fit_linear", lambda self, name, vectors, *args: vectors
    )
    vectors_df = TrainingSet(oversampled.table, folds=2).fit(Candidate("svm"))
    assert vectors_df.rdd.getNumPartitions() == tasks
    assert sum(values(vectors_df, "_weight")) == oversampled.rows.count()


def test_fit_reserves_memory_proportional_to_cached_rows(oversampled, monkeypatch):
    reserved = []
    monkeypatch.setattr(
        "tabselect.operators.training.room_to_cache",
        lambda _, size: nullcontext(reserved.append(size)),
    )
    oversampled.fit(Candidate("tree", {"maxDepth": 1}), 0)
    oversampled.fit(Candidate("forest", {"maxDepth": 1}), 0)
    merged_count, row_count = (
        df.where("_fold = 1").count()
        for df in (oversampled._vectors(), oversampled.rows)
    )
    assert (
        merged_count < row_count
        and reserved[0] * row_count == reserved[1] * merged_count
    )


def test_rejects_unknown_classifiers_and_features(training):
    with pytest.raises(ValueError, match="must be one of"):
        Candidate("coin_toss")
    with pytest.raises(ValueError, match="numeric columns"):
        prepare_model_input(training.rows, "y", features=["y"])
