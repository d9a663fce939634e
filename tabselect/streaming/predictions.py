"""Score streaming rows and monitor evaluation metrics for logged predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabselect.functions.columns import quoted
from tabselect.functions.times import utc_date
from tabselect.operators.cleaning import sanitize
from tabselect.operators.evaluation import metrics
from tabselect.operators.models import is_saved, load_model
from tabselect.operators.roles import LabelledTable
from tabselect.operators.training import prepare_model_input, train
from tabselect.sources import files
from tabselect.sources.results import file_stem, publish_each, read_published
from tabselect.streaming import runtime

DAY = "score_date"


def score_messages(
    messages: DataFrame,
    training_table: LabelledTable,
    classifier: str,
    output: str,
    key: str,
    keep: Sequence[str] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Append ``key``, the ``keep`` columns, ``score`` and ``prediction`` to the result table, deduplicated by key.

    On the first run, the classifier is trained on the numeric features of ``training_table`` that are also in
    ``messages``. It is saved to the ``model`` subfolder before any message is read and reused on every restart.
    The state holds all keys seen so far.
    """
    spark = messages.sparkSession
    model_path = files.join(output, "model")
    if not is_saved(spark, model_path):
        common_features = [
            name for name in training_table.numbers if name in messages.columns
        ]
        train(
            prepare_model_input(
                training_table.rows, training_table.label, features=common_features
            ),
            classifier,
        ).save(spark, model_path)
    model = load_model(spark, model_path)
    scores = model.predict(sanitize(messages, model.features)).select(
        *map(quoted, (key, *keep)), "score", "prediction"
    )
    deduplicated_scores = runtime.deduplicate_within_chunks(scores, key).dropDuplicates(
        [key]
    )
    with runtime.use_large_state_store(spark):
        return runtime.start(
            runtime.append_writer(deduplicated_scores, output), output, interval
        )


def track_daily_metrics(
    predictions: DataFrame,
    output: str,
    label: str,
    model_keys: Sequence[str],
    scored_at: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each model's confusion matrix and metrics by UTC day (``score_date``), in one Parquet file per day.

    Each micro-batch rewrites only the affected days.
    """
    folder = runtime.result_folder(output)
    keys = [*model_keys, DAY]
    totals = metrics(
        predictions.withColumn(DAY, utc_date(predictions, scored_at)), label, by=keys
    )

    def upsert_daily_metrics(updates: DataFrame) -> None:
        days = [
            stem for (stem,) in updates.select(file_stem([DAY])).distinct().collect()
        ]
        existing = read_published(
            updates.sparkSession, folder, updates.schema, "parquet", days
        )
        join_condition = [
            existing[quoted(name)].eqNullSafe(updates[quoted(name)]) for name in keys
        ]
        publish_each(
            updates.union(existing.join(updates, join_condition, "left_anti")),
            folder,
            [DAY],
            "parquet",
        )

    with runtime.limit_state_partitions(predictions.sparkSession):
        return runtime.start(
            runtime.publish_writer(totals, "update", upsert_daily_metrics),
            output,
            interval,
        )
