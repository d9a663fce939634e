"""Tests for streaming jobs with incremental input, restarts between increments and a replayed micro-batch."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tabselect.operators.cleaning import sanitize
from tabselect.operators.moments import fisher_scores
from tabselect.operators.training import prepare_model_input, train
from tabselect.sources.tables import read_csv, create_small_table
from tabselect.streaming import feature_scores
from tabselect.streaming.class_balance import STATE_BUCKETS, track_daily_balance
from tabselect.streaming.cleaning import clean_landing_files
from tabselect.streaming.predictions import score_messages
from tabselect.streaming.runtime import result_folder, stream_parquet
from tests.comparison import assert_same_rows


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "job")


def append_to_inbox(df, inbox: str) -> None:
    df.coalesce(2).write.mode("append").parquet(inbox)


def delete_last_commit(output: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the last batch wrote its results."""
    commits_dir = Path(output, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_landing_files_are_cleaned_exactly_once(spark, tmp_path, output):
    landing_dir = tmp_path / "in box+1"
    (landing_dir / "day 2").mkdir(parents=True)
    schema = StructType.fromDDL("_c0 int, name string, size int")

    def process_available_files():
        clean_landing_files(
            spark, str(landing_dir), schema, output, files_per_batch=1
        ).awaitTermination()

    # Synthetic files with malformed lines.
    (landing_dir / "a.csv").write_text(",name,size\n0,x,1\n0,x,1\n\n1,,big\n")
    process_available_files()
    delete_last_commit(output)
    (landing_dir / "day 2" / "b+c.csv").write_text(",name,size\n2\n")
    (landing_dir / "empty.csv").write_text(",name,size\n")
    process_available_files()
    assert_same_rows(
        spark.read.parquet(result_folder(output)).collect(),
        [
            ("a.csv", "x", 1),
            ("a.csv", "x", 1),
            ("a.csv", "unknown", 0),
            ("day 2/b+c.csv", "unknown", 0),
        ],
    )


def test_daily_balance_uses_latest_event_per_record(spark, inbox, output):
    rng = random.Random(5)
    days = [None, date(1969, 12, 31), date(2021, 1, 2)]
    start = datetime(2021, 1, 1)
    events = []
    for message_id in range(1500):
        record_id = rng.choice([7, rng.randrange(-300, 300)])
        sent_at = start + timedelta(microseconds=rng.randrange(4))
        events.append(
            (
                message_id,
                record_id,
                sent_at,
                rng.choice(days),
                rng.choice([True, False, None]),
            )
        )
    events = rng.sample(events + events[:200], 1700)
    # A later update moves a day's only record to another day.
    events.insert(0, (9000, 2**62, start, date(2030, 1, 1), True))
    events.append((9001, 2**62, start, days[2], False))

    for end in (600, 1200, 1800):
        schema = (
            "message bigint, record bigint, sent timestamp_ntz, day date, y boolean"
        )
        append_to_inbox(
            create_small_table(spark, events[end - 600 : end], schema), inbox
        )
        column_args = {
            "label": "y",
            "day": "day",
            "record_key": "record",
            "message_key": "message",
            "sent_at": "sent",
        }
        track_daily_balance(
            stream_parquet(spark, inbox), output, **column_args, buckets=end // 300
        ).awaitTermination()

        sorted_events = sorted(events[:end], key=lambda event: (event[2], event[0]))
        counts = Counter(
            {
                record_id: (day, bool(label))
                for _, record_id, _, day, label in sorted_events
            }.values()
        )
        expected = {(day, counts[day, True], counts[day, False]) for day, _ in counts}
        published_df = read_csv(spark, result_folder(output)).select(
            "day", "positives", "negatives"
        )
        assert_same_rows(published_df.collect(), expected)
        if end == 1200:
            delete_last_commit(output)


def test_python_calls_are_bounded_by_bucket_count_for_sparse_keys(spark, inbox, output):
    columns = (
        "id * 1000 AS record",
        "timestamp_seconds(id) AS sent",
        "date'2021-01-01' AS day",
        "id % 4 = 0 AS y",
    )
    append_to_inbox(spark.range(20_000).selectExpr(*columns), inbox)
    column_args = {
        "label": "y",
        "day": "day",
        "record_key": "record",
        "message_key": "record",
        "sent_at": "sent",
    }
    query = track_daily_balance(stream_parquet(spark, inbox), output, **column_args)
    query.awaitTermination()
    assert (
        max(state.numRowsUpdated for state in query.lastProgress.stateOperators)
        == STATE_BUCKETS
    )
    assert read_csv(spark, result_folder(output)).first()[1:3] == (5_000, 15_000)


@pytest.mark.parametrize("classifier", ["naive_bayes", "tree"])
def test_messages_are_scored_exactly_once_with_model_from_first_run(
    spark, mini_flights, mini_table, inbox, output, classifier
):
    messages_df = mini_flights.selectExpr("_c0 AS message", "DepTime", "DepDelay")
    negatives_table = mini_table.where(col("Cancelled") == 0)
    for condition, training_table in (
        ("message < 7", mini_table),
        ("message >= 5", negatives_table),
    ):
        append_to_inbox(
            messages_df.where(condition).union(messages_df.where(condition)), inbox
        )
        score_messages(
            stream_parquet(spark, inbox), training_table, classifier, output, "message"
        ).awaitTermination()
        delete_last_commit(output)
    model = train(
        prepare_model_input(
            mini_table.rows, "Cancelled", features=["DepTime", "DepDelay"]
        ),
        classifier,
    )
    expected_df = model.predict(sanitize(messages_df)).select(
        "message", "score", "prediction"
    )
    assert_same_rows(
        spark.read.parquet(result_folder(output)).collect(), expected_df.collect()
    )
