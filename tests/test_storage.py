import csv
from datetime import date
from math import inf, nan
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tabselect.concurrency import run_concurrently
from tabselect.sources import scratch
from tabselect.sources.tables import (
    read_csv,
    read_feature_list,
    create_small_table,
    write_csv,
    write_feature_list,
)
from tests.comparison import assert_same_rows, scratch_files

EDGE_CASE_TEXTS = [
    "",
    None,
    " padded ",
    "007",
    'a,"b"\\',
    "two\nlines",
    "carriage\r\nreturn",
    "#first",
    "é",
    "NA",
]


def visible_files(directory: Path) -> list[str]:
    return sorted(
        path.name for path in directory.iterdir() if not path.name.startswith(".")
    )


def test_csv_round_trip_is_exact(spark, tmp_path):
    numbers = [nan, inf, -inf, None, 0.1 + 0.2, 1e-300, 1e22, -0.5, 3.0, 4.0]
    rows = [
        (text, number, date(2020, 2, 29), None)
        for text, number in zip(EDGE_CASE_TEXTS, numbers)
    ]
    original_df = create_small_table(
        spark, rows, "`a text` string, `a.number` double, day date, never int"
    )
    write_csv(original_df, str(tmp_path / "table"))
    loaded_df = read_csv(spark, str(tmp_path / "table"))
    assert loaded_df.dtypes == original_df.dtypes
    assert sorted(map(repr, loaded_df.collect())) == sorted(
        map(repr, original_df.collect())
    )


def test_quoted_newline_in_external_csv_requires_multi_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,note,y\n1,"two\nlines",true\n2,plain,false\n')
    multi_line_df = read_csv(spark, str(tmp_path), multi_line=True)
    assert_same_rows(
        multi_line_df.collect(), [(1, "two\nlines", True), (2, "plain", False)]
    )
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(tmp_path)).select("id").collect()


def test_write_csv_does_not_overwrite_existing_directory(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(spark.range(1), str(tmp_path))


@pytest.mark.parametrize("names", [["z", "a b", "m"], []])
def test_feature_list_round_trip_preserves_order(spark, tmp_path, names):
    write_feature_list(spark, names, str(tmp_path / "list"))
    assert [
        part.read_text().splitlines() for part in (tmp_path / "list").glob("part-*")
    ] == [names]
    assert read_feature_list(spark, str(tmp_path / "list")) == names


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    materialized_df = scratch.materialize(spark.range(5))
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized_df.count() == 5
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files_across_threads_on_failure(spark):
    outer_df = scratch.materialize(spark.range(5))
    files_before = scratch_files(spark)
    with pytest.raises(InterruptedError), scratch.scratch_scope():
        run_concurrently(
            spark,
            [
                lambda: scratch.materialize(spark.range(5)),
                lambda: scratch.checkpoint(outer_df),
            ],
        )
        assert scratch_files(spark) > files_before
        raise InterruptedError
    assert scratch_files(spark) == files_before and outer_df.count() == 5


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_shared_directory_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_path(session, "table")
