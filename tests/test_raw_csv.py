import csv
import random
from datetime import date
from math import inf, nan

import pytest
from pyspark.sql.types import StructType

from tabselect.functions import parsing
from tabselect.plans.cleaning import clean_csv_files, quarantine_invalid_lines
from tabselect.sources.raw_csv import (
    validate_lines,
    describe_schema,
    infer_schema,
    read_lines,
    read_raw_csv,
)
from tabselect.sources.tables import read_csv, create_small_table
from tests.comparison import assert_same_rows, values

HEADER = ",day,name,flag,count,size"
SCHEMA = "_c0 int, day date, name string, flag boolean, count int, size double"

# Synthetic CSV lines, most of them intentionally malformed.
LINES = [
    '0,2020-02-29,"Town, ""old"" \\",TRUE,+7,1e3',
    "1,2021-02-29, padded ,maybe,3.5,NA",
    "",
    "2,2020-01-01",
    "3,2020-01-02,NA,false,2147483648,-Inf,surplus,fields",
    '4,,"",,,NaN',
    HEADER,
]


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    (export_dir / "later").mkdir(parents=True)
    (export_dir / "a.csv").write_text("\n".join([HEADER, *LINES]) + "\n")
    (export_dir / "later" / "b.csv").write_bytes(f"{HEADER}\r\n{LINES[0]}\r\n".encode())
    (export_dir / "header_only.csv").write_text(HEADER)
    return str(export_dir)


@pytest.mark.parametrize(
    ("kind", "valid", "invalid"),
    [
        (
            "int",
            {"-2147483648": -(2**31), "+007": 7},
            ["2147483648", " 1", "1.0", "1e2", "١", "-", "1\n"],
        ),
        (
            "double",
            {"1.": 1.0, "-.5": -0.5, "2E-2": 0.02, "Inf": inf},
            ["1d", "0x1p3", "nan", "Infinity", ".", "1 "],
        ),
        ("boolean", {"tRuE": True, "FALSE": False}, ["1", "y", "t", " true"]),
        (
            "date",
            {"2020-02-29": date(2020, 2, 29)},
            ["2020-1-1", "2020", "2019-02-29", "2020-01-01T00"],
        ),
    ],
)
def test_parse_requires_exact_format_for_type(spark, kind, valid, invalid):
    text_df = create_small_table(spark, zip([*valid, *invalid]), "text string")
    parsed_df = text_df.selectExpr(
        f"{parsing.parse('text', StructType.fromDDL(kind))} AS value"
    )
    assert values(parsed_df, "value") == [*valid.values(), *[None] * len(invalid)]


def test_cleaning_preserves_non_empty_lines_and_valid_fields(spark, exports, tmp_path):
    output_path = str(tmp_path / "cleaned")
    cleaned_df = clean_csv_files(
        spark, exports, output_path, StructType.fromDDL(SCHEMA)
    )
    expected = [
        *[(date(2020, 2, 29), 'Town, "old" \\', True, 7, 1000.0)] * 2,
        (None, " padded ", None, 0, 0.0),
        (date(2020, 1, 1), "unknown", None, 0, 0.0),
        (date(2020, 1, 2), "NA", False, 0, -inf),
        (None, "unknown", None, 0, nan),
        (None, "name", None, 0, 0.0),
    ]
    assert_same_rows(cleaned_df.collect(), expected)
    assert_same_rows(read_csv(spark, output_path).collect(), expected)
    with pytest.raises(FileExistsError):
        clean_csv_files(spark, exports, output_path)


def test_well_formed_fields_round_trip_unchanged(spark, tmp_path):
    rng = random.Random(7)
    schema = StructType.fromDDL("a string, b string, c string")
    rows = [
        ["".join(rng.choices('a",\\ #\té', k=rng.randint(1, 5))) for _ in schema]
        for _ in range(3000)
    ]
    with open(tmp_path / "raw.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([schema.names, *rows])
    source_path = str(tmp_path / "raw.csv")
    assert_same_rows(
        clean_csv_files(
            spark, source_path, str(tmp_path / "cleaned"), schema
        ).collect(),
        rows,
    )
    valid_df = validate_lines(read_lines(spark, source_path), schema).where(
        "reason IS NULL"
    )
    assert_same_rows(valid_df.select("record.*").collect(), rows)


def test_cleaning_infers_schema_when_not_provided(
    spark, mini_flights, mini_flights_csv, tmp_path
):
    assert (
        clean_csv_files(spark, mini_flights_csv, str(tmp_path / "cleaned")).dtypes
        == mini_flights.dtypes[1:]
    )


def test_single_mismatched_value_in_any_file_widens_inferred_type(spark, tmp_path):
    header = "small,large,huge,real,day,flag,mixed,late_word,,empty"
    (tmp_path / "a.csv").write_text(f"{header}\n1,1,1,1,2020-01-01,True,1,1,1,\n1\n")
    (tmp_path / "b.csv").write_text(
        f"{header}\n-2,{2**31},{2**63},NaN,,false,2020-01-01,NA,2,,surplus\n"
    )
    assert infer_schema(spark, str(tmp_path)).simpleString() == (
        "struct<small:int,large:bigint,huge:double,real:double,day:date,flag:boolean,"
        "mixed:string,late_word:string,_c8:int,empty:string>"
    )


def test_duplicate_headers_are_reported_verbatim_and_made_unique_on_read(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("a,A,b,b,,a0\n1,x,2.5,true,3,4\n")
    schema = infer_schema(spark, str(tmp_path))
    assert values(describe_schema(spark, schema), "column_name") == [
        "a",
        "A",
        "b",
        "b",
        "_c4",
        "a0",
    ]
    expected = {"a00": 1, "A1": "x", "b2": 2.5, "b3": True, "_c4": 3, "a0": 4}
    assert read_raw_csv(spark, str(tmp_path)).first().asDict() == expected


def test_every_data_line_is_either_valid_or_quarantined(spark, exports, tmp_path):
    lines_df = read_lines(spark, f"{exports}/a.csv")
    valid_df, invalid_df = quarantine_invalid_lines(
        lines_df, StructType.fromDDL(SCHEMA), str(tmp_path / "checked")
    )
    assert_same_rows(
        valid_df.select("line_no", "name", "count").collect(),
        [(2, 'Town, "old" \\', 7), (7, None, None)],
    )
    assert_same_rows(
        invalid_df.select(
            "line_no", "field_count", "reason", "bad_column", "line_text"
        ).collect(),
        [
            (3, 6, "bad_value", "day", LINES[1]),
            (5, 2, "too_few_fields", None, LINES[3]),
            (6, 8, "too_many_fields", None, LINES[4]),
            (8, 6, "bad_value", "day", HEADER),
        ],
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name, line_count in (("a", 3000), ("b", 10)):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, line_count + 1))
        )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    small_split_session.conf.set("spark.sql.files.openCostInBytes", 0)
    lines = read_lines(small_split_session, str(tmp_path)).collect()
    assert len(lines) == 3010
    assert all(line.line_no == int(line.line_text) for line in lines)
