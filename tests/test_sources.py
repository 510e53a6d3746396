"""Tests for reading CSV files, text files and folders of tables."""

import math
from datetime import date, datetime
from itertools import product

import pytest

from statloom.sources.catalog import read_table
from statloom.sources.csv_files import infer_csv, ingest_csv, read_csv, write_csv
from statloom.sources.text_files import read_books
from tests.helpers import assert_same_rows, collect_sorted_rows, session_settings


def test_csv_round_trip_preserves_edge_case_values(spark, table, tmp_path):
    # Synthetic data: strings that CSV parsers commonly mishandle.
    texts = [
        'a, "b"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "end\\",
        '\\"',
        " pad ",
        " ",
        "#x",
        '"',
        '""',
    ]
    texts += ["é𝔳" * 3000, "text", " NA", "\n", "a\n\nb", "a\0b"]
    numbers = [0.1 + 0.2, 1e-300, math.nan, math.inf, -math.inf, None]
    rows = [
        (text, n, numbers[n % 6], date(1960, 1, n + 1)) for n, text in enumerate(texts)
    ]
    expected_df = table("text string, id bigint, x double, day date", rows)
    write_csv(expected_df.repartition(3), str(tmp_path / "out"))
    actual_df = read_csv(spark, str(tmp_path / "out"), expected_df.schema)
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_schema_columns_resolve_by_name_and_invalid_values_become_null(spark, tmp_path):
    path = tmp_path / "a.csv"
    path.write_bytes(b'extra,name,n\r\n0,NA,1\r\n0,,x\r\n0,"",NA\r\n0,b,4\r\n')
    rows = collect_sorted_rows(read_csv(spark, str(path), "n int, name string"))
    assert rows == [(None, None), (None, None), (1, None), (4, "b")]


def test_integers_are_parsed_exactly_and_invalid_values_are_reported(spark, tmp_path):
    valid = {"2.0": 2, "1e3": 1000, " 03": 3, "3.": 3, ".3e1": 3, "-1200e-2": -12}
    valid |= {"0e99999999999": 0, "9007199254740993.0": 2**53 + 1, "NA": None}
    # Synthetic data: values that a lenient cast would round or accept.
    invalid = [
        "2.5",
        "1." + "0" * 40 + "1",
        "1e19",
        "1e99999999999",
        ".",
        "e3",
        "3d",
        " ",
        "\t3",
    ]
    records = "".join(f"{n},{cell}\n" for n, cell in enumerate([*valid, *invalid]))
    (tmp_path / "a.csv").write_text(f"id,n\n{records}")
    result = ingest_csv(
        spark, f"{tmp_path}/a.csv", "id int, n bigint", ["id"], f"{tmp_path}/out"
    )
    assert [n for _, n, _ in collect_sorted_rows(result.table)] == [*valid.values()] + [
        None
    ] * len(invalid)
    expected_errors = [
        (n, "n", "bigint", cell) for n, cell in enumerate(invalid, len(valid))
    ]
    assert collect_sorted_rows(result.faults) == expected_errors


def test_schema_inference_preserves_large_ids_and_detects_booleans_and_timestamps(
    spark, tmp_path
):
    lines = [
        "id,huge,flag,time",
        f"{2**53 + 1},{2**70},TRUE,2024-03-10T02:30:00.000001",
        f"{2**53},1,false,2024-01-31",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert collect_sorted_rows(read_csv(spark, str(tmp_path))) == [
            (2**53, 1, False, datetime(2024, 1, 31)),
            (2**53 + 1, 2**70, True, datetime(2024, 3, 10, 2, 30, 0, 1)),
        ]


def test_large_csv_is_split_unless_it_has_multiline_fields(spark, tmp_path):
    records = "".join(f'{n},"a ""b"", c"\n' for n in range(500))
    for name, last_value in (("plain", "d"), ("broken", "d\ne")):
        (tmp_path / f"{name}.csv").write_text(f'n,text\n{records}500,"{last_value}"\n')
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
            df = read_table(spark, str(tmp_path), name)
            assert (df.rdd.getNumPartitions() > 1) == (name == "plain")
            assert collect_sorted_rows(df) == [
                *enumerate(['a "b", c'] * 500 + [last_value])
            ]


def test_multiline_csv_does_not_prevent_splitting_other_files(spark, tmp_path):
    texts = {"plain": "a, b", "with breaks 100%": "a\nb"}
    for name, text in texts.items():
        records = "".join(f'{n},"{text}"\n' for n in range(500))
        (tmp_path / f"{name}.csv").write_text(f"n,text\n{records}")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = read_csv(spark, str(tmp_path), "n int, text string")
        rows = collect_sorted_rows(df.selectExpr("n", "text", "spark_partition_id()"))
    assert [row[:2] for row in rows] == sorted(product(range(500), texts.values()))
    plain, multiline = (
        {partition for _, value, partition in rows if value == text}
        for text in texts.values()
    )
    assert len(plain) > len(multiline) == 1


def test_schema_inference_scans_all_records(spark, tmp_path):
    lines = ["a.b,late,day,bad_day,none"] + ["1,1,2020-01-31,2020-01-31,NA"] * 3000
    (tmp_path / "a.csv").write_text(
        "\n".join([*lines, "-1.5E3,1d,,2021-02-29,", "NaN,1,NA,NA,NA"])
    )
    inferred = infer_csv(spark, str(tmp_path))
    assert collect_sorted_rows(
        inferred.columns, "column_no", "kind", "n_rows", "n_missing"
    ) == [
        (1, "number", 3002, 0),
        (2, "text", 3002, 0),
        (3, "date", 3002, 2),
        (4, "text", 3002, 1),
        (5, "empty", 3002, 3002),
    ]
    assert tuple(inferred.table.collect()[0]) == (
        1.0,
        "1",
        date(2020, 1, 31),
        "2020-01-31",
        None,
    )


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    lines = [["", f" line {n} é ", "same"][n % 3] for n in range(2000)]
    (tmp_path / "7.txt").write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    (tmp_path / "book-8.txt").write_bytes(b"a\r\n\r\nb")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        rows = collect_sorted_rows(read_books(spark, str(tmp_path)))
    long_book = [(7, line_no, line) for line_no, line in enumerate(lines, start=1)]
    assert rows == [*long_book, (8, 1, "a"), (8, 2, ""), (8, 3, "b")]


def test_read_table_supports_csv_files_and_books_in_one_folder(spark, tmp_path):
    (tmp_path / "songs.csv").write_text(
        "title,gender,points,release_year\nA,NA,2,1999\n"
    )
    (tmp_path / "books").mkdir()
    (tmp_path / "books" / "3.txt").write_text("only line\n")
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "songs")) == [
        (1999, 2.0, None)
    ]
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "book_lines")) == [
        (3, 1, "only line")
    ]
    with pytest.raises(FileNotFoundError, match="schools"):
        read_table(spark, str(tmp_path), "schools")
