"""End-to-end CLI tests that run each job on dirty CSV and text files and check its reports."""

from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from statloom.cli import JOBS, main
from tests.helpers import assert_same_rows, run_sql, session_settings

QUICK_SETTINGS = {
    "attendance": ["--trees", "8", "--folds", "3"],
    "hotels": ["--splits", "3"],
    "food": ["--trees", "8", "--bootstraps", "3"],
    "colleges": ["--folds", "3"],
    "episodes": ["--speaker-lines", "200", "--creator-credits", "3"],
    "street-trees": ["--trees", "8", "--folds", "3"],
}


@pytest.fixture(scope="module")
def files(dirty, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("files")
    for path in Path(dirty).glob("*.parquet"):
        if path.stem != "book_lines":
            pyarrow.csv.write_csv(pq.read_table(path), input_dir / f"{path.stem}.csv")
    (input_dir / "songs.csv").write_text(
        "release_year,points,gender\n1994,100,NA\n1995,0,\n"
    )
    (input_dir / "books").mkdir()
    books_sql = """SELECT book_id, string_agg(coalesce(text, ''), chr(10) ORDER BY line_no) AS text
        FROM (SELECT DISTINCT * FROM book_lines) GROUP BY book_id"""
    for book in run_sql(dirty, books_sql).to_pylist():
        (input_dir / "books" / f"{book['book_id']}.txt").write_text(
            book["text"], encoding="utf-8"
        )
    return str(input_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_writes_all_reports(spark, files, tmp_path, name):
    main([name, files, str(tmp_path), *QUICK_SETTINGS.get(name, [])])
    row_counts = {
        path.stem: pq.read_table(path).num_rows for path in tmp_path.iterdir()
    }
    assert row_counts.keys() == JOBS[name].reports().keys()
    # The school sample may be too small to show significant differences between states.
    assert {report for report, count in row_counts.items() if not count} <= {
        "significant_terms"
    }


@pytest.mark.parametrize(
    ("job", "report", "statement"),
    [("stories", "top_words", "story_top_words")],
)
def test_report_from_raw_files_matches_sql_on_parquet(
    spark, files, dirty, tmp_path, job, report, statement
):
    main([job, files, str(tmp_path), "--report", report])
    (report_path,) = tmp_path.iterdir()
    where_clause = "WHERE country NOT IN ('', 'NA')" if job == "food" else ""
    assert_same_rows(
        pq.read_table(report_path),
        run_sql(dirty, f"SELECT * FROM {statement} {where_clause}"),
    )


def test_existing_report_is_not_overwritten(spark, files, tmp_path):
    main(["songs", files, str(tmp_path)])
    rows = pq.read_table(tmp_path / "points_by_year.parquet").to_pylist()
    assert [tuple(row.values()) for row in rows] == [(1994, None, 20, 1, 2.0)]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(["songs", files, str(tmp_path)])


def test_saved_rating_model_scores_unrated_episodes(spark, medium, tmp_path):
    (tmp_path / "episode_lines.csv").write_text(
        "line_id,season,episode,episode_name,director,writer,speaker\n"
        "1,3,4,The Pilot,NA,NA,Nobody\n2,special,1,NA,NA,NA,NA\n"
    )
    main(["save-rating-model", medium, f"{tmp_path}/model"])
    main(
        [
            "forecast-ratings",
            str(tmp_path),
            f"{tmp_path}/out",
            "--model",
            f"{tmp_path}/model",
        ]
    )
    pilot, special = pq.read_table(tmp_path / "out").sort_by("season").to_pylist()
    assert (
        pilot["episode_key"] == "pilot"
        and 1 < pilot["pred"] < 10
        and special["pred"] is None
    )


@pytest.mark.parametrize("flag", ["--multiline", "--no-multiline"])
def test_large_csv_is_ingested_in_parallel_unless_multiline(spark, tmp_path, flag):
    (tmp_path / "a.csv").write_text("id\n" + "".join(f"{n}\n" for n in range(2000)))
    options = ["--schema", "id int", "--ids", "id", flag]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        main(["ingest-csv", f"{tmp_path}/a.csv", f"{tmp_path}/out", *options])
    table_path = tmp_path / "out" / "table.parquet"
    assert (len(list(table_path.glob("part-*"))) > 1) == (flag == "--no-multiline")
    assert sorted(pq.read_table(table_path)["id"].to_pylist()) == list(range(2000))
