"""End-to-end CLI tests, from input files to printed reports."""

import uuid
from pathlib import Path

import pytest

from playmart.cli import MAINTENANCE_TASKS, main, discover_queries
from tests.small_delivery import EVENTS, LATER_EVENTS, format_log_lines, write_delivery
from tests.support import assert_rows_equal, collect_sorted_rows, write_files

LOG_PATHS_ARGS = [
    "--log-paths",
    str(Path(__file__).parents[1] / "examples" / "log_paths.json"),
]


@pytest.fixture
def database(spark):
    return f"cli_{uuid.uuid4().hex}"


def make_delivery_args(folder, events=EVENTS):
    delivery = write_delivery(folder, events)
    return [
        "--logs",
        delivery.log_folder,
        "--songs",
        delivery.song_folder,
        *LOG_PATHS_ARGS,
    ]


def test_load_maintenance_and_report_commands(spark, database, tmp_path, capsys):
    db_args = ["--database", database]
    delivery_args = make_delivery_args(tmp_path)
    main(["rebuild", *db_args, *delivery_args])
    main(["load", *db_args, *delivery_args, "--name", "again"])
    assert spark.table(f"{database}.songplays").count() == 10
    main(["cluster", *db_args, "--buckets", "2"])
    for task in MAINTENANCE_TASKS:
        main(["maintain", task, *db_args])
    assert capsys.readouterr().out.split()[-14:][1::2] == [
        "22",
        "14",
        "4",
        "6",
        "4",
        "9",
        "5",
    ]

    main(["query", "top_listeners", database, "--output", str(tmp_path / "top")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "top")),
        [("1", "free", 2), ("2", "free", 1), ("2", "paid", 1), ("3", "free", 1)],
    )
    spark.sql("SELECT '1' AS user_id").write.parquet(str(tmp_path / "leaving"))
    main(["erase", *db_args, "--users", str(tmp_path / "leaving")])
    assert spark.table(f"{database}.songplays").count() == 3
    main(["reset", *db_args])
    assert spark.table(f"{database}.songplays").count() == 0


def test_streamed_logs_are_loaded_into_fact_table(spark, database, tmp_path):
    db_args = ["--database", database]
    main(["rebuild", *db_args, *make_delivery_args(tmp_path)])
    main(["stream", "songplays", *db_args])
    landing_folder = write_files(
        tmp_path / "landing", {"a.json": format_log_lines(LATER_EVENTS)}
    )
    main(["stream-logs", *db_args, "--logs", landing_folder, *LOG_PATHS_ARGS])
    main(["stream", "songplays", *db_args])
    main(["stream", "time", *db_args])
    assert spark.table(f"{database}.songplays").count() == 6
    assert spark.table(f"{database}.dim_time").count() == 11


def test_imported_tables_can_be_queried_by_alias(spark, database, odd):
    main(["import", odd, "--database", database])
    exported_df = spark.read.parquet(f"{odd}/songplays.parquet")
    assert spark.table(f"{database}.songplays").count() == exported_df.count()
    for name in ("users", "songs", "artists", "time"):
        dimension_df = spark.table(f"{database}.dim_{name}")
        assert_rows_equal(
            spark.sql(f"SELECT * FROM {database}.{name}"),
            collect_sorted_rows(dimension_df),
        )


def test_stage_months_and_stage_clean_files_commands(spark, database, tmp_path, capsys):
    # The truncated line is synthetic test data.
    files = {
        "2018/11/a.json": format_log_lines(EVENTS),
        "2018/12/b.json": format_log_lines([EVENTS[0], '{"cut']),
    }
    args = [
        "--database",
        database,
        "--logs",
        write_files(tmp_path, files),
        *LOG_PATHS_ARGS,
    ]
    main(["stage-months", *args, "--load-no", "1", "--prefix", "2018/12"])
    main(["stage-clean-files", *args])
    assert spark.table(f"{database}.staging_events").count() == 1 + 11
    assert "2018/12/b.json" in capsys.readouterr().out


def test_invalid_input_exits_with_error_message(database, tmp_path):
    with pytest.raises(SystemExit, match="no query 'top_lsiteners'"):
        main(["query", "top_lsiteners", database])
    with pytest.raises(SystemExit, match="staging_events refused"):
        main(
            [
                "load",
                "--database",
                database,
                *make_delivery_args(tmp_path, ["{"]),
                "--strict",
            ]
        )


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)
