"""Tests for the line-based and whole-file readers."""

import gzip

from playmart.sources.files import read_lines, read_numbered_lines, read_whole_files
from tests.support import assert_rows_equal, settings, write_files


def test_reads_lines_recursively_with_relative_paths(spark, tmp_path):
    files = {"a.json": "one\ntwo", "x=1/y z/b+%41é.json": "three\r\nfo\rur\n"}
    folder = write_files(tmp_path / "odd [root] 100%", files)
    assert_rows_equal(
        read_lines(spark, folder).drop("line_no"),
        [
            ("a.json", "one"),
            ("a.json", "two"),
            ("x=1/y z/b+%41é.json", "three\r"),
            ("x=1/y z/b+%41é.json", "fo\rur"),
        ],
    )


def test_prefix_limits_scan_to_subfolder(spark, tmp_path):
    folder = write_files(tmp_path, {"01/a.json": "january", "02/b.json": "february"})
    records_df = read_lines(spark, f"file://{folder}/", "02/")
    assert len(records_df.inputFiles()) == 1
    assert_rows_equal(records_df, [("02/b.json", None, "february")])


def test_reads_compressed_logs(spark, tmp_path):
    (tmp_path / "a.json.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    records_df = read_numbered_lines(spark, str(tmp_path))
    assert_rows_equal(records_df, [("a.json.gz", 1, "one"), ("a.json.gz", 2, "two")])


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "long": [f"line {n}" * (n % 4) for n in range(300)],
        "short": ["", "only"],
    }
    folder = write_files(
        tmp_path,
        {name: "\n".join(lines) + "\n" for name, lines in lines_by_file.items()},
    )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 300,
        "spark.sql.files.openCostInBytes": 1,
    }
    with settings(spark, small_split_conf):
        assert read_lines(spark, folder).rdd.getNumPartitions() > 10
        assert_rows_equal(
            read_numbered_lines(spark, folder),
            [
                (name, n, line)
                for name, lines in lines_by_file.items()
                for n, line in enumerate(lines, 1)
            ],
        )


def test_reads_one_record_per_file_with_bounded_partition_count(spark, tmp_path):
    files = {f"{n % 3}/{n % 5}/{n}.json": f'{{\n"n": {n}\n}}' for n in range(600)}
    records_df = read_whole_files(spark, write_files(tmp_path, files))
    assert records_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert_rows_equal(records_df, [(path, 1, text) for path, text in files.items()])
