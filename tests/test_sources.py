"""Tests for text file sources, stored tables and the shared workspace."""

import gzip
import random
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from isotherm.concurrency import run_concurrently
from isotherm.operators.aggregates import last_per_key
from isotherm.operators.parsing import parse_readings
from isotherm.sources import files, workspace
from isotherm.sources.line_archive import restore_files
from isotherm.sources.replay import split_by_range
from isotherm.sources.stored_table import StoredTable
from isotherm.sources.tables import read_table
from isotherm.sources.text import number_lines, scan_readings, scan_stations
from tests.building import make_df, write_lines
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize("split_bytes", [1_000, 128 << 20])
def test_preserves_input_order_across_split_sizes(
    spark, configure, tmp_path, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    rng = random.Random(0)
    lines_by_file = {
        name: [
            f"{rng.randrange(90)} 0 20060101 {rng.random()} 1" for _ in range(num_lines)
        ]
        for name, num_lines in [("z.txt", 200), ("a.txt", 900), ("m.txt", 60)]
    }
    lines_df = scan_readings(
        spark,
        [write_lines(tmp_path / name, lines) for name, lines in lines_by_file.items()],
    )

    numbered_lines = [
        (name, *entry)
        for name, lines in lines_by_file.items()
        for entry in enumerate(lines, 1)
    ]
    assert sorted(number_lines(lines_df).collect()) == sorted(numbered_lines)
    deduped_df = last_per_key(parse_readings(lines_df), ["station_id"]).select(
        "station_id", "temp"
    )
    assert dict(deduped_df.collect()) == {
        line.split()[0]: line.split()[3] for *_, line in numbered_lines
    }


def test_many_paths_use_single_scan_and_preserve_order(spark, tmp_path, capsys):
    names = [str(number) for number in random.Random(0).sample(range(300), 300)]
    lines_df = scan_readings(
        spark, [write_lines(tmp_path / name, [name]) for name in names + ["7"]]
    )
    lines_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert [row.line for row in lines_df.orderBy("seq").collect()] == names + ["7"]


def test_file_names_are_not_expanded_as_globs(spark, tmp_path):
    names = ["2007[b].txt", "2007b.txt", "*.txt", "{a,b} 100%20é?.txt"]
    lines_df = scan_readings(
        spark, [write_lines(tmp_path / name, [name]) for name in names]
    )
    assert [row[::2] for row in lines_df.orderBy("seq").collect()] == list(
        zip(names, names)
    )


@pytest.mark.parametrize("name", ["_2007.txt", ".2007.txt"])
def test_rejects_hidden_files_that_spark_would_skip(spark, tmp_path, name):
    empty_path = write_lines(tmp_path / "2006.txt", [])
    hidden_path = write_lines(tmp_path / name, ["line"])
    assert scan_readings(spark, [empty_path]).collect() == []
    with pytest.raises(ValueError, match=name):
        scan_readings(spark, [empty_path, hidden_path])
    with pytest.raises(ValueError, match=name):
        scan_stations(spark, hidden_path)
    write_lines(tmp_path / "parts" / name, ["line"])
    with pytest.raises(ValueError, match="parts would not be read"):
        scan_readings(spark, [str(tmp_path / "parts")])


def test_reads_part_files_in_numeric_order_and_supports_gzip(spark, tmp_path):
    write_lines(tmp_path / "2006.txt" / "part-100000", ["third", "fourth"])
    write_lines(tmp_path / "2006.txt" / "part-99999", ["first", ""])
    (tmp_path / "2007.gz").write_bytes(gzip.compress(b"fifth\n"))
    lines_df = scan_readings(
        spark, [str(tmp_path / "2006.txt"), str(tmp_path / "2007.gz")]
    )
    ordered_lines = [row.line for row in lines_df.orderBy("seq").collect()]
    assert ordered_lines == ["first", "", "third", "fourth", "fifth"]


def test_rejects_part_files_in_multiple_directories(spark, tmp_path):
    for year in (2006, 2007):
        write_lines(tmp_path / f"year={year}" / "part-00000", ["line"])
    with pytest.raises(ValueError, match="several folders"):
        scan_readings(spark, [str(tmp_path)])


def test_line_archive_round_trips_through_multiple_part_files(
    spark, configure, odd_dir
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    archive_df = read_table(spark, odd_dir, "reading_lines")
    restored_rows = sorted(
        number_lines(scan_readings(spark, restore_files(archive_df))).collect()
    )
    assert [row[::2] for row in restored_rows] == [
        row[::2] for row in sorted(archive_df.collect())
    ]


def test_restoring_missing_file_raises(spark):
    with pytest.raises(FileNotFoundError, match="2007.txt"):
        restore_files(
            make_df(spark, "reading_lines", [("2006.txt", 1, "x")]), ["2007.txt"]
        )


def test_rejects_table_missing_schema_column(spark, tmp_path):
    make_df(spark, "readings", []).drop("temp").write.parquet(
        str(tmp_path / "readings.parquet")
    )
    with pytest.raises(ValueError, match="readings lacks the columns: temp"):
        read_table(spark, str(tmp_path), "readings")


@pytest.mark.parametrize("keys", [[], [5], [-3, 0, 0, 9, 10], [-(2**63), 2**63 - 1]])
def test_replayed_batches_cover_every_row_once(spark, keys):
    df = make_df(spark, "readings", [(key,) for key in keys])
    batches = split_by_range(df, col("seq"), 3)
    assert [row.seq for batch in batches for row in batch.collect()] == keys


def test_materializes_intermediate_results_in_configured_directory(
    spark, configure, tmp_path
):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({workspace.SHARED_FOLDER_SETTING: str(tmp_path)})
    write_lines(tmp_path / "other.txt", ["not ours"])
    with workspace.temporary_results(spark):
        assert workspace.materialize(spark.range(3), "test").count() == 3
        assert list(tmp_path.rglob("*.parquet"))
    assert [path.name for path in tmp_path.iterdir()] == ["other.txt"]
    assert (
        str(tmp_path) in workspace.materialize(spark.range(3), "test").inputFiles()[0]
    )


def test_concurrent_actions_share_temp_directory_and_are_awaited_on_failure(spark):
    scratch_paths = []

    def slow_action():
        time.sleep(0.2)
        scratch_paths.append(workspace.make_scratch_path(spark, "slow"))

    with workspace.temporary_results(spark), pytest.raises(ZeroDivisionError):
        scratch_paths.append(workspace.make_scratch_path(spark, "caller"))
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert Path(scratch_paths[0]).parent == Path(scratch_paths[1]).parent


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_metadata_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "note.json")
    files.write_new_text(spark, path, "première")
    with pytest.raises(FileExistsError):
        files.write_new_text(spark, path, "second")
    assert files.read_text(spark, path) == "première"


class TestStoredTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        schema = "file_name string, line_no bigint"
        return StoredTable(spark, str(tmp_path), schema, col("file_name"))

    @pytest.fixture
    def rows(self, spark):
        return lambda *values: make_df(spark, "reading_lines", values)

    def test_starts_empty(self, table):
        assert table.read().collect() == [] and table.read().columns == [
            "file_name",
            "line_no",
        ]

    def test_append_is_idempotent_per_batch_id(self, table, rows):
        table.append(rows(("a", 1)), "first")
        table.append(rows(("a", 1)), "first")
        table.append(rows(("a", 2)), "second")
        assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 2)]

    def test_replace_overwrites_only_specified_partitions(self, table, rows):
        special_char_key = "b [1]/*=100% é"
        table.append(rows(("a", 1), (special_char_key, 2), ("c", 3)))
        table.replace(rows((special_char_key, 20)), partitions=[special_char_key, "c"])
        assert collect_sorted_rows(table.read()) == [("a", 1), (special_char_key, 20)]
        assert collect_sorted_rows(table.read([special_char_key])) == [
            (special_char_key, 20)
        ]

    def test_reads_have_snapshot_isolation(self, table, rows):
        table.append(rows(("a", 1)))
        snapshot_df = table.read()
        table.replace(snapshot_df.withColumn("line_no", col("line_no") + 1))
        assert (
            collect_sorted_rows(snapshot_df),
            collect_sorted_rows(table.read()),
        ) == ([("a", 1)], [("a", 2)])
        [unused_dir] = table.unused_folders()
        assert Path(unused_dir).name in snapshot_df.inputFiles()[0]

    def test_commits_are_visible_across_instances(self, spark, tmp_path, rows):
        table_a, table_b = (
            StoredTable(spark, str(tmp_path), "line_no bigint") for _ in range(2)
        )
        for line_no, writer in enumerate([table_a, table_b, table_b, table_a]):
            writer.append(rows(("a", line_no)))
        assert (
            collect_sorted_rows(table_a.read())
            == collect_sorted_rows(table_b.read())
            == [(0,), (1,), (2,), (3,)]
        )

    def test_failed_write_is_not_committed(self, spark, table, rows):
        table.append(rows(("a", 1)))
        fail_on_last_row = "if(id < 7, id, raise_error('lost')) AS line_no"
        failing_df = spark.range(8).selectExpr("'a' AS file_name", fail_on_last_row)
        with pytest.raises(PySparkException):
            table.replace(failing_df, "second")
        assert collect_sorted_rows(table.read()) == [("a", 1)] and not table.has_batch(
            "second"
        )


def test_persists_to_disk_only_and_unpersists_on_failure(spark):
    df = spark.range(17)
    with pytest.raises(RuntimeError), workspace.kept_in_place(df) as persisted_df:
        assert (
            persisted_df.storageLevel.useDisk
            and not persisted_df.storageLevel.useMemory
        )
        raise RuntimeError
    assert not df.storageLevel.useDisk
