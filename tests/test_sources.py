"""Tests for CSV, database and warehouse round trips, and for scratch space management."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from bidtrail.functions.times import in_time_range
from bidtrail.sources.csv import export_csv, load_csv
from bidtrail.sources.files import Folder
from bidtrail.sources.scratch import (
    ScratchSpace,
    materialize,
    new_scratch_path,
    get_shared_folder,
)
from bidtrail.sources.warehouse import Table, Warehouse
from tests.comparison import assert_same_rows
from tests.frames import create_df
from tests.tangled_tables import EDGE_CASE_TEXTS

# Generate strings from characters that CSV readers and writers treat specially.
edge_case_text = st.none() | st.text(alphabet='\\N",\r\n\t #a\x00\ufeffÖ😀', max_size=5)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(st.tuples(edge_case_text, edge_case_text), min_size=150, max_size=200)
)
@example(
    rows=[(a, b) for a in [*EDGE_CASE_TEXTS, None] for b in [*EDGE_CASE_TEXTS, None]]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, rows):
    path = new_scratch_path(spark, "export")
    export_csv(create_df(spark, "a STRING, b STRING", rows), path)
    assert_same_rows(load_csv(spark, path, "a STRING, b STRING"), rows)


def test_csv_round_trip_preserves_numbers_and_microseconds(spark, tmp_path):
    schema = "n BIGINT, price DECIMAL(28,6), flag BOOLEAN, ts TIMESTAMP"
    rows = [
        (
            2**63 - 1,
            Decimal("0.000001"),
            True,
            datetime(2025, 11, 2, 8, 30, 0, 123_456),
        ),
        (-1, Decimal("1200.500000"), False, datetime(2025, 11, 2, 9, 30, 0, 123_456)),
        (None, None, None, None),
    ]
    export_csv(create_df(spark, schema, rows), str(tmp_path / "export"))
    assert_same_rows(load_csv(spark, str(tmp_path / "export"), schema), rows)


def test_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    export_csv(
        create_df(spark, "a STRING, b STRING", [("1", "2")]), str(tmp_path / "export")
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_csv(spark, str(tmp_path / "export"), "b STRING, a STRING").collect()


NUMBERS = Table("numbers", "The test's numbers")


def test_table_can_be_overwritten_from_its_own_data(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    before_df = warehouse.replace(NUMBERS, spark.range(3))
    warehouse.replace(NUMBERS, before_df.selectExpr("id * 2 AS id"), step="doubled")
    reopened = Warehouse(spark, str(tmp_path))
    assert_same_rows(reopened.read(NUMBERS), [(0,), (2,), (4,)])
    assert_same_rows(before_df, [(0,), (1,), (2,)])
    assert reopened.manifest(NUMBERS).description == NUMBERS.description
    assert reopened.notes(NUMBERS) == {"step": "doubled"}
    assert len(reopened.unused_folders(NUMBERS)) == 1


def test_failed_write_preserves_previous_table_version(spark):
    warehouse = Warehouse(spark)
    failing_df = spark.range(9).selectExpr("IF(id = 8, raise_error('lost'), id) AS id")
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(NUMBERS, failing_df)
    with pytest.raises(FileNotFoundError):
        warehouse.read(NUMBERS)
    warehouse.replace(NUMBERS, spark.range(1))
    with pytest.raises(Exception, match="lost"):
        warehouse.append(NUMBERS, failing_df)
    assert_same_rows(warehouse.read(NUMBERS), [(0,)])


def test_conflicting_write_to_same_version_is_rejected(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("manifests/1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("manifests/1.json", "second")
    assert (folder.names("manifests"), folder.read_text("manifests/1.json")) == (
        ["1.json"],
        "first",
    )


def read_keys_per_file(table):
    return [
        pq.read_table(path.removeprefix("file://"))["key"].to_pylist()
        for path in sorted(table.inputFiles())
    ]


def test_layouts_sort_rows_and_split_hot_key_across_files(spark, configure):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 500, id % 1000) AS key", "xxhash64(id) AS value"
    )
    warehouse = Warehouse(spark)
    ordered = read_keys_per_file(
        warehouse.replace(Table("ordered", "", ordered_by=("key",)), skewed_df)
    )
    clustered = read_keys_per_file(
        warehouse.replace(Table("clustered", "", clustered_by=("key",)), skewed_df)
    )
    assert sum(ordered, []) == sorted(sum(clustered, []))
    assert all(keys == sorted(keys) for keys in clustered)
    for keys_per_file in (ordered, clustered):
        assert max(keys.count(500) for keys in keys_per_file) < 15_000


def test_partition_overwrite_affects_only_target_even_with_empty_input(spark):
    table = Table("parts", "", divided_by="part")
    warehouse = Warehouse(spark)
    df = create_df(spark, "part STRING, n INT", [("a", 1), ("b", 2), ("c", 3)])
    before_df = warehouse.replace(table, df)
    warehouse.replace_division(table, "b", df.withColumn("n", F.lit(9)))
    warehouse.replace_division(table, "c", df.filter("false"))
    after_df = warehouse.read(table)
    assert_same_rows(after_df, [("a", 1), ("b", 9)])
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 1


def test_appended_folders_are_compacted_at_threshold(spark, monkeypatch):
    monkeypatch.setattr("bidtrail.sources.warehouse.FOLDERS_PER_MERGE", 3)
    warehouse, folder_counts = Warehouse(spark), []
    for index in range(10):
        warehouse.append(NUMBERS, spark.range(index, index + 1, numPartitions=1))
        folder_counts.append(len(warehouse.manifest(NUMBERS).folders))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert_same_rows(warehouse.read(NUMBERS), spark.range(10))


def test_scratch_files_are_written_to_session_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(path.startswith(checkpoint_uri) for path in files)


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://cluster.example", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_dir_is_rejected(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_space_deletes_only_its_own_files(spark):
    def exists(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    unmanaged_df = materialize(spark.range(1), "lasting")
    with ScratchSpace() as scratch:
        older_df, newer_df = (
            scratch.materialize(spark.range(1), "pass") for _ in range(2)
        )
        scratch.free(keep=1)
        assert (exists(older_df), exists(newer_df)) == (False, True)
    assert (exists(newer_df), exists(unmanaged_df)) == (False, True)


def test_tables_and_scratch_files_use_zstd_compression(spark):
    df = spark.range(3, numPartitions=1)
    for written_df in (
        Warehouse(spark).replace(NUMBERS, df),
        materialize(df, "numbers"),
    ):
        (path,) = written_df.inputFiles()
        assert (
            pq.read_metadata(path.removeprefix("file://"))
            .row_group(0)
            .column(0)
            .compression
            == "ZSTD"
        )
