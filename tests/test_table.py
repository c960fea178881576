"""Tests that table writes are atomic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from lotbook.schemas import LONG, record
from lotbook.session import CHECKPOINT_DIR_KEY, scratch_folder
from lotbook.sources.table import Table


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that opens a table of ids partitioned by ``id // 10``."""
    partition_expr = (col("id") / 10).cast("int").cast("string")
    return lambda: Table(
        spark, str(tmp_path), record(id=LONG), partition=partition_expr
    )


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_missing_table_is_empty_unless_required(reopen):
    assert reopen().read().dtypes == [("id", "bigint")]
    assert ids(reopen()) == []
    with pytest.raises(FileNotFoundError):
        reopen().require()


def test_reopening_table_loads_latest_version(spark, reopen):
    for version in range(1, 10):
        reopen().append(spark.range(version, version + 1))
        assert reopen().version == version
    assert ids(reopen()) == list(range(1, 10))


def test_partition_overwrite_preserves_other_partition_files(spark, reopen):
    table = reopen()
    table.replace(spark.range(5, 30, 10))
    original_df = table.read()
    untouched_files = table.read(["2"]).inputFiles()
    table.replace(spark.range(2), partitions=["0", "1"])
    assert ids(reopen()) == [0, 1, 25]
    assert reopen().read(["2"]).inputFiles() == untouched_files
    assert original_df.count() == 3


def test_partitions_read_from_adopted_files_until_overwritten(spark, reopen, tmp_path):
    spark.range(5, 30, 10).write.parquet(f"{tmp_path}/existing")
    reopen().adopt(f"{tmp_path}/existing")
    assert reopen().read(["1"]).count() == 1
    reopen().replace(spark.range(2), partitions=["0", "1"])
    assert ids(reopen()) == [0, 1, 25]
    assert spark.read.parquet(f"{tmp_path}/existing").count() == 3
    reopen().compact()
    assert ids(reopen()) == [0, 1, 25]
    assert not any("/existing/" in path for path in reopen().read().inputFiles())
    with pytest.raises(FileExistsError):
        reopen().adopt(f"{tmp_path}/existing")


def test_only_unreferenced_folders_are_superseded(spark, reopen):
    table = reopen()
    table.replace(spark.range(5, 20, 10))
    first_file = table.read().inputFiles()[0]
    table.replace(spark.range(1), partitions=["0"])
    assert table.superseded_folders() == []
    table.replace(spark.range(10, 11), partitions=["1"])
    assert [folder in first_file for folder in table.superseded_folders()] == [True]


def test_partition_overwrite_rejects_rows_outside_target_partitions(spark, reopen):
    reopen().replace(spark.range(5, 30, 10))
    with pytest.raises(ValueError, match="outside the partitions"):
        reopen().replace(spark.range(9, 11), partitions=["0"])
    assert ids(reopen()) == [5, 15, 25]


def test_failed_write_leaves_table_unchanged(spark, reopen):
    reopen().replace(spark.range(3))
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        reopen().replace(failing_df)
    assert ids(reopen()) == [0, 1, 2]


def test_rejects_conflicting_commit_from_stale_writer(spark, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(5))
    assert ids(reopen()) == [0]


def test_appended_folders_are_compacted_automatically(spark, reopen, monkeypatch):
    monkeypatch.setattr("lotbook.sources.table.MERGE_FOLDERS", 2)
    for row_id in range(5):
        reopen().append(spark.range(row_id, row_id + 1))
    assert ids(reopen()) == list(range(5))
    assert len({path.rpartition("/")[0] for path in reopen().read().inputFiles()}) == 2


def test_log_deduplicates_by_key_across_writes(spark, reopen):
    for end in (2, 2, 3):
        reopen().record("seen", spark.range(end), ["id"])
    assert reopen().recorded("seen").count() == 3


def test_scratch_folder_uses_configured_checkpoint_dir(spark, settings):
    scratch_folder(spark, "first")
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            CHECKPOINT_DIR_KEY: "hdfs://example.invalid/shared/",
        }
    )
    assert scratch_folder(spark, "x").startswith(
        "hdfs://example.invalid/shared/lotbook-x-"
    )
