from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from docketlake.operators.frames import (
    constant_table,
    materialize,
    materialize_concurrently,
)
from docketlake.session import new_scratch_path, get_shared_folder, temporary_scratch
from docketlake.sources.warehouse import (
    Append,
    Replace,
    ReplaceKeys,
    Warehouse,
    open_tables,
)
from tests.support import table, values, write_tables


@pytest.fixture
def rows(spark):
    return lambda *records: constant_table(spark, records, "key string, value int")


def test_writes_accumulate_and_persist_after_reopening(spark, tmp_path, rows):
    warehouse = Warehouse(spark, tmp_path)
    assert warehouse.write(
        t=Replace(rows(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    ) == {"t": 4}
    snapshot_df = warehouse["t"]
    warehouse.write(t=ReplaceKeys(rows(("a", 5), (None, 6)), ["key"]))
    warehouse.write(t=ReplaceKeys(rows(), ["key"], keys=rows(("b", 0))))
    warehouse.write(t=Append(rows(("b", 7))))
    assert values(Warehouse(spark, tmp_path)["t"], "value") == [5, 6, 7]
    assert values(snapshot_df, "value") == [1, 2, 3, 4]

    warehouse.compact("t")
    assert values(warehouse["t"], "value") == [5, 6, 7]
    assert len({path.rsplit("/", 1)[0] for path in warehouse["t"].inputFiles()}) == 1


def test_failed_transaction_rolls_back(spark, tmp_path, rows):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.write(t=Replace(rows(("a", 1))))
    with pytest.raises(PySparkException), warehouse.transaction():
        warehouse.counters["runs"] = 1
        warehouse.write(t=Append(rows(("b", 2))))
        assert values(warehouse["t"], "value") == [1, 2]
        warehouse.write(
            u=Replace(spark.range(1).filter(assert_true(col("id") > 0).isNull()))
        )
    for instance in (warehouse, Warehouse(spark, tmp_path)):
        assert (list(instance), instance.counters, values(instance["t"], "value")) == (
            ["t"],
            {},
            [1],
        )


def test_conflicting_write_is_rejected(spark, tmp_path, rows):
    first_writer = Warehouse(spark, tmp_path)
    second_writer = Warehouse(spark, tmp_path)
    first_writer.write(t=Replace(rows(("a", 1))))
    with pytest.raises(FileExistsError):
        second_writer.write(t=Replace(rows(("b", 2))))
    assert values(Warehouse(spark, tmp_path)["t"], "value") == [1]


def test_writes_overlay_base_tables_without_modifying_them(spark, tmp_path):
    base_dir = write_tables(
        tmp_path / "base [1]", query_log=[{"query_id": 1}, {"query_id": 2}]
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse {2}", base_dir)
    warehouse.write(query_log=Append(table(spark, "query_log", [{"query_id": 3}])))
    fork = Warehouse.scratch(spark, warehouse.root)
    delete_keys_df = spark.range(2, 4).toDF("query_id")
    fork.write(
        query_log=ReplaceKeys(
            table(spark, "query_log", []), ["query_id"], keys=delete_keys_df
        )
    )
    assert values(open_tables(spark, base_dir)["query_log"], "query_id") == [1, 2]
    assert values(open_tables(spark, warehouse.root)["query_log"], "query_id") == [
        1,
        2,
        3,
    ]
    assert values(fork["query_log"], "query_id") == [1]
    assert fork["dataset"].isEmpty() and "dataset" not in fork


def test_temporary_scratch_removes_only_its_own_files(spark):
    retained_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        temp_files = [
            path
            for df in materialize_concurrently(retained_df, retained_df)
            for path in df.inputFiles()
        ]
    assert temp_files and not any(
        Path(urlparse(path).path).exists() for path in temp_files
    )
    assert retained_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert new_scratch_path(mock_spark, "table").startswith("hdfs:///shared/table-")
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")
