import json
from datetime import datetime

import pytest

from leadflow.schemas import BIGINT, schema
from leadflow.sinks.export import export_json
from leadflow.sinks.tables import AppendTable, ConcurrentWriteError, StoredTable
from leadflow.workspace import resolve_output_folder
from tests.support import keyed

ID_SCHEMA = schema(id=BIGINT)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_create_does_not_overwrite_existing_table(spark, tmp_path):
    assert ids(StoredTable(spark, tmp_path / "empty", ID_SCHEMA).create().read()) == []
    StoredTable(spark, tmp_path, initial=spark.range(2)).create()
    assert ids(
        StoredTable(spark, tmp_path, initial=spark.range(9)).create().read()
    ) == [0, 1]


def test_partial_write_is_not_visible_to_readers(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.publish(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.publish(
            spark.range(0, 40, 1, 4).selectExpr(
                "IF(id = 39, raise_error('disk full'), id) AS id"
            )
        )

    assert ids(StoredTable(spark, tmp_path).read()) == [0, 1]
    assert ids(table.publish(table.read().selectExpr("id + 5 AS id"))) == [5, 6]


def test_upserts_are_merged_on_read_and_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(StoredTable, "MAX_PENDING_CHANGES", 2)
    table = StoredTable(
        spark, tmp_path, key=("k",), initial=spark.sql("SELECT 'old' AS k, -1 AS v")
    )
    expected = {"old": -1}
    for value, key in enumerate(["a", None, "a", None, "old"]):
        table.amend(
            spark.sql(
                "SELECT string(:key) AS k, :value AS v", {"key": key, "value": value}
            )
        )
        expected[key] = value
        assert (
            keyed(StoredTable(spark, tmp_path, key=("k",)).read(), "k", "v") == expected
        )

    assert len(table.read().inputFiles()) <= 3
    with pytest.raises(ValueError, match="give its key"):
        StoredTable(spark, tmp_path).read()


def test_table_instance_expires_only_its_own_snapshots(spark, tmp_path):
    first_snapshot_df = StoredTable(spark, tmp_path).publish(spark.range(1))
    table = StoredTable(spark, tmp_path)
    for row_count in (2, 3, 4):
        table.publish(spark.range(row_count))

    assert ids(first_snapshot_df) == [0]
    assert sorted(
        int(snapshot_dir.name[:10]) for snapshot_dir in tmp_path.iterdir()
    ) == [1, 3, 4]
    assert len(table.superseded()) == 2


def test_append_is_idempotent_and_rejects_out_of_order_batches(spark, tmp_path):
    table = AppendTable(spark, tmp_path, ID_SCHEMA)
    assert ids(table.read()) == []
    for batch_id in (0, 2, 2):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    with pytest.raises(ConcurrentWriteError):
        table.append(spark.range(1), 1)

    assert (ids(table.read()), ids(table.read(before=2))) == ([0, 2], [0])


def test_export_overwrites_previous_output_and_writes_explicit_nulls(spark, tmp_path):
    export_dir = tmp_path / "export"
    export_json(spark.range(3), str(export_dir))
    df = spark.createDataFrame(
        [(datetime(2025, 1, 2, 3, 4, 5, 999_999), float("nan"))],
        "at timestamp_ntz, x double",
    )

    assert (
        export_json(df, str(export_dir)).count()
        == spark.read.json(str(export_dir)).count()
        == 1
    )
    lines = [
        line
        for file in export_dir.rglob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert list(map(json.loads, lines)) == [{"at": "2025-01-02 03:04:05", "x": None}]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(session_with, tmp_path):
    allow_core_overrides = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    spark = session_with(
        {**allow_core_overrides, "spark.checkpoint.dir": str(tmp_path)}
    )

    assert resolve_output_folder(spark).startswith(f"{tmp_path}/")
    assert resolve_output_folder(spark) != resolve_output_folder(spark)
