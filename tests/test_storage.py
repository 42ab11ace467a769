"""Test table storage and scratch data."""

from types import SimpleNamespace

import pytest

from rxmart import filesystem
from rxmart.scratch import CHECKPOINT_SETTING, materialize, new_scratch_path, shared_dir
from rxmart.sources import versions
from rxmart.sources.database import Database, UncommittedTableError
from tests.support import assert_rows, create_df, settings


def test_store_overwrites_entire_table_even_in_dynamic_overwrite_mode(spark, database):
    schema = "value int, part int"
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        database.store(
            create_df(spark, schema, (1, 1), (2, 2)), "t", partition_by=["part"]
        )
        database.store(create_df(spark, schema, (3, 1)), "t", partition_by=["part"])
    assert_rows(database.read("t"), (3, 1))
    assert_rows(database.store(create_df(spark, "other string", ("x",)), "t"), ("x",))


def test_replace_partitions_can_read_from_target_table(spark, database):
    df = create_df(spark, "part int, value int", (1, 10), (2, 20))
    stored = database.store(df, "t", partition_by=["part"])
    updates = stored.where("part = 2").selectExpr(
        "value + 1 AS value", "explode(array(2, 3)) part"
    )
    database.replace_partitions(updates, "t")
    assert_rows(database.read("t").select("part", "value"), (1, 10), (2, 21), (3, 21))


def test_replace_partitions_rejects_unpartitioned_table(spark, database):
    stored = database.store(spark.range(2), "t")
    with pytest.raises(ValueError, match="no partitions"):
        database.replace_partitions(stored, "t")


def test_tables_are_recovered_from_storage_location(spark, database):
    df = create_df(spark, "value decimal(9, 4), part int", (None, 1))
    database.store(df, "t", "it's kept", ["part"], notes={"shards": 3})

    reopened = Database(spark, f"{database.name}_later", database.location)
    assert_rows(reopened.read("t"), (None, 1))
    assert spark.catalog.getTable(reopened.qualified("t")).description == "it's kept"
    assert reopened.finished("t").notes == {"shards": 3}


def test_database_location_is_fixed_at_creation(spark, tmp_path):
    location = tmp_path / "it's 100% é"
    Database(spark, "placed", f"{location}/").store(spark.range(1), "t")
    assert (location / "t" / versions.COMMIT_FILES[0]).exists()
    assert_rows(Database(spark, "placed").read("t"), (0,))
    with pytest.raises(ValueError, match="lies in"):
        Database(spark, "placed", str(tmp_path))


def test_read_falls_back_to_previous_version_when_commit_file_is_corrupt(
    spark, database
):
    def corrupt_commit_file(name):
        filesystem.write_text(
            spark, f"{database.folder('t')}/{name}", '{"columns": {"id"'
        )

    database.store(spark.range(1), "t")
    database.store(spark.range(2), "t")
    corrupt_commit_file(versions.COMMIT_FILES[1])
    assert_rows(database.read("t"), (0,))
    corrupt_commit_file(versions.COMMIT_FILES[0])
    with pytest.raises(UncommittedTableError):
        database.read("t")


def test_failed_or_unpublished_write_keeps_previous_version_readable(spark, database):
    database.store(spark.range(1), "t")
    with pytest.raises(Exception, match="bad record"):
        database.store(
            spark.range(9).where("assert_true(id < 8, 'bad record') is null"), "t"
        )
    draft = database.draft(spark.range(5, 6), "t")
    assert_rows(spark.table(database.qualified("t")), (0,))
    assert_rows(database.read("t"), (0,))
    assert_rows(database.publish(draft), (5,))


@pytest.mark.parametrize(
    ("owner", "step", "expected"), [(versions, "issue", 0), (Database, "_repoint", 1)]
)
def test_replace_partitions_is_atomic_when_interrupted(
    spark, database, owner, step, expected
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    database.store(
        create_df(spark, "value int, part int", (0, 1), (0, None)), "t", None, ["part"]
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(owner, step, raise_interrupt)
        database.replace_partitions(
            database.read("t").selectExpr("1 AS value", "part"), "t"
        )
    assert_rows(database.read("t"), (expected, 1), (expected, None))


def test_cleanup_removes_only_versions_from_current_run(spark, database, monkeypatch):
    def write_version():
        database.store(spark.range(1), "t")
        return database.finished("t").folder

    previous_run_dir = write_version()
    monkeypatch.setattr(versions, "_written_here", set())
    version_dirs = [previous_run_dir, write_version(), write_version(), write_version()]
    assert [filesystem.exists(spark, path) for path in version_dirs] == [
        True,
        False,
        True,
        True,
    ]
    assert database.unused_folders() == [previous_run_dir]


def test_store_rejects_existing_managed_table(spark, database):
    spark.range(1).write.saveAsTable(database.qualified("theirs"))
    with pytest.raises(ValueError, match="managed table"):
        database.store(spark.range(2), "theirs")


def test_database_accepts_catalog_qualified_name(spark, database):
    qualified_db = Database(spark, f"spark_catalog.{database.name}")
    qualified_db.store(
        create_df(spark, "value int, part int", (1, 2)), "t", partition_by=["part"]
    )
    assert_rows(spark.sql(f"SELECT * FROM spark_catalog.{database.name}.t"), (1, 2))


@pytest.mark.parametrize("name", ["", "..", "a/b", "_progress"])
def test_store_rejects_unsafe_table_names(spark, database, name):
    with pytest.raises(ValueError, match="not a valid table name"):
        database.store(spark.range(1), name)


def test_scratch_data_uses_shared_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.sparkContext.getCheckpointDir()
    )
    assert spark.conf.get(CHECKPOINT_SETTING, "") in shared_dir(spark)
    assert_rows(materialize(spark.range(2)), (0,), (1,))


def test_shared_dir_requires_configured_checkpoint_dir_on_cluster():
    checkpoint_dirs = []
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    context.setCheckpointDir = checkpoint_dirs.append
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    shared_dir(
        SimpleNamespace(sparkContext=context, conf={CHECKPOINT_SETTING: "hdfs:///work"})
    )
    assert checkpoint_dirs == ["hdfs:///work"]
