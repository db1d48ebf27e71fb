"""Tests for warehouse tables, the shared scratch directory and CSV exports."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from alertsift.operators import keyed
from alertsift.session import overriding
from alertsift.sources import scratch
from alertsift.sources import warehouse as warehouse_module
from alertsift.sources.catalog import filter_and_limit
from alertsift.sources.exports import write_csv
from alertsift.sources.warehouse import Table
from tests.support import assert_rows_equal, read_csv

SCHEMA = "id string, n int"


def test_missing_table(warehouse):
    assert not warehouse.table("things").exists()
    with pytest.raises(FileNotFoundError):
        warehouse.read("things")
    assert warehouse.scores("new").read().collect() == []


def test_writes_do_not_modify_base_files(spark, frame, tmp_path):
    frame(SCHEMA, ("a", 1)).write.parquet(str(tmp_path / "base"))
    original_files = {path: path.read_bytes() for path in (tmp_path / "base").iterdir()}
    table = Table(spark, tmp_path / "table", base=str(tmp_path / "base"))
    assert table.append(frame("id string, note string", ("b", "new column"))).count == 1
    assert_rows_equal(table.read(), [("a", 1, None), ("b", None, "new column")])
    assert_rows_equal(table.added().select("id"), [("b",)])
    table.replace(table.read().where("id = 'b'").select("id"))
    assert_rows_equal(table.read(), [("b",)])
    assert {
        path: path.read_bytes() for path in (tmp_path / "base").iterdir()
    } == original_files


@pytest.mark.parametrize("operation", ["append", "upsert", "replace"])
def test_failed_write_leaves_table_unchanged(spark, frame, warehouse, operation):
    table = warehouse.table("things")
    table.append(frame(SCHEMA, ("a", 1)))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "string(id) AS id", "int(if(id = 3, raise_error('disk on fire'), id)) AS n"
    )
    with pytest.raises(Exception, match="disk on fire"):
        getattr(table, operation)(failing_df)
    assert_rows_equal(table.read(), [("a", 1)])


def test_read_snapshot_is_isolated_from_replace(frame, warehouse):
    table = warehouse.table("things")
    table.append(frame(SCHEMA, ("a", 1)))
    snapshot_df = table.read()
    table.replace(frame(SCHEMA, ("b", 2)))
    assert_rows_equal(snapshot_df, [("a", 1)])
    assert len(table.unused_folders()) == 1


def test_conflicting_commit_is_rejected(frame, warehouse):
    table = warehouse.table("things")
    with pytest.raises(FileExistsError):
        table.append(
            frame(SCHEMA, ("slow", 1)),
            before_commit=lambda _: table.append(frame(SCHEMA, ("fast", 2))),
        )
    assert_rows_equal(table.read(), [("fast", 2)])


def test_column_type_change_is_rejected(frame, warehouse):
    warehouse.table("things").append(frame(SCHEMA, ("a", 1)))
    with pytest.raises(TypeError, match="stored table: n"):
        warehouse.table("things").append(frame("id string, n string", ("b", "one")))


def test_upserts_match_dict_updates_across_compactions(frame, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_FOLDERS", 2)
    table, expected = warehouse.table("things"), {}
    for batch in (
        {"a": 1, None: 1},
        {"a": None, "b": 2},
        {},
        {None: 3, "b": 3},
        {"c": 4},
        {"a": 5},
        {"c": 6},
    ):
        table.upsert(frame(SCHEMA, *batch.items()))
        expected |= batch
        assert_rows_equal(table.read(), list(expected.items()))


@pytest.mark.parametrize(
    "operation, writes", [("upsert", 1), ("upsert", 40), ("append", 20)]
)
def test_small_writes_preserve_change_feed_and_historical_files(
    spark, frame, tmp_path, operation, writes
):
    frame(SCHEMA, ("base", 0)).write.parquet(str(tmp_path / "base"))
    table = Table(spark, tmp_path / "table", base=str(tmp_path / "base"))
    history_df = table.append(
        spark.range(1_000).selectExpr("string(id) AS id", "0 AS n")
    ).rows
    start_version = table.changes(None).stamp
    new_rows = [(f"new-{i}", i) for i in range(writes)]
    for row in new_rows:
        getattr(table, operation)(frame(SCHEMA, row))

    files = table.read().inputFiles()
    assert set(history_df.inputFiles()) <= set(files) - set(
        table.changes(start_version).rows.inputFiles()
    )
    assert (
        len({path.rpartition("/")[0] for path in files})
        <= warehouse_module.MAX_FOLDERS + 2
    )
    for _ in ("as written", "compacted"):
        assert_rows_equal(table.changes(start_version).rows, new_rows)
        assert_rows_equal(table.changes(start_version + writes - 1).rows, new_rows[-1:])
        assert table.added().count() == 1_000 + writes
        assert_rows_equal(
            table.read_flagged("is_added").where("NOT is_added"), [("base", 0, False)]
        )
        table.compact()


def test_marks_are_committed_with_append_and_cleared_by_replace(frame, warehouse):
    table = warehouse.table("things")
    table.append(frame(SCHEMA), marks={"source": 3})
    start_version = table.changes(None).stamp
    assert table.mark("source") == 3 and not table.changes(start_version).is_whole
    table.replace(frame(SCHEMA))
    assert table.mark("source") is None and table.changes(start_version).is_whole


def test_shallow_clone_shares_files_and_updates_independently(frame, warehouse):
    source = warehouse.table("source")
    clone = warehouse.table("copy")
    for i in range(3):
        source.upsert(frame(f"{SCHEMA}, legacy int", ("a", i, 9)))
    clone.adopt(source, ["id", "n"])
    source.replace(frame(SCHEMA, ("b", 0)))
    assert_rows_equal(clone.read(), [("a", 2)])
    assert source.unused_folders() == []
    clone.upsert(frame(SCHEMA, ("a", 7)))
    assert_rows_equal(clone.read(), [("a", 7)])
    clone.compact()
    assert len(source.unused_folders()) == 3


def test_resyncing_clone_with_same_source_is_incremental(frame, warehouse):
    source, other, clone = (
        warehouse.table(name) for name in ("source", "other", "copy")
    )

    def sync_and_get_changes(table):
        start_version = clone.stamp()
        clone.adopt(table, ["id", "n"])
        return clone.changes(start_version)

    for i in range(3):
        other.upsert(frame(SCHEMA, ("z", i)))
    source.append(frame(SCHEMA, ("a", 1)))
    assert (
        sync_and_get_changes(other).is_whole and sync_and_get_changes(source).is_whole
    )
    source.append(frame(SCHEMA, ("b", 2)))
    assert not (changes := sync_and_get_changes(source)).may_revise
    assert_rows_equal(changes.rows, [("b", 2)])
    assert_rows_equal(sync_and_get_changes(source).rows, [])
    source.upsert(frame(SCHEMA, ("a", 3)))
    source.compact()
    assert (changes := sync_and_get_changes(source)).may_revise
    assert_rows_equal(changes.rows, [("a", 3)])
    clone.upsert(frame(SCHEMA, ("own", 4)))
    assert sync_and_get_changes(source).is_whole
    source.replace(frame(SCHEMA))
    assert sync_and_get_changes(source).is_whole


def test_deleted_key_stays_deleted_until_reinserted(frame, warehouse):
    table = warehouse.table("things")
    table.append(frame(SCHEMA, ("a", 1), ("b", 1), ("c", None)))
    assert_rows_equal(
        table.upsert(frame(SCHEMA, ("a", 0), ("b", 0)), removing="n = 0").rows, []
    )
    table.upsert(frame(SCHEMA, ("b", 5)))
    for _ in ("as written", "compacted"):
        assert_rows_equal(table.read(), [("b", 5), ("c", None)])
        table.compact()


def test_compaction_merges_appends_and_excludes_base(frame, stocked):
    table = stocked.table("alert_labels")
    for i in range(3):
        table.append(frame("id string, is_important int", (f"new-{i}", 1)))
    expected_df = table.read()
    table.compact()
    assert_rows_equal(table.read(), expected_df)
    assert table.added().count() == len(table.unused_folders()) == 3


def test_merge_operators(frame):
    target_df = frame(SCHEMA, ("a", 1), ("b", 2))
    batch_df = frame(SCHEMA, ("b", 0), ("c", 9), ("c", 3))
    assert_rows_equal(
        keyed.exclude_processed(keyed.first_per_key(batch_df, ["id"], "n"), target_df),
        [("c", 3)],
    )
    assert_rows_equal(
        keyed.upsert(target_df, keyed.last_per_key(batch_df, ["id"], "n")),
        [("a", 1), ("b", 0), ("c", 9)],
    )
    updates_df = frame("id string, n int, extra int", ("b", None, 7), ("z", 1, 1))
    assert_rows_equal(
        keyed.update_columns(target_df, updates_df, {"n": 0, "extra": 0}),
        [("a", 1, 0), ("b", None, 7)],
    )


def test_filter_and_limit(spark):
    df = spark.range(10)
    assert [
        filter_and_limit(df, "id > 3", limit).count() for limit in (None, 0, -1, 2)
    ] == [6, 6, 6, 2]


def test_csv_round_trips_special_characters_and_never_overwrites(
    spark, frame, tmp_path
):
    texts = [
        'a,"b"',
        "line\nbreak",
        "back\\slash\\",
        " padded ",
        "",
        None,
        "#first",
        "ünï",
    ]
    df = frame("text string, n int", *((text, n) for n, text in enumerate(texts)))
    path = str(tmp_path / "out")
    assert write_csv(df, path) == len(texts)
    assert_rows_equal(read_csv(spark, path, df.schema), df)
    with pytest.raises(AnalysisException):
        write_csv(df, path)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head.test:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_overridden_spark_conf_is_restored(spark):
    original_conf = spark.conf.getAll
    with overriding(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.sql.cbo.enabled": "true"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf
