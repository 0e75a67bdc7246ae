"""Tests for versioned tables and scratch directories."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from carebeacon.schemas import EVENTS, IDENTIFIERS, REGISTRY_TABLES
from carebeacon.sources import versions
from carebeacon.sources.scratch import materialize, scratch_scope
from carebeacon.sources.tables import (
    create_empty_tables,
    create_local_dataframe,
    read_table,
    create_shallow_clone,
)
from carebeacon.sources.versions import (
    Append,
    ConcurrentUpdateError,
    Replace,
    ReplacePartitions,
    Upsert,
    open_version,
    publish,
    list_unreferenced_data_dirs,
)
from tests.rows import identifier, table, values, write_registry


def test_draft_is_not_visible_until_published(spark, tmp_path):
    data_dir = str(tmp_path)
    v1 = publish(spark, data_dir, {"a": spark.range(1), "b": spark.range(2)})
    draft = v1.draft().write(
        {"a": Replace(spark.range(5, 6)), "b": Append(spark.range(7, 8))}
    )
    assert values(read_table(spark, data_dir, "a"), "id") == [0]

    draft.publish()
    assert values(read_table(spark, data_dir, "a"), "id") == [5]
    assert values(read_table(spark, data_dir, "b"), "id") == [0, 1, 7]
    assert values(open_version(spark, data_dir, 1).read("b"), "id") == [0, 1]


def test_publish_from_stale_version_raises_concurrent_update_error(spark, tmp_path):
    base_version = open_version(spark, str(tmp_path))
    base_version.draft().publish(writer="first")
    with pytest.raises(ConcurrentUpdateError):
        base_version.draft().publish(writer="second")
    assert open_version(spark, str(tmp_path)).notes == {"writer": "first"}


def test_upsert_replaces_all_rows_per_key_and_bounds_part_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_UPSERT_PARTS", 2)
    version = open_version(spark, str(tmp_path))
    expected = {}
    for batch in ({1: "ab", None: "c"}, {1: "d"}, {}, {None: "ef", 2: "g"}):
        rows = [{"k": key, "v": value} for key, text in batch.items() for value in text]
        change = Upsert(create_local_dataframe(spark, rows, "k INT, v STRING"), ["k"])
        version = version.draft().write({"t": change}).publish()
        expected |= batch
        assert values(version.read("t"), "v") == sorted("".join(expected.values()))
        assert len(version.paths("t")) <= 2


def test_partitions_are_replaced_or_cleared_independently(spark, tmp_path):
    def replace_partitions(version, ids: range, cleared=()):
        df = spark.range(ids.start, ids.stop)
        change = ReplacePartitions(df, expr("id % 3"), cleared)
        return version.draft().write({"t": change}).publish()

    v1 = replace_partitions(open_version(spark, str(tmp_path)), range(6))
    v2 = replace_partitions(v1, range(9, 10), cleared=[1])
    assert values(v2.read("t")) == [(2,), (5,), (9,)]
    assert values(v2.read("t", [1, 2]), "id") == [2, 5] and v2.read("t", []).isEmpty()
    assert list_unreferenced_data_dirs(spark, str(tmp_path)) == v1.paths("t")[:2]


def test_lists_only_data_dirs_unreferenced_by_retained_versions(spark, tmp_path):
    data_dir = write_registry(tmp_path, [identifier(1, "11")])
    identifiers_df = table(spark, IDENTIFIERS, [identifier(2, "22")])
    v1 = (
        open_version(spark, data_dir)
        .draft()
        .write({IDENTIFIERS: Append(identifiers_df)})
        .publish()
    )
    assert list_unreferenced_data_dirs(spark, data_dir) == []

    v2 = publish(spark, data_dir, {IDENTIFIERS: identifiers_df})
    v2.draft().write({IDENTIFIERS: Append(identifiers_df)})
    assert list_unreferenced_data_dirs(spark, data_dir, keep=2) == []
    assert list_unreferenced_data_dirs(spark, data_dir) == v1.paths(IDENTIFIERS)


def test_appends_to_unversioned_directory(spark, tmp_path):
    data_dir = write_registry(tmp_path / "odd [name] %20", [identifier(1, "11")])
    change = Append(table(spark, IDENTIFIERS, [identifier(2, "22")]))
    open_version(spark, data_dir).draft().write({IDENTIFIERS: change}).publish()
    assert values(read_table(spark, data_dir, IDENTIFIERS), "individuo_id") == [1, 2]
    assert read_table(spark, data_dir, EVENTS).isEmpty()


def test_create_empty_tables_preserves_existing_tables(spark, tmp_path):
    data_dir = write_registry(tmp_path, [identifier(1, "11")])
    assert (
        create_empty_tables(spark, data_dir, REGISTRY_TABLES).read(IDENTIFIERS).count()
        == 1
    )


def test_writing_to_shallow_clone_does_not_modify_source(spark, tmp_path):
    source_dir = write_registry(tmp_path, [identifier(1, "11")])
    paths_before = sorted(tmp_path.rglob("*"))
    clone_dir = create_shallow_clone(spark, source_dir, REGISTRY_TABLES)
    change = Append(table(spark, IDENTIFIERS, [identifier(2, "22")]))
    open_version(spark, clone_dir).draft().write({IDENTIFIERS: change}).publish()
    assert read_table(spark, clone_dir, IDENTIFIERS).count() == 2
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_scratch_scope_removes_only_its_own_directories(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        materialize(spark.range(3))
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_df.count() == 3
