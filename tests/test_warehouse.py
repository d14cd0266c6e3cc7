import pytest

from tests.rows import assert_rows, collect_rows
from trackmill.operators.merge import upsert
from trackmill.storage import warehouse as warehouse_module
from trackmill.storage.table import Table
from trackmill.storage.warehouse import PREFILTER_BYTES, Warehouse, copy_current_rows

UPSERT_TABLE = Table(
    "things",
    key="key string",
    values="size int, note string",
    kept="origin string, id bigint",
    serial="id",
)
INSERT_ONLY_TABLE = Table(
    "events",
    key="key string",
    values="size int",
    kept="origin string",
    insert_only=True,
    nullable_key=True,
)


@pytest.fixture
def things(spark):
    def build_df(size_by_key, origin="first"):
        rows = [(key, size, "note", origin) for key, size in size_by_key.items()]
        return spark.createDataFrame(
            rows, "key string, size int, note string, origin string"
        )

    return build_df


@pytest.fixture
def warehouse(spark, tmp_path, things):
    with Warehouse(spark, str(tmp_path)).new_pass() as seeded_warehouse:
        seeded_warehouse.merge(UPSERT_TABLE, things({"a": 1, "b": 2, "c": 3}))
    return seeded_warehouse


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root.path)


def sizes(warehouse, table=UPSERT_TABLE):
    rows = collect_rows(reopen_warehouse(warehouse).read(table).select("key", "size"))
    assert len(rows) == len(dict(rows))
    return dict(rows)


@pytest.mark.parametrize("prefilter_bytes", ["0", "1000000"])
def test_upsert_writes_only_changes_and_keeps_provenance(
    warehouse, things, settings, prefilter_bytes
):
    original_ids = dict(collect_rows(warehouse.read(UPSERT_TABLE).select("key", "id")))
    with settings({PREFILTER_BYTES: prefilter_bytes}), warehouse.new_pass():
        written_df = warehouse.merge(
            UPSERT_TABLE, things({"a": 1, "b": None, "d": 4}, "second")
        )
    assert_rows(
        written_df.select("key", "origin", "action"),
        [("b", "first", "updated"), ("d", "second", "created")],
    )
    assert sizes(warehouse) == {"a": 1, "b": None, "c": 3, "d": 4}
    new_ids = dict(collect_rows(warehouse.read(UPSERT_TABLE).select("key", "id")))
    assert new_ids.pop("d") > max(original_ids.values()) and new_ids == original_ids


def test_upsert_compares_each_step_with_previous_version(spark, warehouse):
    rows = [
        ("a", 1, 1),
        ("a", 5, 2),
        ("a", 1, 3),
        ("a", 1, 4),
        ("d", 4, 2),
        ("d", 4, 3),
    ]
    incoming_df = spark.createDataFrame(
        rows, "key string, size int, step int"
    ).selectExpr("*", "'note' AS note")
    result_df = upsert(
        warehouse.read(UPSERT_TABLE), incoming_df, UPSERT_TABLE, steps=["step"]
    )
    actions = [
        action
        for _, _, action in sorted(
            collect_rows(result_df.select("key", "step", "action"))
        )
    ]
    assert actions == [
        "unchanged",
        "updated",
        "updated",
        "unchanged",
        "created",
        "unchanged",
    ]
    with warehouse.new_pass():
        warehouse.apply(UPSERT_TABLE, result_df, ["step"])
    assert sizes(warehouse) == {"a": 1, "b": 2, "c": 3, "d": 4}


def test_insert_only_rows_are_never_updated_even_with_null_key(warehouse, things):
    with warehouse.new_pass():
        warehouse.merge(INSERT_ONLY_TABLE, things({"a": 1, None: 2}))
    with warehouse.new_pass():
        warehouse.merge(INSERT_ONLY_TABLE, things({"a": 8, None: 9, "b": 3}, "second"))
    assert_rows(
        warehouse.read(INSERT_ONLY_TABLE),
        [("a", 1, "first"), (None, 2, "first"), ("b", 3, "second")],
    )


def test_patch_applies_explicit_nulls_and_preserves_omitted_columns(spark, warehouse):
    rows = [("a", None, []), ("b", None, ["size"]), ("new", 7, [])]
    patches_df = spark.createDataFrame(
        rows, "key string, size int, omitted array<string>"
    )
    with warehouse.new_pass():
        assert_rows(
            warehouse.patch(UPSERT_TABLE, patches_df).select("key", "size", "note"),
            [("a", None, "note")],
        )
    with warehouse.new_pass():
        assert_rows(
            warehouse.patch(UPSERT_TABLE, patches_df, create=True).select(
                "key", "note"
            ),
            [("new", None)],
        )
    assert sizes(warehouse) == {"a": None, "b": 2, "c": 3, "new": 7}


def test_failed_pass_rolls_back_all_tables(warehouse, things):
    with pytest.raises(KeyboardInterrupt), warehouse.new_pass():
        warehouse.merge(UPSERT_TABLE, things({"a": 9}))
        warehouse.merge(INSERT_ONLY_TABLE, things({"a": 9}))
        assert sizes(warehouse)["a"] == 1
        raise KeyboardInterrupt
    with warehouse.new_pass():
        warehouse.merge(UPSERT_TABLE, things({"b": 5}))
    assert (
        sizes(warehouse) == {"a": 1, "b": 5, "c": 3}
        and sizes(warehouse, INSERT_ONLY_TABLE) == {}
    )


def test_documented_sql_query_returns_current_rows(spark, warehouse, things):
    updates_df = spark.createDataFrame(
        [("a", 5, "", 1), ("a", 6, "", 2)],
        "key string, size int, note string, step int",
    )
    with warehouse.new_pass():
        warehouse.merge(UPSERT_TABLE, updates_df, steps=["step"])
    with pytest.raises(KeyboardInterrupt), warehouse.new_pass():
        warehouse.merge(UPSERT_TABLE, things({"a": 9, "z": 9}))
        raise KeyboardInterrupt
    query = (
        warehouse_module.__doc__.split("\n\n")[2]
        .replace("/issues", "/things")
        .replace("issue_id", "key")
    )
    current_df = spark.sql(query.replace("/warehouse", warehouse.root.path))
    assert_rows(current_df.select("key", "size"), [("a", 6), ("b", 2), ("c", 3)])


def test_compaction_copies_only_current_rows_and_continues_id_sequence(
    spark, warehouse, tmp_path, things
):
    for size in (7, 8):
        with warehouse.new_pass():
            warehouse.merge(UPSERT_TABLE, things({"a": size}))
    copy_current_rows(warehouse, [UPSERT_TABLE, INSERT_ONLY_TABLE], f"{tmp_path}/copy")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/copy/things").select(UPSERT_TABLE.columns),
        collect_rows(warehouse.read(UPSERT_TABLE)),
    )
    with Warehouse(spark, f"{tmp_path}/copy").new_pass() as compacted_warehouse:
        assert_rows(
            compacted_warehouse.merge(UPSERT_TABLE, things({"d": 4})).select("id"),
            [(4,)],
        )
