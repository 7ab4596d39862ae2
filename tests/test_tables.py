from datetime import datetime
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from runframe.sinks.filesystem import exists
from runframe.sinks.scratch import (
    freeing_intermediates,
    materialise,
    new_folder,
    shared_folder,
    temporary,
)
from runframe.sinks.tables import CsvTable, KeyedTable, SlicedTable, Table
from tests.awkward import REMARKS
from tests.support import make_df, collect_sorted

KEY_VALUE_SCHEMA = {"key": "bigint", "value": "bigint"}
CSV_SCHEMA = {"text": "string", "time": "timestamp_ntz", "number": "double"}


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(
        spark,
        [dict(zip(KEY_VALUE_SCHEMA, row, strict=True)) for row in rows],
        KEY_VALUE_SCHEMA,
    )


@pytest.fixture
def breaking(spark):
    """Return a DataFrame whose write fails after some tasks have succeeded."""
    return spark.range(0, 8, 1, 8).selectExpr(
        "id key", "if(id < 7, id, raise_error('lost')) value"
    )


def test_replace_is_atomic(spark, tmp_path, pairs, breaking):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    with pytest.raises(FileNotFoundError):
        table.read()
    previous_df = table.replace(pairs((1, 1))).read()
    with pytest.raises(Exception, match="lost"):
        table.replace(breaking)
    assert collect_sorted(table.read()) == [(1, 1)]
    assert collect_sorted(table.replace(pairs((2, 2))).read()) == [(2, 2)]
    assert collect_sorted(previous_df) == [(1, 1)]


def test_merge_upserts_and_deletes_all_rows_per_key(spark, tmp_path, pairs, breaking):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"])
    assert table.read().isEmpty()
    table.replace(pairs((1, 1), (1, 2), (2, 1), (3, 1)))
    with pytest.raises(Exception, match="lost"):
        table.merge(breaking)
    for _ in range(2):
        table.merge(
            pairs((1, 9), (4, 1), (4, 2)), deletes=pairs((1, 0), (2, 0), (5, 0))
        )
        assert collect_sorted(table.read()) == [(1, 9), (3, 1), (4, 1), (4, 2)]
    assert collect_sorted(table.look_up(pairs((1, 0), (2, 0), (4, 0)))) == [
        (1, 9),
        (4, 1),
        (4, 2),
    ]


def test_stale_versions_do_not_undo_updates_or_deletes_after_compaction(
    spark, tmp_path, pairs
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        keys=["key"],
        version=["value"],
        max_merges=1,
    )
    table.replace(pairs((1, None), (2, None), (3, None)))
    table.merge(pairs((1, 5)), deletes=pairs((2, 5)))
    assert len(table.folders()) == 1
    table.merge(pairs((1, 4), (2, 4), (3, 4)))
    assert collect_sorted(table.read()) == [(1, 5), (3, 4)]


@pytest.mark.parametrize("first_write", [KeyedTable.replace, KeyedTable.merge])
def test_small_merges_are_compacted_without_rewriting_snapshot(
    spark, tmp_path, pairs, first_write
):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"], max_merges=2
    )
    first_write(
        table, spark.range(50_000).selectExpr("id as key", "xxhash64(id) as value")
    )
    for value in range(4):
        table.merge(pairs((-1, value)), deletes=pairs((value, 0)))
    assert len(table.folders()) == 2 and len(list(tmp_path.glob("*-snapshot"))) == 1
    assert collect_sorted(table.read().where("key < 4")) == [(-1, 3)]
    assert table.read().count() == 49_997


def test_small_merge_into_large_snapshot_resolves_conflicts_by_version(
    spark, tmp_path, pairs
):
    partition_exprs = {"parity": "key % 2"}
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        partition_exprs,
        keys=["key"],
        version=["value"],
    )
    filler_df = spark.range(50_000).selectExpr(
        "abs(xxhash64(id)) as key", "id as value"
    )
    table.replace(pairs((1, 5), (2, 5), (3, 5), (4, 5)).union(filler_df))
    table.merge(pairs((1, 4), (2, 6)), deletes=pairs((3, 4), (4, 6)))
    assert "LeftAnti" in table.read()._jdf.queryExecution().analyzed().toString()
    assert collect_sorted(table.read().where("key < 9"), *KEY_VALUE_SCHEMA) == [
        (1, 5),
        (2, 6),
        (3, 5),
    ]
    assert table.read().count() == 50_003


def test_replace_where_overwrites_only_matching_partition(spark, tmp_path, pairs):
    table = SlicedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, {"key": "key"}).replace(
        pairs((1, 1), (2, 1))
    )
    table.replace_where("key = 2", pairs((1, 7), (2, 7), (2, 8)))
    assert collect_sorted(table.read(), *KEY_VALUE_SCHEMA) == [(1, 1), (2, 7), (2, 8)]
    table.replace_where("key = 1", pairs())
    assert collect_sorted(table.read(), *KEY_VALUE_SCHEMA) == [(2, 7), (2, 8)]


@given(
    rows=st.lists(
        st.fixed_dictionaries(
            {
                "text": st.none() | st.text('a ",\\\r\n\t#é\U0001f525'),
                "time": st.datetimes(datetime(1900, 1, 1)),
                "number": st.none() | st.floats(allow_nan=False),
            }
        ),
        min_size=30,
    )
)
def test_csv_round_trip_is_lossless(spark, rows):
    remarks = [{"text": text, "time": datetime(2024, 3, 1)} for text in REMARKS]
    source_df = make_df(spark, rows + remarks, CSV_SCHEMA)
    table = CsvTable(spark, new_folder(spark, "exchange"), CSV_SCHEMA).replace(
        source_df
    )
    assert collect_sorted(table.read()) == collect_sorted(source_df)


def test_csv_with_mismatched_header_is_rejected(spark, tmp_path, pairs):
    CsvTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).replace(pairs((1, 2)))
    with pytest.raises(Exception, match="header does not conform"):
        CsvTable(
            spark, str(tmp_path), {"value": "bigint", "key": "bigint"}
        ).read().collect()


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialise(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_context_manager_deletes_only_its_own_intermediate_tables(spark):
    existing_files = materialise(spark.range(3), "earlier").inputFiles()
    with freeing_intermediates(), temporary(spark.range(3), "brief") as temp_df:
        scoped_files = [
            *temp_df.inputFiles(),
            *materialise(temp_df, "inner").inputFiles(),
        ]
        assert all(exists(spark, file) for file in scoped_files)
    assert not any(exists(spark, file) for file in scoped_files)
    assert all(exists(spark, file) for file in existing_files)
