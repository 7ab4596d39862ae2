from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from runframe.operators import series
from runframe.operators.joins import join_details_by_block, join_details
from runframe.operators.repair import fill_forward
from runframe.operators.reshape import conform_to_schema
from runframe.plans.validation import WHOLE_TABLE, repair_staged
from runframe.schemas import RECORD_SCHEMA
from runframe.sources.records import deduplicate_control_log, records, get_run_tails
from tests.support import (
    NO_BROADCASTS,
    START,
    configured,
    make_df,
    collect_sorted,
    make_upload,
)

SERIES_SPEC = series.series_by_line("key")
ROW_SCHEMA = {"key": "bigint", "line_no": "bigint", "value": "bigint"}

# Generate line numbers on both sides of block and section boundaries.
line_numbers = st.builds(
    lambda section, block, offset: (section * series.BLOCKS_PER_SECTION + block)
    * series.LINES_PER_BLOCK
    + offset,
    st.integers(0, 3),
    st.integers(0, 3),
    st.integers(-1, 1),
)
tables = st.dictionaries(
    st.tuples(st.integers(1, 3), line_numbers),
    st.none() | st.integers(-9, 9),
    min_size=25,
)


def final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


def max_partition_fraction(df) -> float:
    partition_sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def one_long_group(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(400_000).selectExpr(
            "id div 1000000 as key", "id line_no", "id % 7 value"
        )


@given(table=tables)
def test_window_aggregates_match_python_reference(spark, table):
    rows = [
        dict(zip(ROW_SCHEMA, (*key, value), strict=True))
        for key, value in table.items()
    ]
    value_col = col("value")
    aggregates = {
        "place": series.row_index(),
        "size": series.group_size(),
        "total": series.sum_before(value_col),
        "highest": series.max_before(value_col),
        "latest": series.last_before(value_col),
        "rest": series.sum_after(value_col),
        "coming": series.first_after(value_col),
        "lowest": series.group_aggregate("min", value_col),
    }
    expected = []
    for key, line_no in sorted(table):
        group = sorted(item for item in table.items() if item[0][0] == key)
        preceding = [value for (_, line), value in group if line < line_no]
        non_null = [value for value in preceding if value is not None]
        preceding_aggs = (
            sum(non_null),
            max(non_null, default=None),
            non_null[-1] if non_null else None,
        )
        following = [
            value for (_, line), value in group if line > line_no and value is not None
        ]
        group_min = min(
            (value for _, value in group if value is not None), default=None
        )
        lookahead_aggs = sum(following), following[0] if following else None, group_min
        expected.append(
            (key, line_no, len(preceding), len(group), *preceding_aggs, *lookahead_aggs)
        )
    deduplicated_df = series.deduplicate_rows(
        make_df(spark, rows * 2, ROW_SCHEMA), SERIES_SPEC
    )
    windowed_df = series.with_window_aggregates(
        deduplicated_df, SERIES_SPEC, **aggregates
    )
    assert collect_sorted(windowed_df, "key", "line_no", *aggregates) == expected


def test_window_distributes_large_group_across_partitions(one_long_group):
    windowed_df = series.with_window_aggregates(
        one_long_group, SERIES_SPEC, place=series.row_index()
    )
    assert windowed_df.where("place != line_no").isEmpty()
    assert max_partition_fraction(windowed_df.where("place = line_no")) < 0.3


def test_window_distributes_clustered_values_across_partitions(one_long_group):
    clustered_df = one_long_group.selectExpr("*", "7 + line_no * 1e-12 as level")
    windowed_df = series.with_window_aggregates_by_range(
        clustered_df, ["key"], ["level"], place=series.row_index()
    )
    assert windowed_df.where("place != line_no").isEmpty()
    assert max_partition_fraction(windowed_df.where("place = line_no")) < 0.6


def test_forward_fill_scans_once_and_avoids_single_partition(spark, sample_dir):
    records_df = records(
        spark.read.parquet(f"{sample_dir}/run_records.parquet"), ["pressure"]
    )
    plan = final_plan(
        fill_forward(records_df, series.RUN_LINES, {"pressure": (12, 15)})
    )
    assert plan.count("FileScan") == 1
    assert "SinglePartition" not in plan


def test_block_join_distributes_hot_key_without_broadcast(spark, one_long_group):
    details_df = spark.range(3).selectExpr("id as key", "id + 5 as detail")
    with configured(spark, NO_BROADCASTS):
        joined_df = join_details_by_block(
            one_long_group, SERIES_SPEC, details_df
        ).where("detail = 5")
        assert joined_df.count() == 400_000
        assert max_partition_fraction(joined_df) < 0.3


def test_join_with_aggregated_details_uses_skew_join(spark, one_long_group):
    details_df = one_long_group.groupBy("key").count()
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, {**NO_BROADCASTS, **skew_conf}):
        assert "skew=true" in final_plan(
            join_details(one_long_group, details_df, ["key"])
        )


def test_join_does_not_propagate_skew_downstream(spark, one_long_group):
    details_df = spark.range(3).selectExpr("int(id) as key", "id + 5 as detail")
    with configured(spark, {**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"}):
        joined_df = join_details(one_long_group, details_df, ["key"])
        windowed_df = series.with_window_aggregates(
            joined_df, SERIES_SPEC, place=series.row_index()
        ).where("place = line_no")
        assert windowed_df.count() == 400_000
        assert max_partition_fraction(windowed_df) < 0.3


def test_run_tails_exclude_duplicates_and_empty_records(spark):
    nan_readings = dict.fromkeys(list(make_upload(1))[5:], float("nan"))
    uploads = [
        *(make_upload(line) for line in (1, 2, 5, 9)),
        *[make_upload(9)] * 50,
        make_upload(10, logged_at=None),
        make_upload(11, **nan_readings),
        make_upload(1, trial_id=2),
    ]
    tails_df = get_run_tails(make_df(spark, uploads, "run_records").repartition(5), 3)
    assert collect_sorted(tails_df, "trial_id", "line_no") == [
        (1, 2),
        (1, 5),
        (1, 9),
        (2, 1),
    ]


def test_run_tails_apply_group_limit_before_shuffle(spark, sample_dir):
    plan = final_plan(
        get_run_tails(spark.read.parquet(f"{sample_dir}/run_records.parquet"))
    )
    assert "WindowGroupLimit" in plan[plan.rindex("Exchange") :]


def test_staged_repair_forward_fills_across_runs_and_trials_and_is_idempotent(spark):
    uploads = [
        make_upload(1, 1, pressure=None),
        make_upload(2, 1, pressure=12.0),
        make_upload(1, 1, START + timedelta(days=2), pressure=-999.0),
        make_upload(1, 10**12, pressure=15.01),
        make_upload(2, 10**12, pressure=15.0),
    ]
    repaired_df = repair_staged(make_df(spark, uploads, "run_records"))
    columns = ("trial_id", "run_start", "line_no", "pressure")
    actual = [row[-2:] for row in collect_sorted(repaired_df, *columns, "n_filled")]
    assert actual == [(None, 0), (12.0, 0), (12.0, 1), (12.0, 1), (15.0, 0)]
    assert collect_sorted(repair_staged(repaired_df), *columns) == collect_sorted(
        repaired_df, *columns
    )


@pytest.mark.parametrize(
    ("trial_id", "microsecond"),
    [("xxhash64(id)", "0"), ("if(id % 3 = 0, 7, id)", "id")],
    ids=["sparse trial ids", "a third of all runs on one day of one trial"],
)
def test_staged_repair_uses_balanced_blocks(
    spark, one_long_group, trial_id, microsecond
):
    records_df = spark.range(60_000).selectExpr(
        f"{trial_id} as trial_id",
        f"timestampadd(microsecond, {microsecond}, timestamp_ntz'2024-03-01') as run_start",
        "1L as line_no",
        "if(id % 1000 = 0, 14d, null) as pressure",
    )
    repaired_df = repair_staged(conform_to_schema(records_df, RECORD_SCHEMA))
    block_sizes = [
        n for _, n in repaired_df.groupBy(*WHOLE_TABLE.block).count().collect()
    ]
    assert len(block_sizes) == 8 and max(block_sizes) < 0.2 * 60_000
    pressures = [
        pressure
        for *_, pressure in collect_sorted(
            repaired_df, "trial_id", "run_start", "pressure"
        )
    ]
    assert set(pressures[pressures.index(14) :]) == {14}


def test_high_frequency_session_uses_balanced_blocks(spark, one_long_group):
    timestamp_expr = (
        "timestampadd(millisecond, line_no, timestamp_ntz'2024-03-01') as logged_at"
    )
    log_df = one_long_group.selectExpr("key as session_id", timestamp_expr, "line_no")
    deduplicated_df = deduplicate_control_log(log_df.union(log_df), ["line_no"])
    windowed_df = series.with_window_aggregates(
        deduplicated_df, series.SESSION_ROWS, place=series.row_index()
    )
    block_counts_df = (
        windowed_df.where("place = line_no").groupBy(*series.SESSION_ROWS.block).count()
    )
    block_sizes = [row["count"] for row in block_counts_df.collect()]
    assert sum(block_sizes) == 400_000 and max(block_sizes) < 0.2 * 400_000
