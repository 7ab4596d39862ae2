"""Test each job against its SQL definition on edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import pytest

from runframe.definitions import sql_definitions
from runframe.jobs import JOBS
from tests.support import NO_BROADCASTS, assert_same_rows, configured, connect_duckdb

DEFINITIONS = sql_definitions()


def check(spark, name: str, data_dir: str) -> None:
    actual = JOBS[name](spark, data_dir).toArrow()
    if name in DEFINITIONS:
        assert_same_rows(
            actual, connect_duckdb(data_dir).sql(DEFINITIONS[name]).to_arrow_table()
        )


@pytest.fixture(scope="module")
def awkward_checks(spark, awkward_dir, request) -> dict[str, Future]:
    """Check the selected jobs concurrently, since a single job leaves most cores idle.

    Broadcast joins are disabled to mimic large tables, and the session time zone observes DST.
    """
    cases = (
        item for item in request.session.items if "awkward_checks" in item.fixturenames
    )
    job_names = [case.callspec.params["name"] for case in cases]
    conf = {**NO_BROADCASTS, "spark.sql.session.timeZone": "America/St_Johns"}
    with configured(spark, conf), ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(check, spark, name, awkward_dir) for name in job_names
        }


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_results_do_not_depend_on_partitioning(spark, sample_dir, partitions):
    conf = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, conf):
        check(spark, "run_results", sample_dir)
