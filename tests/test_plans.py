"""Plan shape: no Python in the data path, no Cartesian products, filters pushed down."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from wardwatch.plans import access, census, history, occupancy, report

JOBS = {
    "occupancy_report": report.occupancy_report,
    "current_census": census.current_census,
    "census_exclusions": census.census_exclusions,
    "ward_occupancy": occupancy.ward_occupancy,
    "audit_outcome_counts": access.audit_outcome_counts,
    "daily_census_history": history.daily_census_history,
    "length_of_stay_percentiles": history.length_of_stay_percentiles,
}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_or_cartesian(spark, data_root, name):
    plan = _plan(JOBS[name](spark, os.path.join(data_root, "sf0.01")))
    for word in FORBIDDEN:
        assert word not in plan


def test_open_stay_filter_reaches_the_scan(spark, data_root):
    plan = _plan(census.current_census(spark, os.path.join(data_root, "sf0.01")))
    scans = [block for block in plan.split("\n\n") if "patient_going_in_room" in block and "Scan parquet" in block]
    assert scans
    assert any("IsNull(going_out_date)" in block and "PushedFilters" in block for block in scans)
    # Only the columns the census needs are read from the stays table.
    assert all("going_in_time" not in block.split("ReadSchema:")[-1] for block in scans)


def test_present_flag_filter_reaches_the_scan(spark, data_root):
    plan = _plan(census.current_census(spark, os.path.join(data_root, "sf0.01")))
    assert "EqualTo(present_in,1)" in plan
