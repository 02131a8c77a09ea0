"""The command-line runner."""

from __future__ import annotations

import os

import pytest

from wardwatch.__main__ import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    assert {"occupancy_report", "access_audit", "streaming_access_audit", "sponsor_chain_roots"} <= names
    assert "audit_stream" not in names


def test_runs_a_job_and_writes_parquet(spark, data_root, scratch):
    out = f"{scratch}/order"
    main(["report_order", os.path.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_refuses_an_existing_output(spark, data_root, scratch):
    out = f"{scratch}/order"
    main(["building_labels", os.path.join(data_root, "sf0.001"), "--out", out])
    with pytest.raises(Exception):
        main(["building_labels", os.path.join(data_root, "sf0.001"), "--out", out])
