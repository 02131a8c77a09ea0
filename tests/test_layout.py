"""Bucketed storage: the same census, with the large inputs never shuffled."""

from __future__ import annotations

import contextlib
import io
import os
import uuid

from wardwatch.operators.census import census_visits, current_census
from wardwatch.sources.layout import write_bucketed_tables
from wardwatch.sources.tables import Tables

from tests.compare import rows_of_spark


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_bucketed_tables_give_the_same_census_with_fewer_shuffles(spark, data_root, scratch):
    source = os.path.join(data_root, "odd")
    database = f"layout_{uuid.uuid4().hex[:8]}"
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        bucketed = write_bucketed_tables(spark, source, database, f"{scratch}/tables", buckets=8)
        plain = Tables(spark, source)
        assert sorted(rows_of_spark(current_census(bucketed)), key=repr) == sorted(
            rows_of_spark(current_census(plain)), key=repr
        )
        plain_visits = _plan(census_visits(plain))
        bucketed_visits = _plan(census_visits(bucketed))
        # Plain files: stays, admissions, arrivals and patients are all shuffled.
        # Bucketed: only the joined intermediate moves, to meet the patient buckets.
        assert plain_visits.count("Exchange hashpartitioning") >= 4
        assert bucketed_visits.count("Exchange hashpartitioning") <= 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
