"""Properties of the report that hold for any input."""

from __future__ import annotations

import os

from wardwatch.operators.diagnostics import uncategorised_occupants
from wardwatch.operators.report import occupancy_report
from wardwatch.schemas import TABLE_NAMES
from wardwatch.sources.tables import Tables, read_table

from tests.compare import rows_of_spark


def _tables(spark, folder, partitions=None):
    frames = {}
    for name in TABLE_NAMES:
        df = read_table(spark, folder, name)
        frames[name] = df.repartition(partitions) if partitions else df
    return Tables(spark, frames=frames)


def test_repartitioning_changes_nothing(spark, data_root):
    folder = os.path.join(data_root, "odd")
    a = rows_of_spark(occupancy_report(_tables(spark, folder)))
    b = rows_of_spark(occupancy_report(_tables(spark, folder, partitions=13)))
    assert sorted(a, key=repr) == sorted(b, key=repr)


def test_categories_never_exceed_headcount(spark, data_root):
    for dataset in ("odd", "sf0.01"):
        rows = uncategorised_occupants(_tables(spark, os.path.join(data_root, dataset))).collect()
        assert rows
        assert all(r.categorised <= r.headcount for r in rows)
        assert all(r.uncategorised == r.headcount - r.categorised for r in rows)


def test_total_row_is_the_sum_of_detail_rows(spark, data_root):
    rows = occupancy_report(_tables(spark, os.path.join(data_root, "sf0.01"))).orderBy("position").collect()
    details, total = rows[:-1], rows[-1]
    numeric = [c for c in rows[0].__fields__ if rows[0][c].__class__ is int and c != "position"]
    for column in numeric:
        assert total[column] == sum(r[column] for r in details)
