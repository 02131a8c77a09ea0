"""SQL over registered views gives the same results as the jobs."""

from __future__ import annotations

import os

from wardwatch.plans import census, report
from wardwatch.sources.views import register_jobs, register_tables


def test_sql_over_views(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    register_tables(spark, folder, prefix="v_")
    register_jobs(
        spark,
        folder,
        {"current_census": census.current_census, "occupancy_report": report.occupancy_report},
        prefix="v_",
    )
    open_count = spark.sql(
        "SELECT count(*) FROM v_patient_going_in_room "
        "WHERE going_out_date IS NULL AND (going_out_time IS NULL OR going_out_time = '')"
    ).first()[0]
    assert open_count == census.open_stays(spark, folder).count()
    per_building = dict(
        spark.sql("SELECT building_num, count(*) FROM v_current_census GROUP BY building_num").collect()
    )
    assert sum(per_building.values()) == census.current_census(spark, folder).count()
    total = spark.sql("SELECT building_name FROM v_occupancy_report ORDER BY position DESC LIMIT 1")
    assert total.first()[0] == "الإجمالى"
