"""Reading tables with declared schemas, and the schema checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wardwatch.operators.census import open_stays, present_admissions
from wardwatch.plans.loading import load_hospital_tables
from wardwatch.plans.report import occupancy_report
from wardwatch.schemas import TABLE_NAMES, TABLE_SCHEMAS
from wardwatch.sources.jdbc import database_tables, read_jdbc_table
from wardwatch.sources.tables import SchemaMismatchError, read_table

from tests.fixtures import golden_rows, make_tables


def test_row_counts_match_the_files(spark, data_root):
    import pyarrow.parquet as pq

    folder = os.path.join(data_root, "odd")
    got = {r.table_name: r.row_count for r in load_hospital_tables(spark, folder).collect()}
    expected = {
        name: pq.ParquetFile(os.path.join(folder, f"{name}.parquet")).metadata.num_rows
        for name in TABLE_NAMES
    }
    assert got == expected


def test_missing_column_names_table_and_column(spark, scratch):
    spark.createDataFrame([(1, 2)], "f_w_code long, other long").write.parquet(
        f"{scratch}/ward.parquet"
    )
    with pytest.raises(SchemaMismatchError) as err:
        read_table(spark, scratch, "ward")
    assert err.value.table == "ward" and err.value.column == "building_num"


def test_mistyped_column_is_refused(spark, scratch):
    spark.createDataFrame([("x",)], "building_num string").write.parquet(
        f"{scratch}/building.parquet"
    )
    with pytest.raises(SchemaMismatchError) as err:
        read_table(spark, scratch, "building")
    assert err.value.column == "building_num"


def test_extra_columns_are_ignored_and_narrow_ints_widen(spark, scratch):
    spark.createDataFrame([(1, "x")], "building_num int, note string").write.parquet(
        f"{scratch}/building.parquet"
    )
    df = read_table(spark, scratch, "building")
    assert df.columns == ["building_num"]
    assert df.schema["building_num"].dataType.simpleString() == "bigint"
    assert df.collect()[0][0] == 1


def test_each_file_of_a_folder_is_checked(spark, scratch):
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert {r.row_count for r in load_hospital_tables(spark, scratch).collect()} == {0}
    spark.createDataFrame([(1, 2)], "f_w_code long, building_num long").write.mode("append").parquet(
        f"{scratch}/ward.parquet"
    )
    with pytest.raises(SchemaMismatchError) as err:
        load_hospital_tables(spark, scratch)
    assert err.value.table == "ward" and err.value.column == "ward_name"


@pytest.fixture
def database(spark, scratch):
    """The URL of an embedded database in the scratch folder."""
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.apache.derby.jdbc.EmbeddedDriver")
    except Exception:
        pytest.skip("embedded Derby driver is not on the classpath")
    return f"jdbc:derby:{scratch}/db;create=true"


def test_jdbc_table_is_read_in_slices(spark, database):
    rows = [(101, 10, 1, 0, 4), (102, 10, 2, 1, None), (103, 20, 1, 0, 6)]
    spark.createDataFrame(
        rows, "ROOM_NUM long, F_W_CODE long, ROOM_TYPE int, ROOM_CASE long, BED_COUNT int"
    ).write.jdbc(database, "ROOM")
    df = read_jdbc_table(
        spark, database, "room", partition_column="room_num",
        lower_bound=100, upper_bound=110, num_partitions=2,
    )
    assert df.rdd.getNumPartitions() == 2
    assert df.schema.simpleString() == TABLE_SCHEMAS["room"].simpleString()
    assert sorted(tuple(r) for r in df.collect()) == sorted(rows)


def test_jdbc_columns_are_checked(spark, database):
    spark.createDataFrame([("x",)], "building_num string").write.jdbc(database, "building")
    spark.createDataFrame([(1, 2)], "f_w_code long, building_num long").write.jdbc(database, "ward")
    with pytest.raises(SchemaMismatchError) as err:
        read_jdbc_table(spark, database, "building")
    assert err.value.column == "building_num"
    with pytest.raises(SchemaMismatchError) as err:
        read_jdbc_table(spark, database, "ward")
    assert err.value.column == "ward_name"


def test_report_runs_from_a_database(spark, database):
    hospital = make_tables(spark, golden_rows())
    for name in TABLE_SCHEMAS:
        table = hospital[name]
        if name == "bed_returns":
            table = table.withColumn("shift_counts", F.to_json("shift_counts"))
        texts = ", ".join(f"{c} VARCHAR(200)" for c, dtype in table.dtypes if dtype == "string")
        # Spark cannot write NULL texts to this database; an empty departure time means none too.
        table.na.fill("").write.jdbc(
            database, name, properties={"createTableColumnTypes": texts} if texts else None
        )
    tables = database_tables(spark, database, num_partitions=3)
    got = occupancy_report(spark, tables).collect()
    assert got == occupancy_report(spark, hospital).collect()
    assert tables.patient.rdd.getNumPartitions() == 3


def test_database_runs_the_filters_of_a_job(spark, database):
    stays = "PATIENT_NUM int, ARIVAL_SERIAL int, ROOM_NUM int, GOING_IN_TIME timestamp, GOING_OUT_DATE date, GOING_OUT_TIME string"
    spark.createDataFrame([], stays).write.jdbc(database, "patient_going_in_room")
    spark.createDataFrame([], "PATIENT_NUM int, ARIVAL_SERIAL int, PRESENT_IN long").write.jdbc(database, "patient_in")
    tables = database_tables(spark, database)

    def scan(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return next(line for line in plan.splitlines() if "Scan JDBC" in line)

    line = scan(present_admissions(tables.patient_in).select("patient_num"))
    assert "EqualTo(PRESENT_IN,1)" in line and "ARIVAL_SERIAL" not in line
    assert "IsNull(GOING_OUT_DATE)" in scan(open_stays(tables.stays))
