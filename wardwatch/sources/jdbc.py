"""Reading the source tables from a relational database over JDBC.

The hospital system keeps its tables in a relational database. ``database_tables`` gives
the same ``Tables`` value as a folder of files does, so every batch job runs on it:

    tables = database_tables(spark, "jdbc:postgresql://host/hospital", {"user": ..., "password": ...})
    report.occupancy_report(spark, tables)

Columns are read in their declared types, without casts in the plan, so the filters and
the column choice of a job become part of the query that the database runs. Large tables
are read in slices of a numeric column, each by a connection of its own.

Separate reads do not share one database snapshot, so read from a replica or a fixed
snapshot when the source is live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardwatch.schemas import TABLE_SCHEMAS
from wardwatch.sources.tables import SchemaMismatchError, Tables

# The column whose range is cut into slices. Visit serials grow with time, so their slices
# are about equally full, which patient numbers are not (one number stands for many people).
SLICE_COLUMNS = {
    "room": "room_num",
    "patient": "patient_num",
    "arrival": "arival_serial",
    "patient_in": "arival_serial",
    "admission_times": "arival_serial",
    "patient_going_in_room": "arival_serial",
    "association_in_room": "patient_num",
    "requests": "attempt_id",
    "bed_returns": "return_id",
}

_KINDS = (
    (T.NumericType, "number"),
    (T.StringType, "text"),
    ((T.DateType, T.TimestampType, T.TimestampNTZType), "time"),
)


def _kind(dtype: T.DataType) -> str:
    return next((kind for types, kind in _KINDS if isinstance(dtype, types)), dtype.simpleString())


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    db_table: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read table ``name`` over JDBC with its declared schema.

    ``properties`` holds the connection settings (user, password, driver); nothing is built
    in. Column names match whatever their case. A column that is missing, or of another
    kind than declared (text for a number, say), raises ``SchemaMismatchError``. Databases
    without lists may hold a list column as JSON text.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", db_table or name)
    reader = reader.options(**(properties or {}))
    found = {f.name.lower(): f for f in reader.load().schema.fields}
    typed, columns = [], []
    for field in TABLE_SCHEMAS[name].fields:
        stored = found.get(field.name.lower())
        if stored is None:
            raise SchemaMismatchError(name, field.name, "column is missing")
        column = F.col(f"`{stored.name}`")
        if isinstance(field.dataType, T.ArrayType) and isinstance(stored.dataType, T.StringType):
            column = F.from_json(column, field.dataType)
        elif _kind(stored.dataType) != _kind(field.dataType):
            raise SchemaMismatchError(
                name,
                field.name,
                f"stored as {stored.dataType.simpleString()}, declared {field.dataType.simpleString()}",
            )
        elif stored.dataType != field.dataType:
            typed.append(f"`{stored.name}` {field.dataType.simpleString()}")
        columns.append(column.alias(field.name))
    if typed:
        reader = reader.option("customSchema", ", ".join(typed))
    if partition_column is not None:
        reader = reader.options(
            partitionColumn=found[partition_column.lower()].name,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
        )
    return reader.load().select(*columns)


def database_tables(
    spark: SparkSession,
    url: str,
    properties: dict[str, str] | None = None,
    db_tables: dict[str, str] | None = None,
    num_partitions: int = 16,
    quote: str = '"',
) -> Tables:
    """The hospital tables of a database, each read on first use.

    ``db_tables`` maps table names to their names in the database where they differ.
    ``num_partitions`` is the number of slices, and so of connections, per large table.
    ``quote`` is the database's quotation mark for names.
    """

    def read(name: str) -> DataFrame:
        db_table = (db_tables or {}).get(name, name)
        key = SLICE_COLUMNS.get(name)
        if key is None or num_partitions < 2:
            return read_jdbc_table(spark, url, name, db_table, properties=properties)
        connection = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
        stored = {c.lower(): c for c in connection.option("dbtable", db_table).load().columns}
        if key not in stored:
            raise SchemaMismatchError(name, key, "column is missing")
        column = f"{quote}{stored[key]}{quote}"
        limits = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {db_table}) limits"
        low, high = connection.option("dbtable", limits).load().first()
        if low is None or low == high:
            return read_jdbc_table(spark, url, name, db_table, properties=properties)
        return read_jdbc_table(
            spark, url, name, db_table, key, int(low), int(high) + 1, num_partitions, properties
        )

    return Tables(spark, reader=read)
