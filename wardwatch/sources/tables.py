"""Source tables read with their declared schemas.

A table is read with the column names and types of ``wardwatch.schemas``. Before a
scan is planned, the stored schema is compared with the declared one: a missing column,
or one whose stored type cannot be read as the declared type, stops the job with an
error naming the table and the column. Extra stored columns are ignored, and nothing is
dropped, trimmed or de-duplicated.

Reading with an explicit schema keeps the scan lazy and lets Catalyst prune columns
and push filters down to the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardwatch.schemas import TABLE_NAMES, TABLE_SCHEMAS


class SchemaMismatchError(ValueError):
    """A stored table lacks a declared column or holds it in an unreadable type."""

    def __init__(self, table: str, column: str, detail: str):
        super().__init__(f"table {table!r}, column {column!r}: {detail}")
        self.table = table
        self.column = column
        self.detail = detail


# How many file footers are read at the same time when every file is checked.
FOOTERS_AT_ONCE = 16


_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


def _readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    """Whether a stored column type can be read as the declared type without loss."""
    if stored == declared:
        return True
    if isinstance(declared, T.TimestampType) and isinstance(stored, T.TimestampNTZType):
        # Wall-clock timestamps read as session-zone timestamps, value for value.
        return True
    if type(stored) in _INTEGRAL_WIDTH and type(declared) in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[type(stored)] <= _INTEGRAL_WIDTH[type(declared)]
    if isinstance(declared, T.DoubleType):
        return isinstance(stored, T.FloatType) or _INTEGRAL_WIDTH.get(type(stored), 8) <= 4
    if isinstance(stored, T.ArrayType) and isinstance(declared, T.ArrayType):
        return _readable_as(stored.elementType, declared.elementType)
    return False


def check_schema(table: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatchError`` unless every declared column is readable."""
    by_name = {f.name.lower(): f for f in stored.fields}
    for wanted in declared.fields:
        found = by_name.get(wanted.name.lower())
        if found is None:
            raise SchemaMismatchError(table, wanted.name, "column is missing")
        if not _readable_as(found.dataType, wanted.dataType):
            raise SchemaMismatchError(
                table,
                wanted.name,
                f"stored as {found.dataType.simpleString()}, "
                f"declared {wanted.dataType.simpleString()}",
            )


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def check_every_file(name: str, table: DataFrame, declared: T.StructType, fmt: str = "parquet") -> None:
    """Check the schema of each file of ``table``, not only of the one Spark takes it from.

    A file that lacks a column would otherwise read as NULLs. Executors read the footers of
    many files at the same time; no data is read.
    """
    files = table.inputFiles()
    if len(files) < 2:
        return
    reader = table.sparkSession.read

    def stored_schema(file: str) -> T.StructType:
        return reader.format(fmt).load(file).schema

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for file, stored in zip(files, pool.map(stored_schema, files)):
            try:
                check_schema(name, stored, declared)
            except SchemaMismatchError as mismatch:
                raise SchemaMismatchError(name, mismatch.column, f"{mismatch.detail} in {file}") from None


def read_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    every_file: bool = False,
) -> DataFrame:
    """Read table ``name`` below ``source_dir`` with its declared schema.

    The folder is listed once; the stored schema comes from a file footer (no data is
    read) and is checked before the scan is planned, with ``every_file`` for each file of
    the table. Columns already stored in their declared type pass through untouched, so
    filters and column pruning still reach the Parquet reader; others are cast (a wider
    integer, or a wall-clock timestamp read in the session time zone).
    """
    declared = schema or TABLE_SCHEMAS[name]
    path = table_path(source_dir, name, fmt)
    stored_df = spark.read.format(fmt).load(path)
    check_schema(name, stored_df.schema, declared)
    if every_file:
        check_every_file(name, stored_df, declared, fmt)
    stored = {f.name.lower(): f for f in stored_df.schema.fields}
    columns = []
    for field in declared.fields:
        found = stored[field.name.lower()]
        column = F.col(f"`{found.name}`")
        if found.dataType != field.dataType:
            column = column.cast(field.dataType)
        columns.append(column.alias(field.name))
    return stored_df.select(*columns)


class Tables:
    """The hospital tables of one source, read on first use and kept.

    ``tables["room"]`` or ``tables.room`` gives the declared-schema DataFrame. The source is
    a folder or a ``reader`` that returns the DataFrame of a table name; ``frames`` holds
    tables given as DataFrames, which take precedence. ``every_file`` checks the schema of
    each file of a folder's tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | None = None,
        fmt: str = "parquet",
        frames: dict[str, DataFrame] | None = None,
        reader: Callable[[str], DataFrame] | None = None,
        every_file: bool = False,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self.reader = reader
        self.every_file = every_file
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def _read(self, name: str) -> DataFrame:
        if self.reader is not None:
            return self.reader(name)
        if self.source_dir is None:
            raise KeyError(f"table {name!r} was not given")
        return read_table(self.spark, self.source_dir, name, self.fmt, every_file=self.every_file)

    def replaced(self, **frames: DataFrame) -> Tables:
        """The same tables with some of them exchanged for other DataFrames."""
        return Tables(
            self.spark, self.source_dir, self.fmt, self._frames | frames, self.reader, self.every_file
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self[name]

    @property
    def stays(self) -> DataFrame:
        return self["patient_going_in_room"]

    @property
    def companions(self) -> DataFrame:
        return self["association_in_room"]


def table_row_counts(tables: Tables, names: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count``, repeated rows included.

    All tables are read (and their schemas checked) before anything runs; the counts
    are one job, a union of per-table global aggregates.
    """
    parts = [
        tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count")
        )
        for name in names
    ]
    return reduce(DataFrame.unionByName, parts)
