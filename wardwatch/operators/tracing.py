"""A repaired history of room stays, and tracing an infection through shared rooms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.codes import DEFAULT_CODES, Codes
from wardwatch.operators.past import departed_at
from wardwatch.session import work_folder
from wardwatch.sources.tables import Tables

# The shared holding room where unannounced patients arrive.
EMERGENCY_ROOM = 900001
FOREVER = dt.datetime(9999, 12, 31)
STAY = ["patient_num", "arival_serial", "room_num", "going_in_time"]


def stay_timeline(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Each identified patient's stays, one room at a time, with when and why they ended.

    A stay ends with the earliest of its recorded departure, the visit's discharge and the
    patient's next stay; times before its beginning are ignored. ``ended_by`` is departure,
    discharge or next_stay, the first of these when equal. Both columns are NULL for a stay
    that has not ended. Copies count once.
    """
    arrived = F.col("going_in_time")
    departed = departed_at()
    stays = (
        tables.stays.where(F.col("patient_num") != codes.placeholder_patient)
        .withColumn("departed", departed)
        .groupBy(*STAY)
        .agg(F.min(F.when(F.col("departed") >= arrived, F.col("departed"))).alias("departed"))
    )
    # The earliest discharge that is not before a stay depends on the stay, and copies of a
    # visit's times are equal, so a patient's few distinct ones travel as a list. Joined by
    # patient, the stays already lie as the search for the next stay needs them.
    discharges = (
        tables["admission_times"]
        .where((F.col("patient_num") != codes.placeholder_patient) & F.col("discharged_at").isNotNull())
        .groupBy("patient_num")
        .agg(F.collect_set(F.struct("arival_serial", "discharged_at")).alias("discharges"))
    )
    following = Window.partitionBy("patient_num").orderBy("going_in_time", "room_num", "arival_serial")
    of_stay = F.filter(
        "discharges", lambda d: (d.arival_serial == F.col("arival_serial")) & (d.discharged_at >= arrived)
    )
    known = stays.join(discharges, "patient_num", "left").select(
        *STAY,
        "departed",
        F.array_min(F.transform(of_stay, lambda d: d.discharged_at)).alias("discharged"),
        F.lead("going_in_time").over(following).alias("next"),
    )
    left = F.least("departed", "discharged", "next")
    reason = (
        F.when(F.col("departed") == left, "departure")
        .when(F.col("discharged") == left, "discharge")
        .when(F.col("next") == left, "next_stay")
    )
    return known.select(*STAY, left.alias("left_at"), reason.alias("ended_by"))


def busy_periods(stays: DataFrame) -> DataFrame:
    """The stays that meet others, each with the busy period of its room and its host.

    ``stays`` has patient_num, room_num, going_in_time and a later left_at, none of them NULL.
    Stays of a room share a ``period``, named by its beginning, when an unbroken chain of
    overlapping stays connects them. ``host`` is a patient who came earlier and is still there,
    NULL for those who open the period. Stays that nobody shares are left out.

    Periods end with the year, and a stay over New Year becomes one stay in either year. So a
    room that is never empty is worked on year by year.
    """
    last = stays.agg(F.max("going_in_time")).first()[0]
    new_year = F.make_date("year", F.lit(1), F.lit(1)).cast("timestamp")
    next_year = F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)).cast("timestamp")
    years = F.sequence(F.year("going_in_time"), F.year(F.least("left_at", F.lit(last).cast("timestamp"))))
    pieces = (
        stays.withColumn("year", F.explode(years))
        .withColumns({"going_in_time": F.greatest("going_in_time", new_year), "left_at": F.least("left_at", next_year)})
        .where("going_in_time < left_at")
        .withColumn("arrival", F.unix_micros("going_in_time"))
    )
    by_arrival = Window.partitionBy("room_num", "year").orderBy("arrival")
    earlier = by_arrival.rangeBetween(Window.unboundedPreceding, -1)
    so_far = by_arrival.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    came, left = F.col("going_in_time"), F.col("left_at")
    return (
        pieces.withColumns(
            {
                "host": F.max(F.struct("left_at", "patient_num")).over(earlier),
                "previous": F.lag("going_in_time").over(by_arrival),
                "next": F.lead("going_in_time").over(by_arrival),
            }
        )
        .withColumn("opens", F.coalesce(F.col("host.left_at") <= came, F.lit(True)))
        .withColumn("period", F.max(F.when(F.col("opens"), came)).over(so_far))
        .where(~F.col("opens") | (F.col("previous") == came) | (F.col("next") < left))
        .select(
            "room_num",
            "period",
            "patient_num",
            "going_in_time",
            "left_at",
            F.when(~F.col("opens"), F.col("host.patient_num")).alias("host"),
        )
    )


class _Dealt:
    """A table on shared storage that is dealt by ``keys`` once and can be added to.

    Joined by these keys with rows dealt alike, it is read where it lies and never shuffled.
    """

    def __init__(self, spark: SparkSession, purpose: str, keys: list[str]):
        self.spark, self.keys = spark, keys
        self.path = work_folder(spark, purpose)
        self.name = self.path.rsplit("/", 1)[-1].replace("-", "_")
        self.parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def add(self, rows: DataFrame) -> DataFrame:
        writer = rows.repartition(self.parts, *self.keys).write.format("parquet").option("path", self.path)
        writer.bucketBy(self.parts, *self.keys).mode("append").saveAsTable(self.name)
        return self.rows()

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def forget(self) -> None:
        """Take the name out of the catalog; the files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS `{self.name}`")


def _add_earlier(known: _Dealt, found: DataFrame, step: int) -> DataFrame:
    """Add to ``known`` what ``found`` has at an earlier instant, and return these rows."""
    keys = known.keys
    others = [c for c in found.columns if c not in keys]
    first = found.groupBy(*keys).agg(F.min(F.struct(*others)).alias("first")).select(*keys, "first.*")
    if step > 1:
        before = known.rows().select(*[F.col(k).alias(f"known_{k}") for k in keys], F.col("at").alias("known_at"))
        same = [F.col(k) == F.col(f"known_{k}") for k in keys]
        first = first.join(before, [*same, F.col("known_at") <= F.col("at")], "left_anti")
    return known.add(first.withColumn("step", F.lit(step))).where(F.col("step") == step).drop("step")


def infection_tracing(
    timeline: DataFrame,
    room: DataFrame,
    source: int | None = None,
    until: dt.datetime | None = None,
    start_room: int = EMERGENCY_ROOM,
) -> DataFrame:
    """Everyone exposed to an infection that one patient brings in, and by whom.

    ``timeline`` holds stays as ``stay_timeline`` gives them. Whoever is in a room together
    with an exposed patient is exposed from that instant on, wherever they go. The source is
    exposed from its first stay; by default it is the first patient of ``start_room``.
    Nothing after ``until`` counts. One row per exposed patient other than the source: when
    and in which room it happened, and one patient who was there and exposed before.

    Once an exposed patient is in an occupied room, everybody who is there, or comes before
    the room is next empty, is exposed. So patients are never paired: exposure passes from
    patients to the busy periods of rooms and back, until nothing gets earlier. The stays are
    dealt once by patient and once by period; after that only the news moves.
    """
    spark = timeline.sparkSession
    stays = timeline.join(room.select("room_num").distinct(), "room_num", "left_semi").select(
        "patient_num", "room_num", "going_in_time", F.coalesce("left_at", F.lit(FOREVER)).alias("left_at")
    )
    if until is not None:
        stays = stays.where(F.col("going_in_time") <= F.lit(until).cast("timestamp"))
    if source is None:
        first = stays.where(F.col("room_num") == start_room).orderBy("going_in_time", "patient_num").first()
        source = first and first.patient_num

    period = ["room_num", "period"]
    in_period, of_patient = _Dealt(spark, "period-stays", period), _Dealt(spark, "patient-stays", ["patient_num"])
    tainted, exposed = _Dealt(spark, "tainted-periods", period), _Dealt(spark, "exposed-patients", ["patient_num"])
    by_period = in_period.add(busy_periods(stays.where("going_in_time < left_at")))
    by_patient = of_patient.add(by_period.drop("host"))

    together = F.greatest("going_in_time", "at").alias("at")
    step = 1
    first_seen = (
        stays.where(F.col("patient_num") == source)
        .groupBy("patient_num")
        .agg(F.min("going_in_time").alias("at"))
        .select("patient_num", "at", F.lit(None).cast("long").alias("caught_in"), F.lit(None).cast("long").alias("by"))
    )
    news = _add_earlier(exposed, first_seen, step)
    while not news.isEmpty():
        # Who brings it in was exposed before: nobody is in two rooms at the instant of exposure.
        brought = (
            by_patient.join(news.select("patient_num", "at").hint("shuffle_hash"), "patient_num")
            .where("left_at > at")
            .select(*period, together, F.col("patient_num").alias("by"))
        )
        news = _add_earlier(tainted, brought, step)
        # Those who come later meet their host, who has been exposed since an earlier instant.
        by = F.when(F.col("going_in_time") > F.col("at"), F.col("host")).otherwise(F.col("by"))
        caught = (
            by_period.join(news.hint("shuffle_hash"), period)
            .where("left_at > at")
            .select("patient_num", together, F.col("room_num").alias("caught_in"), by.alias("by"))
        )
        step += 1
        news = _add_earlier(exposed, caught, step)

    found = (
        exposed.rows()
        .where(F.col("patient_num") != F.lit(source).cast("long"))
        .groupBy("patient_num")
        .agg(F.min(F.struct("at", "caught_in", "by")).alias("first"))
        .select(
            "patient_num",
            F.col("first.at").alias("exposed_at"),
            F.col("first.caught_in").alias("room_num"),
            F.col("first.by").alias("exposed_by"),
        )
    )
    for table in (in_period, of_patient, tainted, exposed):
        table.forget()
    return found
