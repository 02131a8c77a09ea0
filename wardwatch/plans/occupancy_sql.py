"""Expected-result SQL (DuckDB dialect) for the capacity, occupancy and report jobs.

Standalone queries over the source tables registered as views under their own names;
see ``census_sql`` for how they are used.
"""

from wardwatch.plans.census_sql import OPEN_CONDITION, CENSUS_CTE, CLASSIFIED_CTE

_CATEGORIES = ("officer", "enlisted", "worker", "officer_family", "enlisted_family", "civilian")
_TYPES = (("general", 1), ("care", 2))


def _counter_sums() -> str:
    parts = []
    for cat in _CATEGORIES:
        for name, code in _TYPES:
            parts.append(
                f"CAST(SUM(CASE WHEN category = '{cat}' AND room_type = {code} THEN 1 ELSE 0 END)"
                f" AS BIGINT) AS {cat}_{name}"
            )
    for name, code in _TYPES:
        parts.append(
            f"CAST(SUM(CASE WHEN has_companion AND room_type = {code} THEN 1 ELSE 0 END)"
            f" AS BIGINT) AS companion_{name}"
        )
    return ",\n       ".join(parts)


COUNTER_NAMES = [f"{c}_{t}" for c in _CATEGORIES for t, _ in _TYPES] + [
    "companion_general",
    "companion_care",
]

CAPACITY_CTE = """
capacity AS (
    SELECT b.building_num,
        CAST(COALESCE(SUM(CASE WHEN r.room_case = 1 AND r.room_type = 1
                               THEN COALESCE(r.bed_count, 0) END), 0) AS BIGINT) AS stored_general,
        CAST(COALESCE(SUM(CASE WHEN r.room_case = 1 AND r.room_type = 2
                               THEN COALESCE(r.bed_count, 0) END), 0) AS BIGINT) AS stored_care,
        CAST(COALESCE(SUM(CASE WHEN r.room_case = 0 AND r.room_type = 1
                               THEN COALESCE(r.bed_count, 0) END), 0) AS BIGINT) AS working_general,
        CAST(COALESCE(SUM(CASE WHEN r.room_case = 0 AND r.room_type = 2
                               THEN COALESCE(r.bed_count, 0) END), 0) AS BIGINT) AS working_care
    FROM building b
    LEFT JOIN (room r JOIN ward w ON w.f_w_code = r.f_w_code) ON w.building_num = b.building_num
    GROUP BY b.building_num
)"""

COUNTERS_CTE = f"""{CLASSIFIED_CTE},
counters AS (
    SELECT building_num,
       {_counter_sums()},
       CAST(count(*) AS BIGINT) AS headcount
    FROM classified GROUP BY building_num
)"""

EMPTY_CTE = """
empty AS (
    SELECT b.building_num FROM building b
    WHERE NOT EXISTS (
        SELECT 1
        FROM patient p
        JOIN patient_in pi ON pi.patient_num = p.patient_num AND pi.present_in = 1
        JOIN patient_going_in_room s ON s.patient_num = p.patient_num
        JOIN room r ON r.room_num = s.room_num
        JOIN ward w ON w.f_w_code = r.f_w_code
        WHERE p.patient_num <> 0 AND s.going_out_date IS NULL
          AND (s.going_out_time IS NULL OR s.going_out_time = '')
          AND w.building_num = b.building_num)
)"""

_SUMMARY_COLS = ", ".join(
    ["stored_general", "stored_care", "working_general", "working_care", *COUNTER_NAMES, "headcount"]
)
_ZEROS = ", ".join(
    f"CAST(0 AS BIGINT) AS {c}"
    for c in ["stored_general", "stored_care", "working_general", "working_care", *COUNTER_NAMES, "headcount"]
)

SUMMARY_CTE = f"""{COUNTERS_CTE},
{CAPACITY_CTE},
{EMPTY_CTE},
summary AS (
    SELECT k.building_num, cap.stored_general, cap.stored_care, cap.working_general,
           cap.working_care, {", ".join("k." + c for c in COUNTER_NAMES)}, k.headcount
    FROM counters k JOIN capacity cap ON cap.building_num = k.building_num
    UNION ALL
    SELECT building_num, {_ZEROS} FROM empty
)"""


def _plus(prefix: str, names: list[str]) -> str:
    return " + ".join(f"{prefix}{n}" for n in names)


_GENERAL = [f"{c}_general" for c in (*_CATEGORIES, "companion")]
_CARE = [f"{c}_care" for c in (*_CATEGORIES, "companion")]
_RATE_GENERAL = [f"{c}_general" for c in _CATEGORIES if c != "worker"] + ["companion_general"]
_RATE_CARE = [f"{c}_care" for c in _CATEGORIES if c != "worker"] + ["companion_care"]


def _half_up(n: str, d: str) -> str:
    """'%' || round-half-up(100 n / d), exact in integers; '%0' when d = 0."""
    return (
        f"CASE WHEN ({d}) = 0 THEN '%0' ELSE '%' || "
        f"CAST((200 * ({n}) + ({d})) // (2 * ({d})) AS VARCHAR) END"
    )


DETAIL_CTE = f"""{SUMMARY_CTE},
detail AS (
    SELECT s.*,
        stored_general + stored_care + working_general + working_care AS capacity_total,
        {_plus("", _GENERAL)} AS occupied_general,
        {_plus("", _CARE)} AS occupied_care,
        {_plus("", _GENERAL)} + {_plus("", _CARE)} AS occupied_total,
        {_half_up(_plus("", _RATE_GENERAL), "working_general")} AS rate_general,
        {_half_up(_plus("", _RATE_CARE), "working_care")} AS rate_care,
        {_half_up("headcount", "working_general + working_care")} AS rate_total,
        CASE building_num
            WHEN 1 THEN 'مستشفي الجراحة' WHEN 2 THEN 'مستشفى الباطنة'
            WHEN 3 THEN 'مستشفى الجهاز التنفسي' WHEN 4 THEN 'مستشفى الاسنان التخصصي'
            WHEN 5 THEN 'مستشفى الطوارئ والحوادث' WHEN 6 THEN 'مستشفى الكلى'
            WHEN 7 THEN 'مستشفى القلب ' WHEN 8 THEN 'مستشفى العيون التخصصي'
            WHEN 9 THEN ' مركز السموم' ELSE 'Unknown' END AS building_name
    FROM summary s
)"""

NUMERIC_REPORT = [
    "capacity_total", "stored_general", "stored_care", "working_general", "working_care",
    *COUNTER_NAMES, "occupied_general", "occupied_care", "occupied_total",
]
REPORT_COLS = ["building_name", *NUMERIC_REPORT, "rate_general", "rate_care", "rate_total"]


def _half_even(n: str, d: str) -> str:
    return (
        f"CASE WHEN COALESCE({d}, 0) = 0 THEN '0%' ELSE "
        f"CAST(CAST(round_even(CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) * 100, 0) AS BIGINT)"
        f" AS VARCHAR) || '%' END"
    )


TOTAL_CTE = f"""{DETAIL_CTE},
sums AS (
    SELECT {", ".join(f"CAST(SUM({c}) AS BIGINT) AS {c}" for c in NUMERIC_REPORT)} FROM detail
),
total AS (
    SELECT 'الإجمالى' AS building_name, {", ".join(NUMERIC_REPORT)},
        {_half_even("occupied_general", "working_general")} AS rate_general,
        {_half_even("occupied_care", "working_care")} AS rate_care,
        {_half_even("occupied_total", "working_general + working_care")} AS rate_total
    FROM sums
)"""

BED_CAPACITY_SQL = f"""
WITH {CAPACITY_CTE.strip()}
SELECT building_num, stored_general, stored_care, working_general, working_care,
       stored_general + stored_care + working_general + working_care AS capacity_total
FROM capacity
"""

OCCUPANCY_BY_CATEGORY_SQL = f"""
WITH {COUNTERS_CTE} SELECT building_num, {", ".join(COUNTER_NAMES)} FROM counters
"""

BUILDING_HEADCOUNT_SQL = f"""
WITH {CENSUS_CTE} SELECT building_num, count(*) AS headcount FROM census GROUP BY building_num
"""

EMPTY_BUILDINGS_CTE_SQL = f"WITH {EMPTY_CTE.strip()} SELECT * FROM empty"

BUILDING_SUMMARY_SQL = f"WITH {SUMMARY_CTE} SELECT building_num, {_SUMMARY_COLS} FROM summary"

OCCUPIED_BEDS_SQL = f"""
WITH {DETAIL_CTE}
SELECT building_num, capacity_total, occupied_general, occupied_care, occupied_total FROM detail
"""

TYPE_OCCUPANCY_RATES_SQL = f"""
WITH {DETAIL_CTE} SELECT building_num, rate_general, rate_care FROM detail
"""

BUILDING_OCCUPANCY_RATE_SQL = f"""
WITH {DETAIL_CTE} SELECT building_num, rate_total FROM detail
"""

CONSISTENT_OCCUPANCY_RATES_SQL = f"""
WITH {COUNTERS_CTE}, {CAPACITY_CTE.strip()},
occ AS (
    SELECT building_num, {_plus("", _GENERAL)} AS occupied_general,
           {_plus("", _CARE)} AS occupied_care FROM counters
)
SELECT c.building_num, c.working_general, c.working_care,
       COALESCE(o.occupied_general, 0) AS occupied_general,
       COALESCE(o.occupied_care, 0) AS occupied_care,
       CASE WHEN c.working_general = 0 THEN NULL
            ELSE COALESCE(o.occupied_general, 0) / c.working_general END AS rate_general,
       CASE WHEN c.working_care = 0 THEN NULL
            ELSE COALESCE(o.occupied_care, 0) / c.working_care END AS rate_care,
       CASE WHEN c.working_general + c.working_care = 0 THEN NULL
            ELSE (COALESCE(o.occupied_general, 0) + COALESCE(o.occupied_care, 0))
                 / (c.working_general + c.working_care) END AS rate_total
FROM capacity c LEFT JOIN occ o ON o.building_num = c.building_num
"""

ROOM_OCCUPANCY_CTE = f"""{CENSUS_CTE},
room_occ AS (
    SELECT c.room_num, c.f_w_code, c.building_num, r.room_type, r.room_case, r.bed_count,
           c.occupants
    FROM (SELECT room_num, f_w_code, building_num, count(*) AS occupants
          FROM census GROUP BY room_num, f_w_code, building_num) c
    JOIN (SELECT DISTINCT room_num, f_w_code, room_type, room_case, bed_count FROM room) r
      ON r.room_num = c.room_num AND r.f_w_code = c.f_w_code
)"""

ROOM_OCCUPANCY_SQL = f"WITH {ROOM_OCCUPANCY_CTE} SELECT * FROM room_occ"

OVERFULL_ROOMS_SQL = f"""
WITH {ROOM_OCCUPANCY_CTE}
SELECT room_num, f_w_code, building_num, room_case, bed_count, occupants,
       CASE WHEN occupants > COALESCE(bed_count, 0) THEN 'over_beds' ELSE 'not_working' END
           AS problem
FROM room_occ
WHERE occupants > COALESCE(bed_count, 0) OR room_case IS NULL OR room_case <> 0
"""

OCCUPANCY_BY_RANK_SQL = f"""
WITH {CENSUS_CTE}
SELECT building_num, rank, room_type, count(*) AS occupants
FROM census GROUP BY building_num, rank, room_type
"""

WARD_OCCUPANCY_SQL = f"""
WITH {CENSUS_CTE}
SELECT w.f_w_code, w.building_num,
    CAST(COALESCE((SELECT SUM(COALESCE(r.bed_count, 0)) FROM room r
                   WHERE r.f_w_code = w.f_w_code AND r.room_case = 0
                     AND r.room_type IN (1, 2)), 0) AS BIGINT) AS working_beds,
    CAST(COALESCE((SELECT SUM(COALESCE(r.bed_count, 0)) FROM room r
                   WHERE r.f_w_code = w.f_w_code AND r.room_case = 1
                     AND r.room_type IN (1, 2)), 0) AS BIGINT) AS stored_beds,
    (SELECT count(*) FROM census c WHERE c.f_w_code = w.f_w_code) AS occupants
FROM ward w
"""

OCCUPANCY_LONG_FORM_SQL = f"""
WITH {COUNTERS_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT building_num, '{c}' AS category, '{t}' AS room_type, {c}_{t} AS occupants FROM counters"
    for c in (*_CATEGORIES, "companion")
    for t, _ in _TYPES
)

VANISHED_BUILDINGS_SQL = f"""
WITH {CENSUS_CTE}, {EMPTY_CTE.strip()}
SELECT b.building_num FROM building b
WHERE b.building_num NOT IN (SELECT building_num FROM empty)
  AND b.building_num NOT IN (SELECT building_num FROM census)
"""

CAPACITY_DROPPED_BUILDINGS_SQL = f"""
WITH {CAPACITY_CTE.strip()}, {EMPTY_CTE.strip()}
SELECT e.building_num,
       c.stored_general + c.stored_care + c.working_general + c.working_care AS capacity_total
FROM empty e JOIN capacity c ON c.building_num = e.building_num
WHERE c.stored_general + c.stored_care + c.working_general + c.working_care > 0
"""

_CATEGORISED = " + ".join(f"{c}_{t}" for c in _CATEGORIES for t, _ in _TYPES)

UNCATEGORISED_OCCUPANTS_SQL = f"""
WITH {COUNTERS_CTE}
SELECT building_num, headcount, {_CATEGORISED} AS categorised,
       headcount - ({_CATEGORISED}) AS uncategorised
FROM counters
"""

_ORDER = """CASE WHEN building_name IN ('مستشفي الجراحة', 'مستشفى الباطنة', 'مستشفى الجهاز التنفسي',
    'مستشفى الاسنان التخصصي', 'مستشفى الطوارئ والحوادث', 'مستشفى الكلى', 'مستشفى القلب ',
    'مستشفى العيون التخصصي', ' مركز السموم') THEN building_num END NULLS LAST, building_num"""

OCCUPANCY_REPORT_SQL = f"""
WITH {TOTAL_CTE},
rows AS (
    SELECT 0 AS is_total, building_num, {", ".join(REPORT_COLS)} FROM detail
    UNION ALL
    SELECT 1 AS is_total, NULL AS building_num, {", ".join(REPORT_COLS)} FROM total
)
SELECT {", ".join(REPORT_COLS)},
       row_number() OVER (ORDER BY is_total, {_ORDER}) AS position
FROM rows
"""

REPORT_TOTAL_ROW_SQL = f"WITH {TOTAL_CTE} SELECT * FROM total"

REPORT_ORDER_SQL = f"""
WITH {DETAIL_CTE}
SELECT building_num, building_name, row_number() OVER (ORDER BY {_ORDER}) AS position
FROM detail
"""

BUILDINGS_BY_NUMBER_SQL = f"""
WITH {SUMMARY_CTE}
SELECT building_num, row_number() OVER (ORDER BY building_num NULLS LAST) AS position
FROM summary
"""

BUILDING_LABELS_SQL = """
SELECT building_num,
    CASE building_num
        WHEN 1 THEN 'مستشفي الجراحة' WHEN 2 THEN 'مستشفى الباطنة'
        WHEN 3 THEN 'مستشفى الجهاز التنفسي' WHEN 4 THEN 'مستشفى الاسنان التخصصي'
        WHEN 5 THEN 'مستشفى الطوارئ والحوادث' WHEN 6 THEN 'مستشفى الكلى'
        WHEN 7 THEN 'مستشفى القلب ' WHEN 8 THEN 'مستشفى العيون التخصصي'
        WHEN 9 THEN ' مركز السموم' ELSE 'Unknown' END AS building_name
FROM building
"""

SPONSOR_PROBLEMS_SQL = f"""
SELECT p.patient_num, p.kinship_patient_num,
       CASE WHEN sp.patient_num IS NULL THEN 'not_found' ELSE 'not_serving' END AS problem
FROM patient p LEFT JOIN patient sp ON sp.patient_num = p.kinship_patient_num
WHERE p.rank = 20 AND p.kinship_patient_num IS NOT NULL
  AND (sp.rank IS NULL OR sp.rank NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 22,
                                          12, 13, 14, 15, 16, 17, 18, 19, 23))
"""

LOAD_HOSPITAL_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in (
        "building", "ward", "room", "patient", "arrival", "patient_in",
        "patient_going_in_room", "association_in_room", "users", "requests", "bed_returns",
    )
)

STALE_OPEN_STAYS_SQL = f"""
WITH {CENSUS_CTE},
latest AS (SELECT max(going_in_time) AS at FROM patient_going_in_room)
SELECT s.patient_num, s.arival_serial, s.room_num, s.going_in_time,
       CAST(floor((epoch(latest.at) - epoch(s.going_in_time)) / 86400) AS BIGINT) AS open_days
FROM patient_going_in_room s, latest
WHERE {OPEN_CONDITION} AND epoch(latest.at) - epoch(s.going_in_time) >= 30 * 86400
  AND EXISTS (SELECT 1 FROM census c WHERE c.patient_num = s.patient_num
                AND c.arival_serial = s.arival_serial AND c.room_num = s.room_num)
"""

CENSUS_BY_WARD_NAME_SQL = f"""
WITH {CENSUS_CTE}
SELECT w.f_w_code, w.building_num,
       trim(regexp_replace(w.ward_name, '\\s+', ' ', 'g')) AS ward_name,
       count(*) AS occupants,
       count(*) FILTER (WHERE c.room_type = 1) AS occupants_general,
       count(*) FILTER (WHERE c.room_type = 2) AS occupants_care
FROM census c JOIN ward w ON w.f_w_code = c.f_w_code
GROUP BY w.f_w_code, w.building_num, w.ward_name
"""

OCCUPANCY_CUBE_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT concat_ws(',', CASE WHEN grouping(building_num) = 0 THEN 'building_num' END,
                      CASE WHEN grouping(category) = 0 THEN 'category' END,
                      CASE WHEN grouping(room_type) = 0 THEN 'room_type' END) AS level,
       building_num, category, room_type,
       count(*) AS occupants, count(*) FILTER (WHERE has_companion) AS companions,
       count(DISTINCT patient_num) AS patients
FROM classified GROUP BY CUBE (building_num, category, room_type)
"""
