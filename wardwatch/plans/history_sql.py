"""Expected-result SQL (DuckDB dialect) for the time-series jobs and the sponsor-chain walk."""

DISCHARGES_BY_DAY_SQL = """
SELECT s.going_out_date, w.building_num, count(*) AS discharges
FROM patient_going_in_room s
JOIN room r ON r.room_num = s.room_num
JOIN ward w ON w.f_w_code = r.f_w_code
JOIN building b ON b.building_num = w.building_num
WHERE s.going_out_date IS NOT NULL
GROUP BY s.going_out_date, w.building_num
"""

ARRIVALS_BY_DAY_SQL = """
SELECT CAST(arival_time AS DATE) AS arrival_date,
       count(DISTINCT arival_serial) AS arrivals,
       count(DISTINCT patient_num) FILTER (WHERE patient_num <> 0) AS identified_patients,
       count(DISTINCT arival_serial) FILTER (WHERE patient_num = 0) AS placeholder_arrivals
FROM arrival GROUP BY CAST(arival_time AS DATE)
"""

# The walk stops exactly where a chain ends, so each start's last step tells how.
SPONSOR_CHAIN_ROOTS_SQL = """
WITH RECURSIVE walk(start, cur, prev, hops, path) AS (
    SELECT patient_num, kinship_patient_num, patient_num, 1, [patient_num]
    FROM patient WHERE kinship_patient_num IS NOT NULL
    UNION ALL
    SELECT w.start, p.kinship_patient_num, w.cur, w.hops + 1, list_append(w.path, w.cur)
    FROM walk w JOIN patient p ON p.patient_num = w.cur
    WHERE NOT list_contains(w.path, w.cur) AND p.kinship_patient_num IS NOT NULL
),
last_step AS (
    SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY start ORDER BY hops DESC) = 1
)
SELECT l.start AS patient_num,
       CASE WHEN p.patient_num IS NULL THEN l.prev ELSE l.cur END AS root_patient_num,
       CAST(l.hops AS INTEGER) AS hops,
       CASE WHEN p.patient_num IS NULL THEN 'missing'
            WHEN list_contains(l.path, l.cur) THEN 'cycle'
            ELSE 'root' END AS outcome
FROM last_step l LEFT JOIN patient p ON p.patient_num = l.cur
"""

DISCHARGED_CTE = """
visits AS (
    SELECT DISTINCT patient_num, arival_serial, admitted_at, discharged_at
    FROM admission_times WHERE patient_num <> 0
),
discharged AS (
    SELECT v.*, w.building_num, CAST(date_trunc('month', v.discharged_at) AS DATE) AS month
    FROM visits v
    LEFT JOIN (
        SELECT patient_num, arival_serial, room_num FROM patient_going_in_room
        QUALIFY row_number() OVER (PARTITION BY patient_num, arival_serial
                                   ORDER BY going_in_time DESC, room_num DESC) = 1
    ) s ON s.patient_num = v.patient_num AND s.arival_serial = v.arival_serial
    LEFT JOIN (SELECT DISTINCT room_num, f_w_code FROM room) r ON r.room_num = s.room_num
    LEFT JOIN ward w ON w.f_w_code = r.f_w_code
    WHERE v.discharged_at >= v.admitted_at
)"""

READMISSIONS_BY_MONTH_SQL = f"""
WITH {DISCHARGED_CTE},
judged AS (
    SELECT d.*, EXISTS (SELECT 1 FROM visits v
                        WHERE v.patient_num = d.patient_num AND v.arival_serial <> d.arival_serial
                          AND v.admitted_at >= d.discharged_at
                          AND v.admitted_at <= d.discharged_at + INTERVAL 720 HOUR) AS again
    FROM discharged d
)
SELECT month, building_num, count(*) AS discharges, count(*) FILTER (WHERE again) AS readmitted,
       count(*) FILTER (WHERE again) / count(*) AS rate
FROM judged GROUP BY month, building_num
"""

WARD_TRANSFERS_SQL = """
WITH stays AS (
    SELECT DISTINCT patient_num, arival_serial, room_num, going_in_time
    FROM patient_going_in_room WHERE patient_num <> 0 AND arival_serial <> -1
),
numbered AS (
    SELECT s.*, r.f_w_code, row_number() OVER (PARTITION BY patient_num, arival_serial
                                               ORDER BY going_in_time, s.room_num) AS n
    FROM stays s LEFT JOIN (SELECT DISTINCT room_num, f_w_code FROM room) r ON r.room_num = s.room_num
)
SELECT a.f_w_code AS from_ward, b.f_w_code AS to_ward, count(*) AS moves,
       count(DISTINCT (a.patient_num, a.arival_serial)) AS visits
FROM numbered a JOIN numbered b
  ON b.patient_num = a.patient_num AND b.arival_serial = a.arival_serial AND b.n = a.n + 1
WHERE a.f_w_code IS DISTINCT FROM b.f_w_code
GROUP BY a.f_w_code, b.f_w_code
"""

BED_TURNOVER_BY_MONTH_SQL = f"""
WITH {DISCHARGED_CTE},
beds AS (
    SELECT b.building_num,
           CAST(COALESCE(SUM(CASE WHEN r.room_case = 0 AND r.room_type IN (1, 2)
                                  THEN COALESCE(r.bed_count, 0) END), 0) AS BIGINT) AS working_beds
    FROM building b
    LEFT JOIN (room r JOIN ward w ON w.f_w_code = r.f_w_code) ON w.building_num = b.building_num
    GROUP BY b.building_num
)
SELECT d.building_num, d.month, count(*) AS discharges, b.working_beds,
       count(*) / NULLIF(b.working_beds, 0) AS turnover
FROM discharged d JOIN beds b ON b.building_num = d.building_num
GROUP BY d.building_num, d.month, b.working_beds
"""

AVERAGE_LENGTH_OF_STAY_BY_MONTH_SQL = f"""
WITH {DISCHARGED_CTE}
SELECT building_num, month, count(*) AS visits,
       avg(epoch(discharged_at) - epoch(admitted_at)) / 3600 AS mean_hours
FROM discharged GROUP BY building_num, month
"""
