"""Expected-result SQL (DuckDB dialect) for the jobs on past instants and repaired stays."""

from wardwatch.plans.occupancy_sql import CAPACITY_CTE, OCCUPANCY_REPORT_SQL

_TIME = r"trim(going_out_time, E' \t\n\r\x0b\x0c')"

DEPARTED_AT = f"""
CASE WHEN going_out_date IS NOT NULL THEN COALESCE(
    CASE WHEN regexp_full_match({_TIME}, '[0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}})?')
         THEN try_strptime(going_out_date::VARCHAR || ' ' || {_TIME},
                           ['%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) END,
    going_out_date::TIMESTAMP) END"""

# The current report over stays and admissions as they were at the given instant.
OCCUPANCY_REPORT_AS_OF_DEFAULT_SQL = f"""
WITH patient_going_in_room AS (
    SELECT patient_num, arival_serial, room_num, going_in_time,
           CASE WHEN NOT later THEN going_out_date END AS going_out_date,
           CASE WHEN NOT later THEN going_out_time END AS going_out_time
    FROM (SELECT *, COALESCE({DEPARTED_AT} > TIMESTAMP '2026-01-01', false) AS later
          FROM main.patient_going_in_room)
    WHERE going_in_time <= TIMESTAMP '2026-01-01'
),
patient_in AS (
    SELECT i.patient_num, i.arival_serial,
           CAST(EXISTS (SELECT 1 FROM admission_times t
                        WHERE t.patient_num = i.patient_num AND t.arival_serial = i.arival_serial
                          AND t.admitted_at <= TIMESTAMP '2026-01-01'
                          AND (t.discharged_at IS NULL OR t.discharged_at > TIMESTAMP '2026-01-01'))
                AS INTEGER) AS present_in
    FROM main.patient_in i
),
{OCCUPANCY_REPORT_SQL.strip().removeprefix("WITH")}
"""

# Every instant at which a headcount can change is counted by itself.
MONTHLY_PEAK_OCCUPANCY_SQL = f"""
WITH {CAPACITY_CTE.strip()},
spans AS (
    SELECT w.building_num, greatest(s.going_in_time, t.admitted_at) AS since,
           least(COALESCE(s.departed, 'infinity'::TIMESTAMP),
                 COALESCE(t.discharged_at, 'infinity'::TIMESTAMP)) AS until
    FROM (SELECT *, {DEPARTED_AT} AS departed FROM patient_going_in_room
          WHERE going_out_date IS NOT NULL OR going_out_time IS NULL OR going_out_time = '') s
    JOIN (SELECT DISTINCT * FROM admission_times WHERE admitted_at IS NOT NULL) t
      ON t.patient_num = s.patient_num AND t.arival_serial = s.arival_serial
    JOIN patient_in i ON i.patient_num = s.patient_num AND i.arival_serial = s.arival_serial
    JOIN arrival a ON a.patient_num = s.patient_num AND a.arival_serial = s.arival_serial
    JOIN patient p ON p.patient_num = s.patient_num AND p.patient_num <> 0
    JOIN room r ON r.room_num = s.room_num
    JOIN ward w ON w.f_w_code = r.f_w_code
    JOIN building b ON b.building_num = w.building_num
),
months AS (
    SELECT b.building_num, unnest(m.starts) AS month
    FROM building b, (SELECT generate_series(date_trunc('month', min(going_in_time))::TIMESTAMP,
                                             max(going_in_time), INTERVAL 1 MONTH) AS starts
                      FROM patient_going_in_room) m
),
instants AS (
    SELECT building_num, month AS at FROM months
    UNION SELECT building_num, since FROM spans WHERE since < until
    UNION SELECT building_num, until FROM spans WHERE since < until
),
headcounts AS (
    SELECT i.building_num, i.at, count(s.since) AS headcount
    FROM instants i LEFT JOIN spans s
      ON s.building_num = i.building_num AND s.since <= i.at AND s.until > i.at
    GROUP BY ALL
)
SELECT m.building_num, m.month::DATE AS month, h.headcount AS peak, h.at AS peak_at,
       c.working_general + c.working_care AS working_beds
FROM months m JOIN headcounts h ON h.building_num = m.building_num
     AND h.at >= m.month AND h.at < m.month + INTERVAL 1 MONTH
JOIN capacity c ON c.building_num = m.building_num
QUALIFY row_number() OVER (PARTITION BY m.building_num, m.month ORDER BY h.headcount DESC, h.at) = 1
"""

STAY_TIMELINE_SQL = f"""
WITH stays AS (
    SELECT patient_num, arival_serial, room_num, going_in_time,
           min(departed) FILTER (WHERE departed >= going_in_time) AS departed
    FROM (SELECT *, {DEPARTED_AT} AS departed FROM patient_going_in_room) WHERE patient_num <> 0
    GROUP BY ALL
),
ends AS (
    SELECT s.*,
           (SELECT min(t.discharged_at) FROM admission_times t
            WHERE t.patient_num = s.patient_num AND t.arival_serial = s.arival_serial
              AND t.discharged_at >= s.going_in_time) AS discharged,
           lead(going_in_time) OVER (PARTITION BY patient_num
                                     ORDER BY going_in_time, room_num, arival_serial) AS next
    FROM stays s
)
SELECT patient_num, arival_serial, room_num, going_in_time,
       least(departed, discharged, next) AS left_at,
       CASE least(departed, discharged, next)
            WHEN departed THEN 'departure' WHEN discharged THEN 'discharge' WHEN next THEN 'next_stay'
       END AS ended_by
FROM ends
"""
