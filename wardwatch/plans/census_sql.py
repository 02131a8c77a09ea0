"""Expected-result SQL (DuckDB dialect) stating what the census jobs return.

Each constant is a standalone query over the source tables registered as views under
their own names. Tests run it in DuckDB and compare its rows with the Spark job's. The
SQL follows the definitions directly (EXISTS, NOT EXISTS, plain joins) rather than the
Spark plans, so the two are independent statements of the same result.
"""

OPEN_CONDITION = "s.going_out_date IS NULL AND (s.going_out_time IS NULL OR s.going_out_time = '')"

OFFICER_RANKS_SQL = "(1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 22)"
ENLISTED_RANKS_SQL = "(12, 13, 14, 15, 16, 17, 18, 19, 23)"

CENSUS_CTE = f"""
census AS (
    SELECT w.building_num, r.f_w_code, r.room_num, r.room_type,
           s.patient_num, s.arival_serial, p.rank, p.kinship_patient_num
    FROM patient_going_in_room s
    JOIN patient_in pi ON pi.patient_num = s.patient_num
                      AND pi.arival_serial = s.arival_serial AND pi.present_in = 1
    JOIN arrival a ON a.patient_num = s.patient_num AND a.arival_serial = s.arival_serial
    JOIN patient p ON p.patient_num = s.patient_num AND p.patient_num <> 0
    JOIN room r ON r.room_num = s.room_num
    JOIN ward w ON w.f_w_code = r.f_w_code
    JOIN building b ON b.building_num = w.building_num
    WHERE {OPEN_CONDITION}
)"""

CATEGORY_CASE = f"""
CASE WHEN rank IN {OFFICER_RANKS_SQL} THEN 'officer'
     WHEN rank IN {ENLISTED_RANKS_SQL} THEN 'enlisted'
     WHEN rank = 29 THEN 'worker'
     WHEN rank = 20 AND kinship_patient_num IS NULL THEN 'civilian'
     WHEN rank = 20 AND sponsor_rank IN {OFFICER_RANKS_SQL} THEN 'officer_family'
     WHEN rank = 20 AND sponsor_rank IN {ENLISTED_RANKS_SQL} THEN 'enlisted_family'
END"""

CLASSIFIED_CTE = f"""{CENSUS_CTE},
classified AS (
    SELECT x.*, {CATEGORY_CASE} AS category
    FROM (
        SELECT c.*, sp.rank AS sponsor_rank,
               EXISTS (SELECT 1 FROM association_in_room ar
                       WHERE ar.patient_num = c.patient_num) AS has_companion
        FROM census c LEFT JOIN patient sp ON sp.patient_num = c.kinship_patient_num
    ) x
)"""

CURRENT_CENSUS_SQL = f"WITH {CENSUS_CTE} SELECT * FROM census"

PRESENT_ADMISSIONS_SQL = "SELECT * FROM patient_in WHERE present_in = 1"

REAL_PATIENTS_SQL = "SELECT * FROM patient WHERE patient_num IS NOT NULL AND patient_num <> 0"

OPEN_STAYS_SQL = f"SELECT * FROM patient_going_in_room s WHERE {OPEN_CONDITION}"

ROOM_LOCATIONS_SQL = """
SELECT r.room_num, r.f_w_code, r.room_type, r.room_case, r.bed_count, w.building_num
FROM room r JOIN ward w ON w.f_w_code = r.f_w_code
"""

CENSUS_WITH_SPONSOR_SQL = f"""
WITH {CENSUS_CTE}
SELECT c.*, sp.rank AS sponsor_rank
FROM census c LEFT JOIN patient sp ON sp.patient_num = c.kinship_patient_num
"""

CENSUS_COMPANION_FLAGS_SQL = f"""
WITH {CENSUS_CTE}
SELECT c.*, EXISTS (SELECT 1 FROM association_in_room ar
                    WHERE ar.patient_num = c.patient_num) AS has_companion
FROM census c
"""

RANK_CATEGORY_SQL = f"""
SELECT patient_num, rank,
       CASE WHEN rank IN {OFFICER_RANKS_SQL} THEN 'officer'
            WHEN rank IN {ENLISTED_RANKS_SQL} THEN 'enlisted'
            WHEN rank = 29 THEN 'worker' END AS rank_category
FROM patient
"""

PATIENT_CATEGORY_SQL = f"""
SELECT patient_num, sponsor_rank, {CATEGORY_CASE} AS category
FROM (SELECT p.*, sp.rank AS sponsor_rank
      FROM patient p LEFT JOIN patient sp ON sp.patient_num = p.kinship_patient_num)
"""

EMPTY_BUILDINGS_SQL = f"""
SELECT b.building_num FROM building b
WHERE NOT EXISTS (
    SELECT 1
    FROM patient p
    JOIN patient_in pi ON pi.patient_num = p.patient_num AND pi.present_in = 1
    JOIN patient_going_in_room s ON s.patient_num = p.patient_num
    JOIN room r ON r.room_num = s.room_num
    JOIN ward w ON w.f_w_code = r.f_w_code
    WHERE p.patient_num <> 0 AND {OPEN_CONDITION} AND w.building_num = b.building_num
)
"""

CENSUS_EXCLUSIONS_SQL = f"""
SELECT * FROM (
    SELECT s.patient_num, s.arival_serial, s.room_num,
        CASE
        WHEN s.patient_num = 0 THEN 'placeholder_patient'
        WHEN NOT EXISTS (SELECT 1 FROM patient p WHERE p.patient_num = s.patient_num)
            THEN 'unknown_patient'
        WHEN NOT EXISTS (SELECT 1 FROM patient_in pi WHERE pi.patient_num = s.patient_num
                         AND pi.arival_serial = s.arival_serial) THEN 'no_admission'
        WHEN NOT EXISTS (SELECT 1 FROM patient_in pi WHERE pi.patient_num = s.patient_num
                         AND pi.arival_serial = s.arival_serial AND pi.present_in = 1)
            THEN 'not_present'
        WHEN NOT EXISTS (SELECT 1 FROM arrival a WHERE a.patient_num = s.patient_num
                         AND a.arival_serial = s.arival_serial) THEN 'no_arrival'
        WHEN NOT EXISTS (SELECT 1 FROM room r WHERE r.room_num = s.room_num) THEN 'unknown_room'
        WHEN NOT EXISTS (SELECT 1 FROM room r JOIN ward w ON w.f_w_code = r.f_w_code
                         WHERE r.room_num = s.room_num) THEN 'no_ward'
        WHEN NOT EXISTS (SELECT 1 FROM room r JOIN ward w ON w.f_w_code = r.f_w_code
                         JOIN building b ON b.building_num = w.building_num
                         WHERE r.room_num = s.room_num) THEN 'no_building'
        END AS reason
    FROM patient_going_in_room s
    WHERE {OPEN_CONDITION}
) WHERE reason IS NOT NULL
"""

PRESENT_WITHOUT_OPEN_STAY_SQL = f"""
SELECT pi.patient_num, pi.arival_serial FROM patient_in pi
WHERE pi.present_in = 1 AND NOT EXISTS (
    SELECT 1 FROM patient_going_in_room s
    WHERE s.patient_num = pi.patient_num AND s.arival_serial = pi.arival_serial
      AND {OPEN_CONDITION})
"""

REPEATED_CENSUS_PATIENTS_SQL = f"""
WITH {CENSUS_CTE}
SELECT patient_num, count(*) AS census_rows, count(DISTINCT arival_serial) AS serials
FROM census GROUP BY patient_num HAVING count(*) >= 2
"""
