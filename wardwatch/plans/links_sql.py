"""Expected-result SQL (DuckDB dialect) for the audit of links between the tables."""

_LINKS = (
    ("ward", "building_num", "building", "building_num"),
    ("room", "f_w_code", "ward", "f_w_code"),
    ("bed_returns", "f_w_code", "ward", "f_w_code"),
    ("patient", "kinship_patient_num", "patient", "patient_num"),
    ("arrival", "patient_num", "patient", "patient_num"),
    ("patient_in", "patient_num", "patient", "patient_num"),
    ("admission_times", "patient_num", "patient", "patient_num"),
    ("patient_going_in_room", "patient_num", "patient", "patient_num"),
    ("patient_going_in_room", "room_num", "room", "room_num"),
    ("association_in_room", "patient_num", "patient", "patient_num"),
)
_VISIT_TABLES = ("patient_in", "admission_times", "patient_going_in_room", "association_in_room")

SOURCE_LINK_AUDIT_SQL = " UNION ALL ".join(
    [
        f"""
SELECT '{table}' AS table_name, '{column}' AS link, count(*) AS row_count,
       count(*) FILTER (WHERE {column} IS NULL) AS missing,
       count(*) FILTER (WHERE {column} NOT IN (SELECT {key} FROM {target})) AS dangling
FROM {table}"""
        for table, column, target, key in _LINKS
    ]
    + [
        f"""
SELECT '{table}', 'patient_num,arival_serial', count(*),
       count(*) FILTER (WHERE t.patient_num IS NULL OR t.arival_serial IS NULL),
       count(*) FILTER (WHERE t.patient_num IS NOT NULL AND t.arival_serial IS NOT NULL
                          AND a.patient_num IS NULL)
FROM {table} t LEFT JOIN (SELECT DISTINCT patient_num, arival_serial FROM arrival) a
  ON a.patient_num = t.patient_num AND a.arival_serial = t.arival_serial"""
        for table in _VISIT_TABLES
    ]
)
