"""Expected-result SQL (DuckDB dialect) for the bed-return jobs.

The text rule is spelled out with DuckDB's own functions: Arabic-Indic and extended
Arabic-Indic digits (the non-ASCII digits ward systems write) are translated, commas
deleted, white space trimmed, the shape checked by a regular expression, then the value
read as a double and truncated.
"""

_ARABIC_INDIC = "٠١٢٣٤٥٦٧٨٩"
_EXTENDED_ARABIC_INDIC = "۰۱۲۳۴۵۶۷۸۹"
_DIGIT_RUN = "[0-9](_?[0-9])*"
_NUMBER = f"[+-]?({_DIGIT_RUN}(\\.({_DIGIT_RUN})?)?|\\.{_DIGIT_RUN})([eE][+-]?{_DIGIT_RUN})?"

CLEAN_CTE = f"""
texts AS (
    SELECT *, regexp_replace(
                  translate(replace(beds_text, ',', ''),
                            '{_ARABIC_INDIC}{_EXTENDED_ARABIC_INDIC}',
                            '01234567890123456789'),
                  '^[\\s\\p{{Z}}\\x{{85}}\\x{{1c}}-\\x{{1f}}]+|[\\s\\p{{Z}}\\x{{85}}\\x{{1c}}-\\x{{1f}}]+$',
                  '', 'g') AS t
    FROM bed_returns
),
cleaned AS (
    SELECT return_id, f_w_code, reported_at,
        CASE WHEN regexp_full_match(t, '{_NUMBER}')
             THEN TRY_CAST(trunc(TRY_CAST(replace(t, '_', '') AS DOUBLE)) AS BIGINT)
        END AS beds_text_int,
        TRY_CAST(trunc(beds_decimal) AS BIGINT) AS beds_decimal_int,
        CASE WHEN isnan(beds_double) OR isinf(beds_double) THEN NULL
             ELSE TRY_CAST(round_even(beds_double, 0) AS BIGINT) END AS beds_double_int
    FROM texts
)"""

COERCE_BED_RETURN_NUMBERS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM cleaned"

COERCE_BED_RETURN_NUMBERS_OR_ZERO_SQL = f"""
WITH {CLEAN_CTE}
SELECT return_id, f_w_code, reported_at,
       COALESCE(beds_text_int, 0) AS beds_text_int,
       COALESCE(beds_decimal_int, 0) AS beds_decimal_int,
       COALESCE(beds_double_int, 0) AS beds_double_int
FROM cleaned
"""

ALTERNATING_SHARE_DEFAULT_SQL = """
SELECT return_id,
    CASE WHEN shift_counts IS NULL OR len(shift_counts) = 0 OR total = 0 THEN NULL
         ELSE '%' || CAST(CAST(round_even(CAST(part AS DOUBLE) / CAST(total AS DOUBLE) * 100, 0)
                               AS BIGINT) AS VARCHAR)
    END AS share
FROM (
    SELECT return_id, shift_counts,
        COALESCE(list_sum(list_transform(shift_counts, lambda x: COALESCE(x, 0))), 0) AS total,
        COALESCE(list_sum(list_transform(
            list_filter(shift_counts, lambda x, i: (i - 1) BETWEEN 0 AND 11 AND (i - 1) % 2 = 0),
            lambda x: COALESCE(x, 0))), 0) AS part
    FROM bed_returns
)
"""

LATEST_BED_RETURN_PER_WARD_SQL = f"""
WITH {CLEAN_CTE},
ranked AS (
    SELECT c.*, row_number() OVER (PARTITION BY f_w_code
                                   ORDER BY reported_at DESC, return_id DESC) AS rn
    FROM cleaned c WHERE f_w_code IS NOT NULL
)
SELECT f_w_code, return_id, reported_at, beds_text_int AS beds FROM ranked WHERE rn = 1
"""

BED_RETURN_DISCREPANCIES_SQL = f"""
WITH {CLEAN_CTE},
ranked AS (
    SELECT c.*, row_number() OVER (PARTITION BY f_w_code
                                   ORDER BY reported_at DESC, return_id DESC) AS rn
    FROM cleaned c WHERE f_w_code IS NOT NULL
),
beds AS (
    SELECT f_w_code, CAST(SUM(CASE WHEN room_case = 0 AND room_type IN (1, 2)
                                   THEN COALESCE(bed_count, 0) ELSE 0 END) AS BIGINT) AS working_beds
    FROM (SELECT DISTINCT * FROM room) WHERE f_w_code IS NOT NULL GROUP BY f_w_code
)
SELECT r.f_w_code, r.return_id, r.reported_at, r.beds_text_int AS reported_beds,
       COALESCE(b.working_beds, 0) AS working_beds,
       r.beds_text_int - COALESCE(b.working_beds, 0) AS difference
FROM ranked r LEFT JOIN beds b ON b.f_w_code = r.f_w_code
WHERE r.rn = 1 AND (r.beds_text_int IS NULL OR r.beds_text_int <> COALESCE(b.working_beds, 0))
"""

BED_RETURN_HISTORY_SQL = f"""
WITH {CLEAN_CTE},
counted AS (
    SELECT f_w_code, reported_at, beds_text_int AS beds FROM cleaned WHERE f_w_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f_w_code, reported_at ORDER BY return_id DESC) = 1
),
changes AS (
    SELECT * FROM counted
    WINDOW ward AS (PARTITION BY f_w_code ORDER BY reported_at)
    QUALIFY row_number() OVER ward = 1 OR lag(beds) OVER ward IS DISTINCT FROM beds
)
SELECT f_w_code, reported_at AS valid_from,
       lead(reported_at) OVER (PARTITION BY f_w_code ORDER BY reported_at) AS valid_to, beds
FROM changes
"""
