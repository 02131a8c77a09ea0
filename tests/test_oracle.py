"""Every job with a fixed result, compared with its expected-result SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from wardwatch.plans import (
    access,
    access_sql,
    bed_returns,
    bed_returns_sql,
    census,
    census_sql,
    diagnostics,
    history,
    history_sql,
    links_sql,
    loading,
    occupancy,
    occupancy_sql,
    past_sql,
    report,
)
from wardwatch.streaming import access as s_access
from wardwatch.streaming import bed_returns as s_bed_returns
from wardwatch.streaming import census as s_census

from tests.compare import diff, duckdb_connection

CASES = {
    "account_review": (access.account_review, access_sql.ACCOUNT_REVIEW_DEFAULT_SQL),
    "accepted_after_refusals": (access.accepted_after_refusals, access_sql.ACCEPTED_AFTER_REFUSALS_DEFAULT_SQL),
    "bed_return_history": (bed_returns.bed_return_history, bed_returns_sql.BED_RETURN_HISTORY_SQL),
    "monthly_peak_occupancy": (history.monthly_peak_occupancy, past_sql.MONTHLY_PEAK_OCCUPANCY_SQL),
    "occupancy_cube": (occupancy.occupancy_cube, occupancy_sql.OCCUPANCY_CUBE_SQL),
    "occupancy_report_as_of": (report.occupancy_report_as_of, past_sql.OCCUPANCY_REPORT_AS_OF_DEFAULT_SQL),
    "source_link_audit": (diagnostics.source_link_audit, links_sql.SOURCE_LINK_AUDIT_SQL),
    "stay_timeline": (history.stay_timeline, past_sql.STAY_TIMELINE_SQL),
    "readmissions_by_month": (history.readmissions_by_month, history_sql.READMISSIONS_BY_MONTH_SQL),
    "ward_transfers": (history.ward_transfers, history_sql.WARD_TRANSFERS_SQL),
    "load_hospital_tables": (loading.load_hospital_tables, occupancy_sql.LOAD_HOSPITAL_TABLES_SQL),
    "current_census": (census.current_census, census_sql.CURRENT_CENSUS_SQL),
    "present_admissions": (census.present_admissions, census_sql.PRESENT_ADMISSIONS_SQL),
    "real_patients": (census.real_patients, census_sql.REAL_PATIENTS_SQL),
    "open_stays": (census.open_stays, census_sql.OPEN_STAYS_SQL),
    "room_locations": (census.room_locations, census_sql.ROOM_LOCATIONS_SQL),
    "census_with_sponsor": (census.census_with_sponsor, census_sql.CENSUS_WITH_SPONSOR_SQL),
    "census_companion_flags": (census.census_companion_flags, census_sql.CENSUS_COMPANION_FLAGS_SQL),
    "rank_category": (census.rank_category, census_sql.RANK_CATEGORY_SQL),
    "patient_category": (census.patient_category, census_sql.PATIENT_CATEGORY_SQL),
    "empty_buildings": (census.empty_buildings, census_sql.EMPTY_BUILDINGS_SQL),
    "census_exclusions": (census.census_exclusions, census_sql.CENSUS_EXCLUSIONS_SQL),
    "present_without_open_stay": (census.present_without_open_stay, census_sql.PRESENT_WITHOUT_OPEN_STAY_SQL),
    "repeated_census_patients": (diagnostics.repeated_census_patients, census_sql.REPEATED_CENSUS_PATIENTS_SQL),
    "bed_capacity": (occupancy.bed_capacity, occupancy_sql.BED_CAPACITY_SQL),
    "occupancy_by_category": (occupancy.occupancy_by_category, occupancy_sql.OCCUPANCY_BY_CATEGORY_SQL),
    "building_headcount": (occupancy.building_headcount, occupancy_sql.BUILDING_HEADCOUNT_SQL),
    "building_summary": (occupancy.building_summary, occupancy_sql.BUILDING_SUMMARY_SQL),
    "occupied_beds": (occupancy.occupied_beds, occupancy_sql.OCCUPIED_BEDS_SQL),
    "type_occupancy_rates": (occupancy.type_occupancy_rates, occupancy_sql.TYPE_OCCUPANCY_RATES_SQL),
    "building_occupancy_rate": (occupancy.building_occupancy_rate, occupancy_sql.BUILDING_OCCUPANCY_RATE_SQL),
    "consistent_occupancy_rates": (occupancy.consistent_occupancy_rates, occupancy_sql.CONSISTENT_OCCUPANCY_RATES_SQL),
    "room_occupancy": (occupancy.room_occupancy, occupancy_sql.ROOM_OCCUPANCY_SQL),
    "overfull_rooms": (diagnostics.overfull_rooms, occupancy_sql.OVERFULL_ROOMS_SQL),
    "occupancy_by_rank": (occupancy.occupancy_by_rank, occupancy_sql.OCCUPANCY_BY_RANK_SQL),
    "ward_occupancy": (occupancy.ward_occupancy, occupancy_sql.WARD_OCCUPANCY_SQL),
    "census_by_ward_name": (occupancy.census_by_ward_name, occupancy_sql.CENSUS_BY_WARD_NAME_SQL),
    "occupancy_long_form": (occupancy.occupancy_long_form, occupancy_sql.OCCUPANCY_LONG_FORM_SQL),
    "vanished_buildings": (diagnostics.vanished_buildings, occupancy_sql.VANISHED_BUILDINGS_SQL),
    "capacity_dropped_buildings": (diagnostics.capacity_dropped_buildings, occupancy_sql.CAPACITY_DROPPED_BUILDINGS_SQL),
    "uncategorised_occupants": (diagnostics.uncategorised_occupants, occupancy_sql.UNCATEGORISED_OCCUPANTS_SQL),
    "sponsor_problems": (diagnostics.sponsor_problems, occupancy_sql.SPONSOR_PROBLEMS_SQL),
    "stale_open_stays": (diagnostics.stale_open_stays, occupancy_sql.STALE_OPEN_STAYS_SQL),
    "bed_return_discrepancies": (diagnostics.bed_return_discrepancies, bed_returns_sql.BED_RETURN_DISCREPANCIES_SQL),
    "occupancy_report": (report.occupancy_report, occupancy_sql.OCCUPANCY_REPORT_SQL),
    "report_total_row": (report.report_total_row, occupancy_sql.REPORT_TOTAL_ROW_SQL),
    "report_order": (report.report_order, occupancy_sql.REPORT_ORDER_SQL),
    "building_labels": (report.building_labels, occupancy_sql.BUILDING_LABELS_SQL),
    "buildings_by_number": (report.buildings_by_number, occupancy_sql.BUILDINGS_BY_NUMBER_SQL),
    "parse_login_requests": (access.parse_login_requests, access_sql.PARSE_LOGIN_REQUESTS_SQL),
    "access_audit": (access.access_audit, access_sql.ACCESS_AUDIT_SQL),
    "authorized_attempts": (access.authorized_attempts, access_sql.AUTHORIZED_ATTEMPTS_SQL),
    "group_membership_check": (access.group_membership_check, access_sql.GROUP_MEMBERSHIP_CHECK_SQL),
    "lookup_account": (access.lookup_account, access_sql.LOOKUP_ACCOUNT_DEFAULT_SQL),
    "first_account_per_name": (access.first_account_per_name, access_sql.FIRST_ACCOUNT_PER_NAME_SQL),
    "duplicate_accounts": (access.duplicate_accounts, access_sql.DUPLICATE_ACCOUNTS_SQL),
    "audit_outcome_counts": (access.audit_outcome_counts, access_sql.AUDIT_OUTCOME_COUNTS_SQL),
    "refused_attempts_by_hour": (access.refused_attempts_by_hour, access_sql.REFUSED_ATTEMPTS_BY_HOUR_SQL),
    "top_refused_users": (access.top_refused_users, access_sql.TOP_REFUSED_USERS_SQL),
    "coerce_bed_return_numbers": (bed_returns.coerce_bed_return_numbers, bed_returns_sql.COERCE_BED_RETURN_NUMBERS_SQL),
    "coerce_bed_return_numbers_or_zero": (bed_returns.coerce_bed_return_numbers_or_zero, bed_returns_sql.COERCE_BED_RETURN_NUMBERS_OR_ZERO_SQL),
    "alternating_share": (bed_returns.alternating_share, bed_returns_sql.ALTERNATING_SHARE_DEFAULT_SQL),
    "latest_bed_return_per_ward": (bed_returns.latest_bed_return_per_ward, bed_returns_sql.LATEST_BED_RETURN_PER_WARD_SQL),
    "discharges_by_day": (history.discharges_by_day, history_sql.DISCHARGES_BY_DAY_SQL),
    "arrivals_by_day": (history.arrivals_by_day, history_sql.ARRIVALS_BY_DAY_SQL),
    "bed_turnover_by_month": (history.bed_turnover_by_month, history_sql.BED_TURNOVER_BY_MONTH_SQL),
    "average_length_of_stay_by_month": (history.average_length_of_stay_by_month, history_sql.AVERAGE_LENGTH_OF_STAY_BY_MONTH_SQL),
    "sponsor_chain_roots": (history.sponsor_chain_roots, history_sql.SPONSOR_CHAIN_ROOTS_SQL),
    "streaming_access_audit": (s_access.streaming_access_audit, access_sql.ACCESS_AUDIT_SQL),
    "streaming_outcome_counts_by_hour": (s_access.streaming_outcome_counts_by_hour, access_sql.OUTCOME_COUNTS_BY_HOUR_SQL),
    "streaming_census_by_building": (s_census.streaming_census_by_building, occupancy_sql.BUILDING_HEADCOUNT_SQL),
    "bed_returns_upsert_stream": (s_bed_returns.bed_returns_upsert_stream, bed_returns_sql.LATEST_BED_RETURN_PER_WARD_SQL),
}

DATASETS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def connections(data_root):
    return {name: duckdb_connection(os.path.join(data_root, name)) for name in DATASETS}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, data_root, connections, name, dataset):
    job, sql = CASES[name]
    result = job(spark, os.path.join(data_root, dataset))
    assert diff(result, connections[dataset], sql) is None
