"""Each query against DuckDB SQL that states its result, on two data sets.

``sf0.001`` is the smallest stored scale; ``odd`` is a copy with extra NULLs,
repeated rows and repeated keys.
"""

import pytest

from odflow.operators import booking_curve, bookings, carriers, change_lead, changes, distances, journeys, markets, quality, repairs, routes, traffic, trips
from odflow.plans import job, jobs, report
from odflow.streaming import jobs as streaming_jobs
from tests.conftest import as_bag, duck

CASES = {
    "od_report": (jobs.od_report, report.OD_REPORT_SQL),
    "od_report_job": (job.od_report_job, report.OD_REPORT_SQL),
    "od_report_stream": (streaming_jobs.od_report_stream, report.OD_REPORT_SQL),
    "od_report_interactive": (jobs.od_report_interactive, report.OD_REPORT_INTERACTIVE_SQL),
    "od_report_corrected": (jobs.od_report_corrected, report.OD_REPORT_CORRECTED_SQL),
    "od_report_dated_routes": (jobs.od_report_dated_routes, report.OD_REPORT_DATED_ROUTES_SQL),
    "od_report_after_changes": (jobs.od_report_after_changes, report.OD_REPORT_AFTER_CHANGES_SQL),
    "od_report_change_stream": (streaming_jobs.od_report_change_stream, report.OD_REPORT_AFTER_CHANGES_SQL),
    "od_report_release": (jobs.od_report_release, report.OD_REPORT_RELEASE_SQL),
    "true_od_report": (jobs.true_od_report, trips.TRUE_OD_REPORT_SQL),
    "true_od_nightly_run": (jobs.true_od_nightly_run, trips.TRUE_OD_NIGHTLY_RUN_SQL),
    "register_od_views": (jobs.register_od_views, report.REGISTER_OD_VIEWS_SQL),
    "break_rule_summary": (jobs.break_rule_summary, report.BREAK_RULE_SUMMARY_SQL),
    "online_od_summary": (jobs.online_od_summary, report.ONLINE_OD_SUMMARY_SQL),
    "od_coverage_summary": (jobs.od_coverage_summary, report.OD_COVERAGE_SUMMARY_SQL),
    "route_legs": (jobs.route_legs, routes.ROUTE_LEGS_SQL),
    "unmatched_segments": (jobs.unmatched_segments, routes.UNMATCHED_SEGMENTS_SQL),
    "current_routes": (jobs.current_routes, routes.CURRENT_ROUTES_SQL),
    "dated_route_legs": (jobs.dated_route_legs, routes.DATED_ROUTE_LEGS_SQL),
    "overlapping_route_versions": (jobs.overlapping_route_versions, routes.OVERLAPPING_ROUTE_VERSIONS_SQL),
    "reverse_route_asymmetry": (jobs.reverse_route_asymmetry, routes.REVERSE_ROUTE_ASYMMETRY_SQL),
    "missing_route_pairs": (jobs.missing_route_pairs, routes.MISSING_ROUTE_PAIRS_SQL),
    "backtrack_exception_legs": (jobs.backtrack_exception_legs, routes.BACKTRACK_EXCEPTION_LEGS_SQL),
    "normalize_coordinates": (jobs.normalize_coordinates, distances.NORMALIZE_COORDINATES_SQL),
    "airport_coordinates": (jobs.airport_coordinates, distances.AIRPORT_COORDINATES_SQL),
    "guarded_distances": (jobs.guarded_distances, distances.GUARDED_DISTANCES_SQL),
    "haversine_sql_function": (jobs.haversine_sql_function, distances.HAVERSINE_SQL_FUNCTION_SQL),
    "resolved_route_distances": (jobs.resolved_route_distances, distances.RESOLVED_ROUTE_DISTANCES_SQL),
    "great_circle_distances": (jobs.great_circle_distances, distances.GREAT_CIRCLE_DISTANCES_SQL),
    "fallback_compat_vs_corrected": (jobs.fallback_compat_vs_corrected, distances.FALLBACK_COMPAT_VS_CORRECTED_SQL),
    "route_distance_deviation": (jobs.route_distance_deviation, distances.ROUTE_DISTANCE_DEVIATION_SQL),
    "distance_outlier_routes": (jobs.distance_outlier_routes, distances.DISTANCE_OUTLIER_ROUTES_SQL),
    "route_distance_model": (jobs.route_distance_model, distances.ROUTE_DISTANCE_MODEL_SQL),
    "location_quality": (jobs.location_quality, distances.LOCATION_QUALITY_SQL),
    "route_total_distance": (jobs.route_total_distance, bookings.ROUTE_TOTAL_DISTANCE_SQL),
    "booking_distance_totals": (jobs.booking_distance_totals, bookings.BOOKING_DISTANCE_TOTALS_SQL),
    "booking_distance_histogram": (jobs.booking_distance_histogram, bookings.BOOKING_DISTANCE_HISTOGRAM_SQL),
    "online_booking_distance": (jobs.online_booking_distance, bookings.ONLINE_BOOKING_DISTANCE_SQL),
    "top_routes_by_flown_distance": (jobs.top_routes_by_flown_distance, bookings.TOP_ROUTES_BY_FLOWN_DISTANCE_SQL),
    "carrier_route_share": (jobs.carrier_route_share, traffic.CARRIER_ROUTE_SHARE_SQL),
    "codeshare_pairs": (jobs.codeshare_pairs, traffic.CODESHARE_PAIRS_SQL),
    "daily_route_traffic": (jobs.daily_route_traffic, traffic.DAILY_ROUTE_TRAFFIC_SQL),
    "monthly_host_share": (jobs.monthly_host_share, traffic.MONTHLY_HOST_SHARE_SQL),
    "top_destinations_per_origin": (jobs.top_destinations_per_origin, traffic.TOP_DESTINATIONS_PER_ORIGIN_SQL),
    "booking_profile": (jobs.booking_profile, traffic.BOOKING_PROFILE_SQL),
    "quarantine_segments": (jobs.quarantine_segments, quality.QUARANTINE_SEGMENTS_SQL),
    "clean_segments": (jobs.clean_segments, quality.CLEAN_SEGMENTS_SQL),
    "segment_duplicates": (jobs.segment_duplicates, quality.SEGMENT_DUPLICATES_SQL),
    "booking_sequence_issues": (jobs.booking_sequence_issues, quality.BOOKING_SEQUENCE_ISSUES_SQL),
    "journey_segments": (jobs.journey_segments, journeys.JOURNEY_SEGMENTS_SQL),
    "journey_od_markets": (jobs.journey_od_markets, journeys.JOURNEY_OD_MARKETS_SQL),
    "host_journey_share": (jobs.host_journey_share, journeys.HOST_JOURNEY_SHARE_SQL),
    "connection_airports": (jobs.connection_airports, journeys.CONNECTION_AIRPORTS_SQL),
    "online_od_journeys": (jobs.online_od_journeys, journeys.ONLINE_OD_JOURNEYS_SQL),
    "journey_circuity": (jobs.journey_circuity, journeys.JOURNEY_CIRCUITY_SQL),
    "backtrack_legs": (jobs.backtrack_legs, journeys.BACKTRACK_LEGS_SQL),
    "booking_journey_breaks": (jobs.booking_journey_breaks, journeys.BOOKING_JOURNEY_BREAKS_SQL),
    "journey_market_distances": (jobs.journey_market_distances, journeys.JOURNEY_MARKET_DISTANCES_SQL),
    "airport_route_profile": (jobs.airport_route_profile, routes.AIRPORT_ROUTE_PROFILE_SQL),
    "segment_snapshot_merge": (jobs.segment_snapshot_merge, changes.SEGMENT_SNAPSHOT_MERGE_SQL),
    "segment_snapshot_stream": (streaming_jobs.segment_snapshot_stream, changes.SEGMENT_SNAPSHOT_MERGE_SQL),
    "segment_history": (jobs.segment_history, changes.SEGMENT_HISTORY_SQL),
    "booking_change_activity": (jobs.booking_change_activity, changes.BOOKING_CHANGE_ACTIVITY_SQL),
    "booking_change_lead": (jobs.booking_change_lead, change_lead.BOOKING_CHANGE_LEAD_SQL),
    "booking_curve": (jobs.booking_curve, booking_curve.BOOKING_CURVE_SQL),
    "repaired_segments": (jobs.repaired_segments, repairs.REPAIRED_SEGMENTS_SQL),
    "carrier_shared_bookings": (jobs.carrier_shared_bookings, carriers.CARRIER_SHARED_BOOKINGS_SQL),
    "host_market_potential": (jobs.host_market_potential, markets.HOST_MARKET_POTENTIAL_SQL),
    "late_changes_report": (jobs.late_changes_report, changes.LATE_CHANGES_REPORT_SQL),
    "segment_changes_dedup": (streaming_jobs.segment_changes_dedup, changes.SEGMENT_CHANGES_DEDUP_SQL),
    "quarantine_changes": (streaming_jobs.quarantine_changes, changes.QUARANTINE_CHANGES_SQL),
    "changes_per_hour": (streaming_jobs.changes_per_hour, changes.CHANGES_PER_HOUR_SQL),
}


@pytest.fixture(scope="module")
def ducks(sf_small, odd_dir):
    return {"sf0.001": (sf_small, duck(sf_small)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, ducks, name, data_set):
    data_dir, con = ducks[data_set]
    run, sql = CASES[name]
    got = run(spark, data_dir).collect()
    expected = con.sql(sql).fetchall()
    assert as_bag(got) == as_bag(expected)
