"""Every query as a job of ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``. Each job reads
what it needs lazily and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.functions.coordinates import register_haversine
from odflow.operators import (
    booking_curve as curves,
    bookings,
    carriers,
    change_lead,
    changes,
    distances,
    journeys,
    markets,
    network,
    quality,
    regions,
    repairs,
    routes,
    routings,
    shared_bookings,
    traffic,
    travel_patterns,
    trips,
)
from odflow.operators.skew import broadcast_if_small, spread
from odflow.plans import report
from odflow.settings import result_path
from odflow.sources.sinks import publish_table, save_table
from odflow.sources.tables import OdTables, load_tables, read_table, register_views, table_path


def _tables(spark: SparkSession, data_dir: str, with_changes: bool = False) -> OdTables:
    return load_tables(spark, data_dir, with_changes=with_changes)


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name), name)


def _weights(spark, data_dir):
    return distances.resolved_route_distances(_read(spark, data_dir, "route_distances"), _read(spark, data_dir, "airport_locations"))


# Reports


def od_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.od_report(_tables(spark, data_dir))


def od_report_interactive(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.od_report_interactive(_tables(spark, data_dir))


def od_report_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.od_report(_tables(spark, data_dir), mode=report.CORRECTED)


def od_report_dated_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.od_report_dated_routes(_tables(spark, data_dir))


def od_report_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, with_changes=True)
    # hot bookings are found on the raw references of both inputs, a cheap
    # column scan, rather than by running the merge once more
    hot = report.booking_hot_keys(t.segments.select("PNRHash").unionByName(t.changes.select("PNRHash")))
    current = changes.segment_snapshot_merge(t.segments, t.changes)
    return report.od_report(OdTables(current, t.routes, t.exceptions, t.locations), hot=hot)


def od_report_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report before the booking changes, replace it by the one after them, and return what differs.

    Readers of the table find one of the two reports as a whole. Each differing row comes
    once, with its copies in the old and the new report.
    """
    old = publish_table(od_report(spark, data_dir), "odflow_report")
    new = publish_table(od_report_after_changes(spark, data_dir), "odflow_report")
    return report.compare_reports(old, new)


def true_od_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the true origin-and-destination trips of all bookings and return them."""
    t = _tables(spark, data_dir)
    found = trips.true_od_trips(journeys.journey_rows(t.segments), t.routes, t.exceptions, t.locations)
    return publish_table(found.select(*trips.TRIP_COLUMNS), "odflow_trips")


def true_od_nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed, set unusable segments aside and form trips; returns their markets.

    Publishes the quarantined segments with their reason, the trips and the markets. A
    rerun replaces all three.
    """
    t = _tables(spark, data_dir, with_changes=True)
    current = publish_table(changes.segment_snapshot_merge(t.segments, t.changes), "odflow_segments")
    valid, quarantined = quality.split_segments(current)
    publish_table(quarantined, "odflow_nightly_quarantine")
    found = trips.true_od_trips(journeys.journey_rows(valid), t.routes, t.exceptions, t.locations)
    return publish_table(trips.trip_markets(publish_table(found, "odflow_nightly_trips")), "odflow_nightly_markets")


def register_od_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the inputs under their original names and count rows through SQL."""
    views = register_views(_tables(spark, data_dir))
    parts = [
        spark.sql(f"SELECT '{v}' AS view_name, count(*) AS `rows` FROM {v}") for v in views
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Routes and legs


def route_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.route_legs(_read(spark, data_dir, "pnr_segments"), _read(spark, data_dir, "route_distances"))


def unmatched_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.unmatched_segments(_read(spark, data_dir, "pnr_segments"), _read(spark, data_dir, "route_distances"))


def current_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.current_routes(_read(spark, data_dir, "route_distances"))


def dated_route_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    legs = routes.dated_route_legs(_read(spark, data_dir, "pnr_segments"), _read(spark, data_dir, "route_distances"))
    return legs.select(
        "PNRHash", "SEG_SEQ_NBR", "ORIG_AP_CD", "DESTN_AP_CD", "OPT_ALN_CD", "flight_date", "ID", "distance_in_km"
    )


def overlapping_route_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.overlapping_route_versions(_read(spark, data_dir, "route_distances"))


def reverse_route_asymmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.reverse_route_asymmetry(_read(spark, data_dir, "route_distances"))


def missing_route_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.missing_route_pairs(_read(spark, data_dir, "pnr_segments"), _read(spark, data_dir, "route_distances"))


def backtrack_exception_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    legs = routes.route_legs(_read(spark, data_dir, "pnr_segments"), _read(spark, data_dir, "route_distances"))
    exc = _read(spark, data_dir, "backtrack_exceptions").groupBy("orig", "dest").agg(
        F.count(F.lit(1)).alias("matches")
    )
    exc = broadcast_if_small(exc, bound_by=_read(spark, data_dir, "backtrack_exceptions"))
    j = legs.join(exc, (legs["ORIG_AP_CD"] == exc["orig"]) & (legs["DESTN_AP_CD"] == exc["dest"]))
    return j.select("PNRHash", "SEG_SEQ_NBR", "ORIG_AP_CD", "DESTN_AP_CD", "ID", "matches")


# Distances and coordinates


def normalize_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return distances.normalize_coordinates(_read(spark, data_dir, "airport_locations"))


def airport_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return distances.airport_coordinates(_read(spark, data_dir, "airport_locations"))


def guarded_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return distances.guarded_distances(_read(spark, data_dir, "route_distances"), _read(spark, data_dir, "airport_locations"))


def resolved_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weights(spark, data_dir)


def great_circle_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return distances.great_circle_distances(_read(spark, data_dir, "route_distances"), _read(spark, data_dir, "airport_locations"))


def haversine_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``haversine`` for SQL and call it latitude first on every route."""
    fn = register_haversine(spark)
    combos = distances.guarded_distances(
        _read(spark, data_dir, "route_distances"), _read(spark, data_dir, "airport_locations")
    )
    return combos.select(
        "ID",
        F.expr(f"{fn}(origin_latitude, origin_longitude, destination_latitude, destination_longitude)").alias("km"),
    )


def fallback_compat_vs_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return distances.fallback_compat_vs_corrected(_read(spark, data_dir, "route_distances"), _read(spark, data_dir, "airport_locations"))


def route_distance_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    return distances.route_distance_deviation(_read(spark, data_dir, "route_distances"), _read(spark, data_dir, "airport_locations"))


def distance_outlier_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return distances.distance_outlier_routes(_read(spark, data_dir, "route_distances"), _read(spark, data_dir, "airport_locations"))


def route_distance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return distances.route_distance_model(_read(spark, data_dir, "route_distances"), _read(spark, data_dir, "airport_locations"))


def location_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return distances.location_quality(_read(spark, data_dir, "airport_locations"))


# Booking totals


def route_total_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.route_total_distance(_read(spark, data_dir, "pnr_segments"), _weights(spark, data_dir), bound_by=_read(spark, data_dir, "route_distances"))


def top_routes_by_flown_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.top_routes_by_flown_distance(route_total_distance(spark, data_dir))


def booking_distance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.booking_distance_totals(_read(spark, data_dir, "pnr_segments"), _weights(spark, data_dir))


def booking_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.booking_distance_histogram(booking_distance_totals(spark, data_dir))


def approx_booking_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.approx_booking_distance_quantiles(booking_distance_totals(spark, data_dir))


def online_booking_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.online_booking_distance(_read(spark, data_dir, "pnr_segments"), _weights(spark, data_dir), "EY")


def od_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row health check: matched, fallback, failed and dropped segments.

    Segments are counted per airport pair first; the per-pair counts then
    meet per-pair route statistics, so the segments are scanned once.
    """
    seg = _read(spark, data_dir, "pnr_segments")
    per_pair = seg.groupBy("ORIG_AP_CD", "DESTN_AP_CD").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("PNRHash").isNull(), 1)).alias("null_booking"),
        F.count(F.when(F.col("OPT_ALN_CD") == "EY", 1)).alias("host"),
    )
    w = _weights(spark, data_dir)
    route_stats = w.groupBy("airport_origin_code", "airport_destination_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("distance_in_km").isNull(), 1)).alias("fallback"),
        F.count(F.when(F.col("distance_in_km").isNull() & (F.col("fallback_km") < 0), 1)).alias("failed"),
    )
    j = per_pair.join(
        broadcast_if_small(route_stats, bound_by=_read(spark, data_dir, "route_distances")),
        (per_pair["ORIG_AP_CD"] == route_stats["airport_origin_code"])
        & (per_pair["DESTN_AP_CD"] == route_stats["airport_destination_code"]),
        "left",
    )
    return j.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("segments"),
        F.coalesce(F.sum(F.when(F.col("rows").isNull(), F.col("n")).otherwise(0)), F.lit(0)).cast("long").alias("unmatched"),
        F.coalesce(F.sum(F.col("n") * F.coalesce("rows", F.lit(0))), F.lit(0)).cast("long").alias("legs"),
        F.coalesce(F.sum(F.col("n") * F.coalesce("fallback", F.lit(0))), F.lit(0)).cast("long").alias("fallback_legs"),
        F.coalesce(F.sum(F.col("n") * F.coalesce("failed", F.lit(0))), F.lit(0)).cast("long").alias("failed_fallback_legs"),
        F.coalesce(F.sum("null_booking"), F.lit(0)).cast("long").alias("null_booking_segments"),
        F.coalesce(F.sum("host"), F.lit(0)).cast("long").alias("host_segments"),
    )


def break_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rep = od_report(spark, data_dir)
    return rep.groupBy("true_od__break_reason").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count_distinct("PNR").alias("bookings"),
        F.count("online_od").alias("host_rows"),
    )


def online_od_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rep = od_report(spark, data_dir).filter(F.col("online_od").isNotNull())
    return rep.groupBy("online_od", "point_of_commencement", "point_of_finish").agg(
        F.count(F.lit(1)).alias("report_rows"), F.count_distinct("PNR").alias("bookings")
    )


# Traffic


def carrier_route_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.carrier_route_share(_read(spark, data_dir, "pnr_segments"))


def codeshare_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.codeshare_pairs(_read(spark, data_dir, "pnr_segments"))


def daily_route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.daily_route_traffic(_read(spark, data_dir, "pnr_segments"))


def monthly_host_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.monthly_host_share(_read(spark, data_dir, "pnr_segments"))


def top_destinations_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.top_destinations_per_origin(_read(spark, data_dir, "pnr_segments"))


def approx_top_route_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.approx_top_route_pairs(_read(spark, data_dir, "pnr_segments"))


def approx_distinct_bookings_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.approx_distinct_bookings_per_route(_read(spark, data_dir, "pnr_segments"))


def approx_daily_distinct_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.approx_daily_distinct_bookings(_read(spark, data_dir, "pnr_segments"))


def booking_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.booking_profile(_read(spark, data_dir, "pnr_segments"), _read(spark, data_dir, "route_distances"))


def carrier_shared_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a summary per carrier and month, and answer from them which bookings carriers share per quarter."""
    summaries = publish_table(carriers.carrier_month_summaries(_read(spark, data_dir, "pnr_segments")), "odflow_carrier_months")
    return carriers.carrier_shared_bookings(summaries)


# Data quality


def quarantine_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the usable rows and the others as two tables; returns the latter."""
    valid, quarantined = quality.split_segments(_read(spark, data_dir, "pnr_segments"))
    save_table(valid, result_path(spark, "valid_segments"))
    return save_table(quarantined, result_path(spark, "quarantined_segments"))


def clean_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the cleaned segments as a typed table and return it."""
    return save_table(quality.clean_segments(_read(spark, data_dir, "pnr_segments")), result_path(spark, "clean_segments"))


def repaired_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned segments with gaps filled in as a typed table and return it."""
    return publish_table(repairs.repaired_segments(_read(spark, data_dir, "pnr_segments")), "odflow_repaired_segments")


def segment_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.segment_duplicates(_read(spark, data_dir, "pnr_segments"))


def booking_sequence_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.booking_sequence_issues(_read(spark, data_dir, "pnr_segments"))


# Journeys


def journey_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.journey_segments(_read(spark, data_dir, "pnr_segments"))


def _stitched(spark, data_dir):
    return journeys.journey_rows(_read(spark, data_dir, "pnr_segments"))


def _journeys(spark, data_dir):
    """The stitched segments, those of a booking and market together, so that journeys are summed up where they are."""
    return spread(_stitched(spark, data_dir), _read(spark, data_dir, "pnr_segments").count(), "PNRHash", *markets.MARKET)


def journey_od_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.journey_od_markets(_journeys(spark, data_dir))


def host_journey_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.host_journey_share(_journeys(spark, data_dir))


def connection_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.connection_airports(_stitched(spark, data_dir))


def online_od_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.online_od_journeys(_stitched(spark, data_dir))


def journey_circuity(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.journey_circuity(
        _journeys(spark, data_dir), _read(spark, data_dir, "route_distances"), _read(spark, data_dir, "airport_locations")
    )


def journey_detour(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _read(spark, data_dir, "route_distances")
    origins = _stitched(spark, data_dir).select(F.col("journey_origin").alias("airport")).distinct()
    return journeys.journey_detour(_journeys(spark, data_dir), r, network.shortest_route_distance(r, origins))


def backtrack_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.backtrack_legs(
        _stitched(spark, data_dir), _read(spark, data_dir, "backtrack_exceptions"), _read(spark, data_dir, "airport_locations")
    )


def shared_booking_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the segments of shared bookings with a reference per likely journey; returns these journeys."""
    chained = shared_bookings.chained_segments(shared_bookings.shared_segments(_read(spark, data_dir, "pnr_segments")))
    return shared_bookings.shared_booking_journeys(publish_table(chained, "odflow_shared_segments"))


def return_trip_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel_patterns.return_trip_markets(_read(spark, data_dir, "pnr_segments"))


def common_stop_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel_patterns.common_stop_sequences(_read(spark, data_dir, "pnr_segments"))


# Network


def airport_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.airport_reachability(_read(spark, data_dir, "route_distances"))


def shortest_route_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.shortest_route_distance(_read(spark, data_dir, "route_distances"))


def min_legs_between_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.min_legs_between_airports(_read(spark, data_dir, "route_distances"))


def airport_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.airport_dependence(_read(spark, data_dir, "route_distances"))


def airport_traffic_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.airport_traffic_rank(_read(spark, data_dir, "pnr_segments"))


# Change feed (batch forms)


def segment_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the merged segments in place of those of the run before, and return them."""
    merged = changes.segment_snapshot_merge(_read(spark, data_dir, "pnr_segments"), _read(spark, data_dir, "segment_changes"))
    return publish_table(merged, "odflow_segments")


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the history of every changed segment and return it."""
    return save_table(changes.segment_history(_read(spark, data_dir, "segment_changes")), result_path(spark, "segment_history"))


def booking_change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.booking_change_activity(_read(spark, data_dir, "segment_changes"))


def booking_change_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_lead.booking_change_lead(_read(spark, data_dir, "pnr_segments"), _read(spark, data_dir, "segment_changes"))


def late_changes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.late_changes_report(_read(spark, data_dir, "segment_changes"))


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.booking_curve(_read(spark, data_dir, "pnr_segments"), _read(spark, data_dir, "segment_changes"))


def airport_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return regions.airport_clusters(_read(spark, data_dir, "airport_locations"))


def airport_route_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.airport_route_profile(
        _read(spark, data_dir, "route_distances"),
        distances.airport_coordinates(_read(spark, data_dir, "airport_locations")),
    )


def booking_journey_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.booking_journey_breaks(_stitched(spark, data_dir))


def route_component_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _read(spark, data_dir, "route_distances")
    return network.route_component_summary(r, network.airport_reachability(r))


def journey_market_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.journey_market_distances(journey_circuity(spark, data_dir))


def change_feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.change_feed_conflicts(_read(spark, data_dir, "pnr_segments"), _read(spark, data_dir, "segment_changes"))


# Markets and the published route master


def market_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.market_distance_bands(journey_circuity(spark, data_dir))


def journey_market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.journey_market_trend(_journeys(spark, data_dir))


def market_routings(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.market_routings(_journeys(spark, data_dir))


def host_market_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.host_market_potential(host_journey_share(spark, data_dir), _read(spark, data_dir, "pnr_segments"), _read(spark, data_dir, "route_distances"))


def alternative_routings(spark: SparkSession, data_dir: str) -> DataFrame:
    return routings.alternative_routings(market_routings(spark, data_dir), _read(spark, data_dir, "route_distances"), _read(spark, data_dir, "airport_locations"))


def route_master_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the timeline as a route master table and return it."""
    routes_table = _read(spark, data_dir, "route_distances")
    estimates = distances.great_circle_distances(routes_table, _read(spark, data_dir, "airport_locations"))
    return save_table(routes.route_master_timeline(routes_table, estimates), result_path(spark, "route_master_timeline"))
