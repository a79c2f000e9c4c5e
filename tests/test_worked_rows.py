"""Jobs over a few made-up rows whose results are worked out by hand."""

import datetime as dt

import pytest

from odflow import schemas
from odflow.plans import jobs
from odflow.streaming import jobs as streams

NAMES = {"pnr_segments": schemas.SEGMENTS, "route_distances": schemas.ROUTES, "backtrack_exceptions": schemas.EXCEPTIONS, "airport_locations": schemas.LOCATIONS, "segment_changes": schemas.CHANGES}


def at(hour, day=1):
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def segment(booking, number, origin, destination, carrier="EY", flight="12", date="2026-03-01"):
    return (booking, number, origin, destination, carrier, flight, carrier, date)


def route(number, origin, destination, km, start=dt.date(2020, 1, 1), end=dt.date(2099, 12, 31)):
    return (f"DM{number:07}", origin, destination, km, None, "made up", start, end)


def change(number, kind, when, row, received=None):
    return (number, kind, when, received or when, *row)


@pytest.fixture
def folder(spark, scratch):
    def write(**rows):
        for name, schema in NAMES.items():
            spark.createDataFrame(rows.get(name, []), schema).write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


def bag(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_merge_applies_the_latest_change_and_saves_the_table(spark, folder):
    old = [segment("A", "1", "AUH", "LHR"), segment("A", "1", "AUH", "LHR"), segment("A", "2", "LHR", "JFK"), segment("B", "1", "DOH", "AUH"), segment(None, "1", "X", "Y")]
    gone = ("A", "2", None, None, None, None, None, None)
    changes = [
        change(1, "U", at(3), segment("A", "1", "AUH", "CDG")), change(2, "U", at(2), segment("A", "1", "AUH", "FRA")), change(1, "U", at(3), segment("A", "1", "AUH", "CDG")),
        change(3, "D", at(4), gone), change(4, "I", at(4), segment("C", "1", "SYD", "AUH")), change(6, "D", at(1), gone), change(7, "I", at(5), segment(None, "9", "A", "B")),
    ]
    data = folder(pnr_segments=old, segment_changes=changes)
    expected = sorted([segment("A", "1", "AUH", "CDG"), segment("B", "1", "DOH", "AUH"), segment("C", "1", "SYD", "AUH"), segment(None, "1", "X", "Y")], key=str)
    for _ in range(2):
        assert bag(jobs.segment_snapshot_merge(spark, data), *schemas.SEGMENT_COLUMNS) == expected


def test_history_gives_each_state_its_period(spark, folder):
    gone = ("A", "1", None, None, None, None, None, None)
    changes = [change(5, "D", at(9), gone), change(1, "I", at(1), segment("A", "1", "AUH", "LHR")), change(2, "U", at(4), segment("A", "1", "AUH", "CDG")), change(3, "I", at(2), segment("B", "1", "DOH", "AUH")), change(3, "I", at(2), segment("B", "1", "DOH", "AUH"))]
    found = bag(jobs.segment_history(spark, folder(segment_changes=changes)), "change_id", "DESTN_AP_CD", "is_current")
    assert found == [(1, "LHR", False), (2, "CDG", False), (3, "AUH", True), (5, None, False)]


def test_cleaning_and_quarantine_save_their_tables(spark, folder):
    rows = [
        segment(" a ", " 007 ", "auh", "LHR ", "ey", "0012X", "31/01/2026"), segment("A", "7", "AUH", "LHR", "EY", "12", "20260131"), segment("B", "1", "AUH", "LHR", "EY", "12", "2026-02-30"),
        segment("C", "1\n", "AUH", "LHR"), segment("D", "1", "AUH\n", "LHR"), segment(" ", "1", "AUH", "LHR"), segment("E", "0", "AUH", "LHR"), segment("F", "1", "AUH", "LHR"), segment("G", "1", "AUH", "LHR", date="2026-03-01\n"),
    ]
    data = folder(pnr_segments=rows)
    cleaned = jobs.clean_segments(spark, data)
    assert cleaned.where("PNRHash = 'A'").count() == 1 and cleaned.count() == 8
    assert tuple(cleaned.where("PNRHash = 'A'").first()) == ("A", 7, "AUH", "LHR", "EY", 12, "EY", dt.date(2026, 1, 31))
    reasons = bag(jobs.quarantine_segments(spark, data), "PNRHash", "reason")
    assert reasons == [(" ", "no_booking"), (" a ", "bad_airport"), ("A", "bad_date"), ("B", "bad_date"), ("C", "bad_sequence"), ("D", "bad_airport"), ("E", "bad_sequence"), ("G", "bad_date")]


def test_sequence_issues(spark, folder):
    rows = [segment("A", n, "X", "Y") for n in ("1", "2", "3")] + [segment("B", n, "X", "Y") for n in ("1", "03", "3", "x", "2\n")]
    found = jobs.booking_sequence_issues(spark, folder(pnr_segments=rows)).collect()
    assert [(r.PNRHash, r.segments, r.bad_numbers) for r in found] == [("B", 5, 2)]


def test_coordinates_ending_in_a_line_break_are_not_trusted(spark, folder):
    data = folder(airport_locations=[("AAA", "50.30.0S\n", "10.0.0E"), ("BBB", "50.30.0S", "10.0.0.E")])
    found = {r.ap_cd_val: (r.lat_deg, r.lon_deg) for r in jobs.airport_coordinates(spark, data).collect()}
    assert found["BBB"] == (-50.5, 10.0) and found.get("AAA", (None, None))[0] is None


def test_detour_is_flown_less_the_shortest_published_way(spark, folder):
    routes = [route(1, "AAA", "BBB", 100), route(2, "BBB", "CCC", 100), route(3, "AAA", "CCC", 150), route(4, "CCC", "DDD", None), route(5, "EEE", "AAA", 70)]
    rows = [segment("P", "1", "AAA", "BBB"), segment("P", "2", "BBB", "CCC"), segment("Q", "1", "CCC", "DDD"), segment("R", "1", "EEE", "AAA"), segment("R", "2", "AAA", "BBB")]
    found = bag(jobs.journey_detour(spark, folder(pnr_segments=rows, route_distances=routes)), "PNRHash", "journey_origin", "journey_destination", "flown_km", "shortest_km", "detour_km")
    assert found == [("P", "AAA", "CCC", 200, 150, 50), ("Q", "CCC", "DDD", None, None, None), ("R", "EEE", "BBB", 170, 170, 0)]


def test_a_long_chain_of_routes_is_followed_to_its_end(spark, folder):
    chain = [f"{chr(65 + i)}XX" for i in range(13)]
    data = folder(route_distances=[route(i, a, b, 10) for i, (a, b) in enumerate(zip(chain, chain[1:]))])
    expected = sorted((chain[i], chain[j], j - i) for i in range(13) for j in range(i + 1, 13))
    assert bag(jobs.min_legs_between_airports(spark, data), "from_airport", "to_airport", "legs") == expected
    assert bag(jobs.shortest_route_distance(spark, data), "from_airport", "to_airport", "legs") == expected


def test_empty_inputs(spark, folder):
    data = folder()
    assert [tuple(r) for r in jobs.od_coverage_summary(spark, data).collect()] == [(0,) * 7]
    assert streams.od_report_stream(spark, data).count() == 0


def test_clean_change_feed_has_no_quarantine(spark, folder):
    data = folder(segment_changes=[change(1, "I", at(1), segment("A", "1", "AUH", "LHR"))])
    assert streams.quarantine_changes(spark, data).count() == 0


def test_late_changes_are_counted_by_utc_day(spark, folder):
    data = folder(segment_changes=[change(1, "I", at(1), segment("A", "1", "AUH", "LHR"), at(20)), change(2, "I", at(1), segment("A", "2", "AUH", "LHR"), at(23))])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        found = bag(jobs.late_changes_report(spark, data), "received_day", "changes")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == [(dt.date(2026, 3, 1), 2)]


def test_market_trend_shows_markets_that_appear_and_fall_away(spark, folder):
    rows = [segment(p, "1", "AAA", "BBB", date=d) for p, d in (("P", "2026-01-05"), ("Q", "2026-01-31"), ("R", "2026-02-01"), ("S", "2026-12-02"), ("T", "05/01/2026"))]
    found = bag(jobs.journey_market_trend(spark, folder(pnr_segments=rows)), "month", "journeys", "previous_journeys", "change")
    months = [(1, 2, 0), (2, 1, 2), (3, 0, 1), (12, 1, 0)]
    assert set(found) == {*((dt.date(2026, m, 1), n, b, n - b) for m, n, b in months), (dt.date(2027, 1, 1), 0, 1, -1)} and len(found) == 5


def test_market_routings_and_bands(spark, folder):
    rows = [segment(p, "1", "AAA", "CCC") for p in "PQ"] + [segment("R", "1", "AAA", "BBB", "LH"), segment("R", "2", "BBB", "CCC")]
    data = folder(pnr_segments=rows, airport_locations=[("AAA", "0.0.0N", "0.0.0E"), ("CCC", "0.0.0N", "10.0.0E")], route_distances=[route(1, "AAA", "CCC", 2000)])
    routings = bag(jobs.market_routings(spark, data), "routing", "journeys", "bookings", "online_journeys", "share", "routing_rank")
    assert routings == [("AAA-BBB-CCC", 1, 1, 0, 1 / 3, 2), ("AAA-CCC", 2, 2, 2, 2 / 3, 1)]
    (band,) = jobs.market_distance_bands(spark, data).collect()
    assert (band.band_from_km, band.markets, band.journeys) == (1000, 1, 3) and 1.7 < band.avg_circuity < 1.9


def test_conflicting_changes(spark, folder):
    gone = ("A", "1", None, None, None, None, None, None)
    row, other = segment("A", "1", "AUH", "LHR"), segment("B", "1", "AUH", "LHR")
    changes = [change(1, "I", at(1), row), change(2, "D", at(2), gone), change(3, "U", at(3), row), change(4, "?", at(4), row), change(5, "I", at(5), row), change(6, "U", at(1), other), change(7, "U", at(2), other), change(6, "U", at(1), other)]
    found = bag(jobs.change_feed_conflicts(spark, folder(pnr_segments=[row, row], segment_changes=changes)), "change_id", "conflict")
    assert found == [(1, "already exists"), (3, "does not exist"), (5, "already exists"), (6, "does not exist")]


def test_route_timeline_has_one_distance_a_day(spark, folder):
    day = dt.date
    rows = [route(1, "AAA", "BBB", 100, day(2026, 1, 1), day(2026, 12, 31)), route(2, "AAA", "BBB", 120, day(2026, 3, 1), day(2026, 3, 31)), route(3, "BBB", "AAA", None, day(2026, 1, 1), day(2026, 1, 1))]
    found = bag(jobs.route_master_timeline(spark, folder(route_distances=rows)), "valid_from", "valid_thru", "distance_km", "distance_source")
    assert found == [
        (day(2026, 1, 1), day(2026, 1, 1), None, "unknown"), (day(2026, 1, 1), day(2026, 2, 28), 100, "published"),
        (day(2026, 3, 1), day(2026, 3, 31), 120, "published"), (day(2026, 4, 1), day(2026, 12, 31), 100, "published"),
    ]


def test_trips_end_where_the_routing_turns_into_a_circuit(spark, folder):
    places = [("AAA", "0.0.0N", "0.0.0E"), ("BBB", "0.0.0N", "10.0.0E"), ("CCC", "0.0.0N", "20.0.0E")]  # 1,111 km apart, on the equator
    there_and_back = [segment("P", "1", "AAA", "BBB"), segment("P", "2", "BBB", "CCC", "LH"), segment("P", "3", "CCC", "BBB"), segment("P", "4", "BBB", "AAA")]
    exempt = [segment("Q", "1", "AAA", "CCC"), segment("Q", "2", "CCC", "AAA"), segment("Q", "3", "AAA", "BBB")]
    unknown = [segment("R", "1", "AAA", "XXX"), segment("R", "2", "XXX", "AAA", None)]
    data = folder(pnr_segments=[*there_and_back, *exempt, *unknown], airport_locations=places, route_distances=[route(1, "AAA", "BBB", 1500), route(2, "BBB", "AAA", None)], backtrack_exceptions=[("CCC", "AAA")] * 2)
    for _ in range(2):
        found = bag(jobs.true_od_report(spark, data), "PNR", "od_no", "true_od_iteinerary", "online_od_iteinerary", "true_od__break_reason", "true_od_distance", "online_od_distance", "direct_displacement")
    assert found == [
        # 1500 + 1111 km to CCC, then 3722 km for BBB, over 1.6 times 1111
        ("P", 1, "AAA-EY-BBB-LH-CCC", None, "Circuit rule", 2611, None, 2223),
        ("P", 2, "CCC-EY-BBB-EY-AAA", "CCC-EY-BBB-EY-AAA", "Default rule", 2222, 2222, 2223),
        # back in AAA, where the direct distance is 0: allowed on the way back, a circuit on the next flight
        ("Q", 1, "AAA-EY-CCC-EY-AAA", "AAA-EY-CCC-EY-AAA", "Circuit rule", 4446, 4446, 0),
        ("Q", 2, "AAA-EY-BBB", "AAA-EY-BBB", "Default rule", 1500, 1500, 1111),
        ("R", 1, None, None, "Default rule", None, None, 0),
    ]
    assert spark.table("odflow_trips").count() == 5


def test_a_release_lists_the_rows_that_differ(spark, folder):
    routes = [route(1, "AAA", "BBB", 100), route(2, "BBB", "CCC", 100)]
    rows = [segment("A", "1", "AAA", "BBB"), segment("B", "1", "AAA", "BBB"), segment("B", "1", "AAA", "BBB"), segment("C", "1", "BBB", "CCC")]
    changes = [change(1, "U", at(1), segment("A", "1", "BBB", "CCC")), change(2, "U", at(1), segment("B", "1", "AAA", "BBB"))]
    found = bag(jobs.od_report_release(spark, folder(pnr_segments=rows, route_distances=routes, segment_changes=changes)), "PNR", "true_od", "true_od_distance", "old_copies", "new_copies")
    assert found == [("A", "DM0000001", 100, 1, 0), ("A", "DM0000002", 100, 0, 1), ("B", "DM0000001", 100, 0, 1), ("B", "DM0000001", 200, 2, 0)]
    assert spark.table("odflow_report").count() == 3
    assert jobs.od_report_release(spark, folder(pnr_segments=rows, route_distances=routes)).count() == 0


def test_a_failed_run_leaves_the_published_table(spark):
    from odflow.sources.sinks import publish_table

    first = publish_table(spark.range(5), "published_for_test")
    with pytest.raises(Exception):
        publish_table(spark.range(9).selectExpr("if(id < 8, id, cast('no number' as bigint)) as id"), "published_for_test")
    with pytest.raises(ValueError):
        publish_table(spark.range(3).selectExpr("id as other"), "published_for_test")
    assert spark.table("published_for_test").count() == 5
    publish_table(spark.range(7), "published_for_test")
    assert (spark.table("published_for_test").count(), first.count()) == (7, 5)


def test_dated_legs_take_the_route_row_of_the_flight_date(spark, folder):
    d = dt.date
    routes = [
        route(1, "AUH", "LHR", 5500, end=d(2026, 2, 28)), route(2, "AUH", "LHR", 5600, start=d(2026, 3, 1)), route(4, "AUH", "LHR", 5604, start=d(2026, 6, 1)), route(3, "AUH", "LHR", 5603, start=d(2026, 6, 1)),
        route(5, "LHR", "AUH", None, start=d(2026, 3, 2)),
    ]
    dates = ["2026-02-28", "2026-03-01", "2026-06-01", "2026-02-30", "01/03/2026", None]
    segments = [segment("A", str(k), "AUH", "LHR", date=x) for k, x in enumerate(dates)] + [segment("A", "1", "AUH", "LHR", date="2026-03-01"), segment("B", "1", "LHR", "AUH"), segment("B", "2", "LHR", "AUH", date="2026-03-02"), segment("C", "1", "auh", "LHR")]
    found = bag(jobs.dated_route_legs(spark, folder(pnr_segments=segments, route_distances=routes)), "PNRHash", "SEG_SEQ_NBR", "ID", "distance_in_km")
    assert found == [("A", "0", "DM0000001", 5500), ("A", "1", "DM0000002", 5600), ("A", "1", "DM0000002", 5600), ("A", "2", "DM0000003", 5603), ("B", "2", "DM0000005", None)]


def test_location_quality_tells_copies_from_conflicts(spark, folder):
    rows = [
        ("AUH", "24.26.0N", "54.39.0E"), ("AUH", "24.26.0N", "54.39.0E"), ("LHR", "51.28.0N", "0.27.0W"), ("LHR", "51.29.0N", "0.27.0W"),
        ("DOH", "25.16.0N", "51.33.0E"), ("DOH", "25.16.0.N", "51.33.0.E"), ("JFK", None, None), ("JFK", "somewhere", None), ("jfk ", "40.38.0N", "73.46.0W"),
    ]
    found = bag(jobs.location_quality(spark, folder(airport_locations=rows)), "ap_cd_val", "rows", "distinct_texts", "parsed_rows", "conflicting", "clean_code")
    assert found == [("AUH", 2, 1, 2, False, True), ("DOH", 2, 2, 2, False, True), ("JFK", 2, 2, 0, False, True), ("LHR", 2, 2, 2, True, True), ("jfk ", 1, 1, 1, False, False)]


def test_gaps_are_filled_from_the_flights_beside_them(spark, folder):
    segments = [
        segment("A", "1", "AUH", None), segment("A", "2", "LHR", "JFK"), segment("A", None, "JFK", "SFO"), segment("A", "4", "SFO", "LAX"), segment("A", "6", None, "SYD"),
        segment("B", "1", "AUH", "LHR"), segment("B", None, "LHR", "CDG"), segment("B", None, "LHR", "CDG", flight="99"), segment("B", "3", "CDG", "AUH"),
        segment("C", "1", "AUH", "LHR"), segment("C", "1", "DOH", "LHR"), segment("C", "2", None, "CDG"),
    ]
    found = bag(jobs.repaired_segments(spark, folder(pnr_segments=segments)).where("repaired"), "PNRHash", "seq", "ORIG_AP_CD", "DESTN_AP_CD")
    assert found == [("A", 1, "AUH", "LHR"), ("A", 3, "JFK", "SFO")]


def test_booking_curve_follows_a_moved_segment(spark, folder):
    """Moved on 1 March from 10 March to 20 March; another segment is deleted that day."""
    segments = [segment("A", "1", "AUH", "LHR", date="2026-03-10"), segment("A", "2", "LHR", "AUH", "BA", date="2026-03-20")]
    changes = [change(1, "U", at(0), segment("A", "1", "AUH", "LHR", date="2026-03-20")), change(2, "D", at(12), ("A", "2", None, None, None, None, None, None))]
    curve = {(r.flight_date.day, r.weeks_before): (r.segments, r.host_segments) for r in jobs.booking_curve(spark, folder(pnr_segments=segments, segment_changes=changes)).collect()}
    assert len(curve) == 2 * 53
    assert [curve[10, w] for w in (0, 1, 2, 52)] == [(0, 0), (0, 0), (1, 1), (1, 1)]
    assert [curve[20, w] for w in (0, 1, 2, 3, 52)] == [(1, 1), (1, 1), (1, 1), (1, 0), (1, 0)]
