"""Return trips and common stop sequences against plain loops over each booking."""

import datetime as dt
import itertools
from collections import Counter, defaultdict

import pytest

from odflow import schemas
from odflow.operators import travel_patterns
from odflow.plans import jobs
from tests.test_shared_bookings import day


def own_bookings(spark, folder):
    """Rows of journey_segments by booking, in order, without bookings that use a number twice."""
    found = defaultdict(list)
    for r in jobs.journey_segments(spark, folder).collect():
        found[r.PNRHash].append(r)
    return {k: sorted(rows, key=lambda r: r.seq) for k, rows in found.items() if len({r.seq for r in rows}) == len(rows)}


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, sf_small):
    return sf_small.replace("sf0.001", request.param)


def test_return_trips(spark, folder):
    trips, total = defaultdict(list), 0
    for rows in own_bookings(spark, folder).values():
        journeys = [list(own) for _, own in itertools.groupby(rows, key=lambda r: r.journey_no)]
        total += len(journeys)
        returns = set()
        for i, own in enumerate(journeys):
            if i in returns:
                continue
            o, d = own[0].journey_origin, own[0].journey_destination
            back = next((k for k in range(i + 1, len(journeys)) if k not in returns and None not in (o, d) and o != d and (journeys[k][0].journey_origin, journeys[k][0].journey_destination) == (d, o)), None)
            returns.add(back)
            trips[o, d].append(None if back is None else (day(own[-1].fl_dt), day(journeys[back][0].fl_dt)))
    found = {(r.journey_origin, r.journey_destination): (r.trips, r.return_trips, r.avg_stay_days) for r in jobs.return_trip_markets(spark, folder).collect()}
    assert found.keys() == trips.keys() and sum(t + r for t, r, _ in found.values()) == total
    for market, own in trips.items():
        stays = [(b - a).days for a, b in filter(None, own) if a and b]
        assert found[market][:2] == (len(own), sum(x is not None for x in own))
        assert found[market][2] == (pytest.approx(sum(stays) / len(stays)) if stays else None)


def test_common_stop_sequences(spark, folder):
    counts, bookings = Counter(), own_bookings(spark, folder)
    for rows in bookings.values():
        stops = [s for s, _ in itertools.groupby(s for r in rows for s in (r.ORIG_AP_CD, r.DESTN_AP_CD) if s is not None)]
        counts.update({c for n in range(3, len(stops) + 1) for c in itertools.combinations(stops, n)})
    least = max(2, len(bookings) / 10_000)
    expected = {("-".join(c), len(c), n) for c, n in counts.items() if n >= least}
    assert expected and {tuple(r) for r in jobs.common_stop_sequences(spark, folder).collect()} == expected


def test_returns_go_to_waiting_trips_in_order(spark, scratch):
    """A booking made up for this test: out twice, then back three times."""
    legs = [("1", "AAA", "BBB", 1), ("2", "AAA", "BBB", 5), ("3", "BBB", "AAA", 10), ("4", "BBB", "AAA", 20), ("5", "BBB", "AAA", 28)]
    rows = [("P", n, o, d, "XA", "1", "XA", str(dt.date(2026, 1, k))) for n, o, d, k in legs]
    spark.createDataFrame(rows, "PNRHash string, SEG_SEQ_NBR string, ORIG_AP_CD string, DESTN_AP_CD string, OPT_ALN_CD string, OPT_ALN_FLT_NBR string, MKT_ALN_CD string, fl_dt string").write.parquet(f"{scratch}/pnr_segments.parquet")
    assert {tuple(r) for r in jobs.return_trip_markets(spark, scratch).collect()} == {("AAA", "BBB", 2, 2, 12.0), ("BBB", "AAA", 1, 0, None)}
    assert jobs.common_stop_sequences(spark, scratch).count() == 0


def test_return_trips_move_the_segments_once(spark):
    def row(number, origin, destination, date):
        return ("B1", number, origin, destination, "EY", "100", "EY", date)

    segments = spark.createDataFrame([row("1", "AAA", "BBB", "2026-01-01"), row("2", "BBB", "AAA", "2026-01-05")], schemas.SEGMENTS)
    found = travel_patterns.return_trip_markets(segments)
    assert [tuple(r) for r in found.collect()] == [("AAA", "BBB", 1, 1, 4.0)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "LeftAnti" not in plan


def test_stop_lists_of_large_bookings(spark):
    """Bookings made up for this test: two so large that they are cut into parts, one of them shared, and small ones."""
    def row(booking, number, origin, destination, flight="1"):
        return (booking, str(number), origin, destination, "EY", flight, "EY", "2026-01-01")

    long_one = [row("L", n, f"A{n:03d}", f"A{n + 1:03d}") for n in range(400)]
    shared = [row("S", n, "AAA", "BBB") for n in range(1, 400)] + [row("S", 1, "AAA", "BBB", "2")]
    small = [row(f"B{k}", n, *ends) for k in range(3) for n, ends in ((1, ("AAA", "BBB")), (2, ("BBB", "AAA")))]
    segments = spark.createDataFrame(long_one + shared + small + small, schemas.SEGMENTS)
    found = {(tuple(r.stops), r.bookings) for r in travel_patterns.stop_lists(segments).collect()}
    assert found == {(tuple(f"A{n:03d}" for n in range(401)), 1), (("AAA", "BBB", "AAA"), 3)}
