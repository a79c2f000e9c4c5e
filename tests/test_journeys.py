"""Journey stitching on made-up bookings, one of them spread over many range partitions.

The expected journeys and host-carrier runs come from a plain-Python walk
over each booking's rows in order.
"""

import datetime
import random

from odflow import schemas
from odflow.operators import journeys

HOST = "EY"


def _rows():
    rnd = random.Random(11)
    airports = [f"A{i:02d}" for i in range(12)]
    rows = []
    for b in range(25):
        booking = "HOT" if b == 0 else f"B{b:02d}"
        n = 400 if b == 0 else rnd.randint(1, 8)
        here = rnd.choice(airports)
        day = datetime.date(2026, 1, 1) + datetime.timedelta(days=rnd.randint(0, 300))
        for seq in range(1, n + 1):
            if rnd.random() < 0.15:
                here = rnd.choice(airports)  # airports do not connect
            dest = rnd.choice([a for a in airports if a != here])
            day += datetime.timedelta(days=rnd.choice([0, 1, 1, 2, 5]))
            carrier = rnd.choice([HOST, HOST, "XA", None])
            fl_dt = day.isoformat() if rnd.random() > 0.05 else "bad"
            rows.append((booking, str(seq), here, dest, carrier, "100", "XA", fl_dt))
            here = dest
    rows.append(rows[5])  # an exact repeat counts once
    return rows


def _expected(rows):
    def date(s):
        try:
            return datetime.date.fromisoformat(s)
        except (TypeError, ValueError):
            return None

    unique = sorted(set(rows), key=lambda r: (r[0], int(r[1])) + tuple((v is not None, v or "") for v in (r[1], r[2], r[3], r[7], r[4], r[5], r[6])))
    out, runs = {}, {}
    by_booking = {}
    for r in unique:
        by_booking.setdefault(r[0], []).append(r)
    for booking, rs in by_booking.items():
        j, members = 0, {}
        prev = None
        for r in rs:
            start = prev is None or r[2] is None or prev[3] is None or r[2] != prev[3]
            a, b = date(r[7]), date(prev[7]) if prev else None
            if a and b and abs((a - b).days) > 1:
                start = True
            j += 1 if start else 0
            members.setdefault(j, []).append((r, start))
            prev = r
        for jn, ms in members.items():
            for r, _ in ms:
                out[r] = (jn, ms[0][0][2], ms[-1][0][3])
            run, k = None, 0
            for i, (r, _) in enumerate(ms):
                host = r[4] == HOST
                if host and (i == 0 or ms[i - 1][0][4] != HOST):
                    k += 1
                    run = [r]
                    runs[(booking, jn, k)] = run
                elif host:
                    run.append(r)
    run_rows = {key: (rs[0][2], rs[-1][3], len(rs)) for key, rs in runs.items()}
    return out, run_rows


def test_journeys_across_many_buckets(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, schemas.SEGMENTS)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got_rows = journeys.journey_rows(df).collect()
        got_runs = journeys.online_od_journeys(journeys.journey_rows(df)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected, expected_runs = _expected(rows)
    got = {
        tuple(r[c] for c in schemas.SEGMENT_COLUMNS): (r.journey_no, r.journey_origin, r.journey_destination)
        for r in got_rows
    }
    assert len(got_rows) == len(expected)
    assert got == expected
    assert {(r.PNRHash, r.journey_no, r.online_no): (r.online_origin, r.online_destination, r.legs) for r in got_runs} == expected_runs


def test_shared_bookings_are_marked_across_buckets(spark):
    def row(booking, number, origin="AAA"):
        return (booking, str(number), origin, "BBB", HOST, "100", HOST, "2026-01-01")

    long_ones = [row(b, n) for b in ("ONE", "TWO") for n in range(400)]
    rows = [*long_ones, row("TWO", 399, "CCC"), row("S1", 1), row("S1", 1), row("S2", 1), row("S2", 1, "CCC"), row("S2", 2)]
    segments = spark.createDataFrame(rows, schemas.SEGMENTS)
    found = journeys.journey_rows(segments).groupBy("PNRHash", "is_shared").count().collect()
    assert sorted(map(tuple, found)) == [("ONE", False, 400), ("S1", False, 1), ("S2", True, 3), ("TWO", True, 401)]
