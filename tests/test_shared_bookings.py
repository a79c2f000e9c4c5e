"""Journeys of shared booking references against a plain loop that lets one flight choose after the other."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from odflow.plans import jobs
from odflow.schemas import SEGMENT_COLUMNS


def day(text):
    try:
        return dt.date.fromisoformat(text) if text and re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
    except ValueError:
        return None


def by_choosing(rows):
    bookings = defaultdict(set)
    for r in rows:
        if r[0] is not None and r[1] and re.fullmatch("[0-9]{1,9}", r[1]):
            bookings[r[0]].add(r)
    found = []
    for booking, own in bookings.items():
        if max(Counter(int(r[1]) for r in own).values()) == 1:
            continue
        order = sorted(own, key=lambda r: [(x is not None, x or "") for x in (r[7], *r[:7])])
        waiting = defaultdict(list)
        for r in order:
            waiting[int(r[1]), r[2]].append(r)
        after, taken = {}, set()
        for r in order:
            for other in waiting[int(r[1]) + 1, r[3]] if r[3] is not None and day(r[7]) else ():
                if other not in taken and day(other[7]) and 0 <= (day(other[7]) - day(r[7])).days <= 1:
                    after[r] = other
                    taken.add(other)
                    break
        for r in order:
            if r not in taken:
                chain = [r]
                while chain[-1] in after:
                    chain.append(after[chain[-1]])
                stops = [r[2], *(x[3] for x in chain)]
                found.append((booking, r[2], chain[-1][3], r[7], chain[-1][7], len(chain), None if None in stops else "-".join(stops)))
    return Counter(found)


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_journeys_of_shared_bookings(spark, sf_small, data_set):
    folder = sf_small.replace("sf0.001", data_set)
    expected = by_choosing([tuple(r) for r in spark.read.parquet(f"{folder}/pnr_segments.parquet").select(*SEGMENT_COLUMNS).collect()])
    assert Counter(tuple(r) for r in jobs.shared_booking_journeys(spark, folder).collect()) == expected
    assert max(legs for *_, legs, _ in expected) > 2
    saved = spark.table("odflow_shared_segments")
    assert saved.select("journey_ref").distinct().count() == expected.total()
    assert saved.count() == sum(k[5] * n for k, n in expected.items())
