"""The best routings against all paths of small made-up networks, and their laws on stored data."""

import random

from pyspark.sql import functions as F

from odflow import schemas
from odflow.operators import routings
from odflow.plans import jobs


def all_paths(flights, at, end, before=()):
    if at == end:
        yield (*before, at)
        return
    for to in flights.get(at, {}):
        if to not in before and to != at:
            yield from all_paths(flights, to, end, (*before, at))


def test_made_up_networks(spark):
    """Sparse networks with bottlenecks, dead ends and unknown distances."""
    rng, rows, markets, expected = random.Random(5), [], [], set()
    for net in range(12):
        airports = [f"{net:02d}{c}" for c in "ABCDEFGH"]
        flights = {}
        for _ in range(rng.choice([9, 13, 20])):
            a, b = rng.sample(airports, 2)
            flights.setdefault(a, {})[b] = rng.choice([100, 100, 200, 300, None])
        rows += [(f"{a}{b}", a, b, km, None, None, None, None) for a, ends in flights.items() for b, km in ends.items()]
        for a in airports:
            for b in airports:
                if a != b:
                    ways = []
                    for path in all_paths(flights, a, b):
                        km = [flights[x][y] for x, y in zip(path, path[1:])]
                        ways.append((len(km), None in km, 0 if None in km else sum(km), "-".join(path)))
                    markets.append((a, b, min(ways, default=(0, 0, 0, "-"))[3], 7))
                    expected |= {(a, b, k, text, n, None if unknown else km, 7 * (k == 1)) for k, (n, unknown, km, text) in enumerate(sorted(ways)[:3], 1)}
    flown = spark.createDataFrame(markets, "journey_origin string, journey_destination string, routing string, journeys long")
    found = routings.alternative_routings(flown, spark.createDataFrame(rows, schemas.ROUTES), spark.createDataFrame([], schemas.LOCATIONS))
    assert {tuple(r) for r in found.collect()} == expected


def test_stored_markets(spark, sf_small):
    found = jobs.alternative_routings(spark, sf_small).checkpoint()
    best = found.where("routing_rank = 1")
    legs = jobs.min_legs_between_airports(spark, sf_small).toDF("journey_origin", "journey_destination", "legs")
    markets = jobs.market_routings(spark, sf_small).select("journey_origin", "journey_destination").distinct().join(legs, ["journey_origin", "journey_destination"])
    assert best.join(markets, ["journey_origin", "journey_destination"]).where("flights = legs").count() == best.count() == markets.count() > 1000
    assert found.where(F.size(F.array_distinct(F.split("routing", "-"))) != F.col("flights") + 1).count() == 0
    assert found.where("journeys > 0").count() > 100


def test_markets_are_searched_in_several_tasks(spark):
    """Rows this small would fit into one task, which would then search them all."""
    markets = spark.range(500).selectExpr("cast(id as string) journey_origin", "'AAA' journey_destination")
    flights = spark.createDataFrame([("1", "AAA", 100)], "src string, dst string, km long")
    found = routings._far_routings(markets, flights)
    assert found.rdd.getNumPartitions() > 1
    assert [tuple(r) for r in found.collect()] == [("1", "AAA", "1-AAA", 1, 100)]
