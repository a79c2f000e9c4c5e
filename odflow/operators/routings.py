"""The best ways to fly each market over the route network.

A path with at most one flight more than the fewest visits no airport twice. So most
markets are settled by joins that only follow flights from which the destination is still
near enough. The few markets without three such routings, mostly between airports with a
single route, are searched one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.operators.distances import great_circle_distances
from odflow.operators.markets import MARKET
from odflow.operators.network import min_legs_between_airports
from odflow.operators.routes import current_routes
from odflow.operators.skew import broadcast_if_small
from odflow.settings import shuffle_partitions

BEST = 3
MOST_FLIGHTS = 2_000_000  # pairs of airports that every task can hold
MARKETS_PER_TASK = 1_000  # each market has many routings to search, however small its row

Flights = dict[str, list[tuple[str, int | None]]]
Way = tuple[int | None, tuple[str, ...]]  # km and airports


def flight_network(routes: DataFrame, locations: DataFrame) -> DataFrame:
    """(src, dst, km): every directed pair of different airports, with its published or estimated distance."""
    pair = ["airport_origin_code", "airport_destination_code"]
    known = current_routes(routes).where("airport_origin_code <> airport_destination_code").join(great_circle_distances(routes, locations), pair, "left")
    return known.select(F.col(pair[0]).alias("src"), F.col(pair[1]).alias("dst"), F.coalesce("distance_in_km", "gc_km").cast("long").alias("km"))


def _dealt(markets: DataFrame) -> DataFrame:
    """The markets over as many tasks as their search is worth, not their size."""
    tasks = max(shuffle_partitions(markets.sparkSession), -(-markets.count() // MARKETS_PER_TASK))
    return markets.repartition(tasks, *MARKET)


def _ranked(routings: DataFrame) -> DataFrame:
    """The best routings of each market: fewest flights, then least km, then lowest text."""
    order = Window.partitionBy(*MARKET).orderBy("flights", F.col("total_km").asc_nulls_last(), "routing")
    return routings.withColumn("routing_rank", F.row_number().over(order)).where(F.col("routing_rank") <= BEST)


def _near_routings(markets: DataFrame, flights: DataFrame, legs: DataFrame, more: int) -> DataFrame:
    """All routings of the markets with ``more`` flights than the fewest, 0 or 1."""
    ways = _dealt(markets).select(*MARKET, (F.col("fewest") + more).alias("flights"), F.col("journey_origin").alias("at"), F.col("journey_origin").alias("routing"), F.lit(0).cast("long").alias("total_km"))
    most = ways.agg(F.max("flights")).first()[0] or 0
    legs = broadcast_if_small(legs.select(F.col("from_airport").alias("at"), F.col("to_airport").alias("journey_destination"), F.col("legs").alias("_left")))
    found = []
    for done in range(1, most + 1):
        further = ways.join(flights, ways["at"] == flights["src"]).select(
            *MARKET, "flights", F.col("dst").alias("at"), F.concat_ws("-", "routing", "dst").alias("routing"), (F.col("total_km") + F.col("km")).alias("total_km")
        )
        arrived = F.col("at") == F.col("journey_destination")
        found.append(further.where(arrived & (F.col("flights") == done)).drop("at"))
        near = further.where(~arrived).join(legs, ["at", "journey_destination"]).where(F.col("_left") <= F.col("flights") - done)
        ways = near.select(*ways.columns).checkpoint()
    out = found[0] if found else ways.drop("at")
    for other in found[1:]:
        out = out.union(other)
    return _ranked(out).select(*MARKET, "routing", "flights", "total_km")


def _order(way: Way) -> tuple[bool, int, str]:
    km, airports = way
    return km is None, km or 0, "-".join(airports)


def _shortest(flights: Flights, root: Way, banned: set[str], end: str) -> Way | None:
    """The best way on from root to end by the fewest flights, past no airport of root and first to none that is banned."""
    seen, layer, blocked = set(root[1]), {root[1][-1]: [root]}, banned
    while layer:
        reached: dict[str, list[Way]] = {}
        for at, ways in layer.items():
            for to, km in flights.get(at, ()):
                if to not in seen and to not in blocked:
                    reached.setdefault(to, []).extend((None if None in (so_far, km) else so_far + km, (*airports, to)) for so_far, airports in ways)
        if end in reached:
            return min(reached[end], key=_order)
        # if a later flight has no distance, the text alone decides
        layer = {at: [min(ways, key=_order), min(ways, key=lambda w: "-".join(w[1]))] for at, ways in reached.items()}
        seen, blocked = seen | reached.keys(), set()
    return None


def best_routings(flights: Flights, origin: str, destination: str, most: int = BEST) -> list[Way]:
    """The best routings of one market, however long: each one found splits the others by where they leave it."""
    def search(root: Way, banned: set[str]):
        way = _shortest(flights, root, banned, destination)
        return way and ((len(way[1]), _order(way)), way, root, banned)

    def part(way: Way, n: int) -> Way:
        km = [dict(flights[a])[b] for a, b in zip(way[1][: n - 1], way[1][1:n])]
        return None if None in km else sum(km), way[1][:n]

    found, rest = [], [search((0, (origin,)), set())]
    while len(found) < most and any(rest):
        best = min(filter(None, rest), key=lambda x: x[0])
        rest.remove(best)
        _, way, root, banned = best
        found.append(way)
        first = len(root[1])
        rest += [search(part(way, n), {way[1][n]} | (banned if n == first else set())) for n in range(first, len(way[1]))]
    return found


def _far_routings(markets: DataFrame, flights: DataFrame) -> DataFrame:
    rows = flights.limit(MOST_FLIGHTS + 1).collect()
    if len(rows) > MOST_FLIGHTS:
        raise ValueError(f"the route network has over {MOST_FLIGHTS} pairs of airports")
    network: Flights = {}
    for r in rows:
        network.setdefault(r.src, []).append((r.dst, r.km))
    shared = markets.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(o, d, "-".join(way), len(way) - 1, km) for o, d in zip(*(batch[c] for c in MARKET)) for km, way in best_routings(shared.value, o, d)]
            yield pd.DataFrame(found, columns=[*MARKET, "routing", "flights", "total_km"]).astype({"total_km": "Int64"})

    return _dealt(markets.select(*MARKET)).mapInPandas(run, "journey_origin string, journey_destination string, routing string, flights int, total_km long")


def alternative_routings(flown: DataFrame, routes: DataFrame, locations: DataFrame) -> DataFrame:
    """The three best routings of each market over the route network, with the journeys that take them.

    flown is the result of ``market_routings``.
    """
    flights = flight_network(routes, locations).checkpoint()
    legs = min_legs_between_airports(routes)
    ends = legs.select(F.col("from_airport").alias("journey_origin"), F.col("to_airport").alias("journey_destination"), F.col("legs").alias("fewest"))
    flown = flown.select(*MARKET, "routing", "journeys").checkpoint()
    markets = flown.select(*MARKET).distinct().where("journey_origin <> journey_destination").join(ends, MARKET).checkpoint()
    nearby = broadcast_if_small(flights)
    shortest = _near_routings(markets, nearby, legs, 0).checkpoint()

    def lacking(found: DataFrame) -> DataFrame:
        return markets.join(found.groupBy(*MARKET).count().where(F.col("count") >= BEST), MARKET, "left_anti")

    near = shortest.union(_near_routings(lacking(shortest).checkpoint(), nearby, legs, 1)).checkpoint()
    few = lacking(near).checkpoint()
    every = near.join(few, MARKET, "left_anti").union(_far_routings(few, flights))
    return _ranked(every).join(flown, [*MARKET, "routing"], "left").select(
        *MARKET, "routing_rank", "routing", F.col("flights").cast("int").alias("flights"), "total_km", F.coalesce("journeys", F.lit(0)).alias("journeys")
    )
