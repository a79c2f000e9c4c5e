"""Graph analytics over the route network and the booked flight network.

All algorithms iterate with DataFrame joins and aggregates. Each round's
result is checkpointed to the session's checkpoint folder, which cuts the
lineage (a lost executor recomputes one round, not all of them) and keeps
plans small. The only values brought to the driver are single counts used
to stop the loop.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.operators.skew import broadcast_if_small

DAMPING = 0.85


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def route_vertices(routes: DataFrame) -> DataFrame:
    return (
        routes.select(F.col("airport_origin_code").alias("airport"))
        .union(routes.select(F.col("airport_destination_code").alias("airport")))
        .filter(F.col("airport").isNotNull())
        .distinct()
    )


def airport_reachability(routes: DataFrame) -> DataFrame:
    """Connected components of the undirected route graph by min-label propagation.

    ``component`` is the smallest code of the component; every round each
    airport takes the smallest label among itself and its neighbours, and a
    pointer-jumping step (label of the label) halves the remaining distance.
    """
    pairs = routes.select(
        F.col("airport_origin_code").alias("a"), F.col("airport_destination_code").alias("b")
    ).filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    edges = _checkpoint(pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    e = broadcast_if_small(edges)
    labels = _checkpoint(route_vertices(routes).select("airport", F.col("airport").alias("component")))
    while True:
        from_neighbours = labels.join(e, labels["airport"] == e["a"]).select(
            F.col("b").alias("airport"), F.col("component")
        )
        stepped = labels.union(from_neighbours).groupBy("airport").agg(F.min("component").alias("component"))
        jump = stepped.select(F.col("airport").alias("_x"), F.col("component").alias("_jump"))
        stepped = stepped.join(jump, stepped["component"] == jump["_x"], "left").select(
            "airport", F.least("component", F.coalesce("_jump", "component")).alias("component")
        )
        stepped = _checkpoint(stepped)
        changed = (
            stepped.alias("n")
            .join(labels.alias("o"), "airport")
            .filter(F.col("n.component") != F.col("o.component"))
            .limit(1)
            .count()
        )
        labels = stepped
        if changed == 0:
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("airport", "component", "size")


def route_component_summary(routes: DataFrame, reachability: DataFrame) -> DataFrame:
    """Per connected group of the route network: airports, route rows and published share.

    A route row belongs to the group of its origin (both ends share one).
    """
    r = routes.filter(F.col("airport_origin_code").isNotNull() & F.col("airport_destination_code").isNotNull())
    lab = reachability.select(F.col("airport").alias("_a"), "component", "size")
    per = r.join(broadcast_if_small(lab), r["airport_origin_code"] == lab["_a"]).groupBy("component", "size").agg(
        F.count(F.lit(1)).alias("routes"),
        F.count("distance_in_km").alias("published_routes"),
    )
    out = lab.select("component", "size").distinct().join(per.drop("size"), "component", "left")
    return out.select(
        "component",
        F.col("size").alias("airports"),
        F.coalesce("routes", F.lit(0)).alias("routes"),
        F.coalesce("published_routes", F.lit(0)).alias("published_routes"),
        F.when(F.col("routes") > 0, F.col("published_routes") / F.col("routes")).alias("published_share"),
    )


def _directed_edges(routes: DataFrame, weighted: bool) -> DataFrame:
    r = routes.filter(F.col("airport_origin_code").isNotNull() & F.col("airport_destination_code").isNotNull())
    if weighted:
        r = r.filter(F.col("distance_in_km").isNotNull() & (F.col("distance_in_km") >= 0))
    r = r.filter(F.col("airport_origin_code") != F.col("airport_destination_code"))
    w = F.min(F.col("distance_in_km").cast("long")) if weighted else F.lit(0).cast("long")
    return r.groupBy(
        F.col("airport_origin_code").alias("src"), F.col("airport_destination_code").alias("dst")
    ).agg(w.alias("w"))


def shortest_route_distance(routes: DataFrame, origins: DataFrame | None = None) -> DataFrame:
    """Shortest published km between all pairs of airports, ties broken by fewest legs.

    With ``origins`` (column ``airport``) only paths from those airports are computed.

    Semi-naive Bellman-Ford: each round extends only the paths improved in
    the previous round by one edge. Costs compare as (km, legs), so zero-km
    edges cannot loop forever. One checkpoint per round holds the merged
    best paths with a flag for the ones that improved.
    """
    edges = _checkpoint(_directed_edges(routes, weighted=True))
    e = broadcast_if_small(edges)
    first = edges if origins is None else edges.join(origins, edges["src"] == origins["airport"], "left_semi")
    best = _checkpoint(first.select(
        F.col("src").alias("from_airport"), F.col("dst").alias("to_airport"),
        F.struct(F.col("w").alias("km"), F.lit(1).alias("n")).alias("c"), F.lit(True).alias("improved"),
    ))
    while True:
        frontier = best.filter("improved")
        ext = frontier.join(e, frontier["to_airport"] == e["src"]).filter(
            F.col("from_airport") != F.col("dst")
        ).select(
            "from_airport",
            F.col("dst").alias("to_airport"),
            F.struct((F.col("c.km") + F.col("w")).alias("km"), (F.col("c.n") + 1).alias("n")).alias("c"),
            F.lit(True).alias("improved"),
        )
        # of equal costs the known path counts, so only real improvements go on
        best = _checkpoint(
            best.withColumn("improved", F.lit(False))
            .unionByName(ext)
            .groupBy("from_airport", "to_airport")
            .agg(F.min(F.struct("c", "improved")).alias("b"))
            .select("from_airport", "to_airport", "b.*")
        )
        if best.filter("improved").limit(1).count() == 0:
            break
    return best.select(
        "from_airport", "to_airport", F.col("c.km").alias("shortest_km"), F.col("c.n").cast("int").alias("legs")
    )


def min_legs_between_airports(routes: DataFrame) -> DataFrame:
    """Fewest flights between every ordered pair of airports (breadth-first)."""
    edges = _checkpoint(_directed_edges(routes, weighted=False).select("src", "dst"))
    e = broadcast_if_small(edges)
    best = _checkpoint(edges.select(
        F.col("src").alias("from_airport"), F.col("dst").alias("to_airport"), F.lit(1).alias("legs")
    ))
    for step in itertools.count(2):
        frontier = best.filter(F.col("legs") == step - 1)
        ext = frontier.join(e, frontier["to_airport"] == e["src"]).select(
            "from_airport", F.col("dst").alias("to_airport"), F.lit(step).alias("legs")
        ).filter(F.col("from_airport") != F.col("to_airport"))
        best = _checkpoint(
            best.unionByName(ext).groupBy("from_airport", "to_airport").agg(F.min("legs").alias("legs"))
        )
        if best.filter(F.col("legs") == step).limit(1).count() == 0:
            break
    return best.select("from_airport", "to_airport", F.col("legs").cast("int").alias("legs"))


def airport_dependence(routes: DataFrame) -> DataFrame:
    """How many of the best connections run through each airport: those with the fewest flights.

    If a pair of airports has several best routings, each counts in proportion. Routings
    are counted flight by flight from every origin. The shares are then handed back from
    the farthest airports: each passes its own connection, and what it got from beyond,
    to the airports before it, in proportion to their routings.
    """
    edges = _checkpoint(_directed_edges(routes, weighted=False).select("src", "dst"))
    e = broadcast_if_small(edges)
    reached = _checkpoint(edges.select(F.col("src").alias("origin"), F.col("dst").alias("airport"), F.lit(1).alias("legs"), F.lit(1.0).alias("ways")))
    levels = []
    for legs in itertools.count(1):
        levels.append(reached.where(F.col("legs") == legs))
        further = levels[-1].join(e, F.col("airport") == e["src"]).where("origin <> dst").groupBy("origin", F.col("dst").alias("airport")).agg(F.sum("ways").alias("ways"))
        new = _checkpoint(further.join(reached, ["origin", "airport"], "left_anti").select("origin", "airport", F.lit(legs + 1).alias("legs"), "ways"))
        if new.isEmpty():
            break
        reached = _checkpoint(reached.union(new))
    credit = levels[-1].withColumn("through", F.lit(0.0))
    passed = [credit]
    for level in reversed(levels[:-1]):
        beyond = credit.select("origin", F.col("airport").alias("dst"), ((1 + F.col("through")) / F.col("ways")).alias("_each"))
        back = beyond.join(e, "dst").groupBy("origin", F.col("src").alias("airport")).agg(F.sum("_each").alias("_each"))
        credit = _checkpoint(level.join(back, ["origin", "airport"], "left").withColumn("through", F.coalesce(F.col("_each") * F.col("ways"), F.lit(0.0))).drop("_each"))
        passed.append(credit)
    totals = reduce(DataFrame.unionByName, passed).groupBy("airport").agg(F.sum("through").alias("dependence"))
    return route_vertices(routes).join(totals, "airport", "left").select("airport", F.coalesce("dependence", F.lit(0.0)).alias("dependence"))


def airport_traffic_rank(
    segments: DataFrame, tolerance: float = 1e-7, rounds_per_checkpoint: int = 5
) -> DataFrame:
    """PageRank of airports over booked segments (damping 0.85, repeats count).

    Segments are first aggregated to one weighted edge per directed pair.
    Instead of spreading the rank of dead-end airports every round, this
    iterates ``y = 1/N + 0.85·M·y`` and normalises once at the end; the
    normalised vector is exactly the PageRank with uniform dead-end
    redistribution, and no round needs a global scalar. Iterates until no
    rank moves by more than ``tolerance`` of itself.
    """
    seg = segments.filter(
        F.col("ORIG_AP_CD").isNotNull() & F.col("DESTN_AP_CD").isNotNull() & (F.col("ORIG_AP_CD") != F.col("DESTN_AP_CD"))
    )
    counts = seg.groupBy(F.col("ORIG_AP_CD").alias("u"), F.col("DESTN_AP_CD").alias("v")).agg(
        F.count(F.lit(1)).alias("c")
    )
    out_deg = counts.groupBy("u").agg(F.sum("c").alias("deg"))
    edges = _checkpoint(counts.join(out_deg, "u").select("u", "v", (F.col("c") / F.col("deg")).alias("p")))
    vertices = _checkpoint(
        edges.select(F.col("u").alias("airport")).union(edges.select(F.col("v").alias("airport"))).distinct()
    )
    n = vertices.count()
    if n == 0:
        return vertices.withColumn("rank", F.lit(0.0))
    base = 1.0 / n
    e = broadcast_if_small(edges)
    y = _checkpoint(vertices.withColumn("y", F.lit(base)))
    while True:
        nxt = y
        for _ in range(rounds_per_checkpoint):
            flow = nxt.join(e, nxt["airport"] == e["u"]).groupBy(F.col("v").alias("airport")).agg(
                F.sum(F.col("y") * F.col("p")).alias("inflow")
            )
            nxt = vertices.join(flow, "airport", "left").select(
                "airport", (F.lit(base) + F.lit(DAMPING) * F.coalesce("inflow", F.lit(0.0))).alias("y")
            )
        nxt = _checkpoint(nxt)
        delta = nxt.alias("a").join(y.alias("b"), "airport").agg(
            F.max(F.abs(F.col("a.y") - F.col("b.y")) / F.col("a.y"))
        ).first()[0]
        y = nxt
        if delta is not None and delta < tolerance:
            break
    total = y.agg(F.sum("y")).first()[0]
    return y.select("airport", (F.col("y") / F.lit(total)).alias("rank"))
