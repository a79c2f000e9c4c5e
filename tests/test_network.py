"""Graph queries against plain-Python versions of the same algorithms."""

import heapq
from collections import defaultdict, deque

import numpy as np
import pytest

from odflow.operators import network
from odflow.sources.tables import load_tables


@pytest.fixture(scope="module")
def route_rows(spark, sf_small):
    routes = load_tables(spark, sf_small).routes
    return routes, [tuple(r) for r in routes.select("airport_origin_code", "airport_destination_code", "distance_in_km").collect()]


def test_reachability_matches_union_find(route_rows):
    routes, rows = route_rows
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in rows:
        for v in (a, b):
            if v is not None:
                find(v)
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in parent:
        members[find(v)].append(v)
    expected = {}
    for vs in members.values():
        for v in vs:
            expected[v] = (min(vs), len(vs))
    got = {r.airport: (r.component, r.size) for r in network.airport_reachability(routes).collect()}
    assert got == expected


def test_component_summary_matches_union_find(route_rows):
    routes, rows = route_rows
    comp = {r.airport: r.component for r in network.airport_reachability(routes).collect()}
    expected = {}
    for c in set(comp.values()):
        members = [a for a, x in comp.items() if x == c]
        rs = [km for a, b, km in rows if a is not None and b is not None and comp.get(a) == c]
        expected[c] = (len(members), len(rs), sum(km is not None for km in rs))
    got = network.route_component_summary(routes, network.airport_reachability(routes)).collect()
    assert {r.component: (r.airports, r.routes, r.published_routes) for r in got} == expected


def _adjacency(rows, weighted):
    adj = defaultdict(dict)
    for a, b, km in rows:
        if a is None or b is None or a == b:
            continue
        if weighted and (km is None or km < 0):
            continue
        w = km if weighted else 0
        adj[a][b] = min(adj[a].get(b, w), w)
    return adj


def test_min_legs_matches_bfs(route_rows):
    routes, rows = route_rows
    adj = _adjacency(rows, weighted=False)
    expected = {}
    for s in list(adj):
        seen = {s: 0}
        q = deque([s])
        while q:
            u = q.popleft()
            for v in adj.get(u, {}):
                if v not in seen:
                    seen[v] = seen[u] + 1
                    q.append(v)
        for t, d in seen.items():
            if t != s:
                expected[(s, t)] = d
    got = {(r.from_airport, r.to_airport): r.legs for r in network.min_legs_between_airports(routes).collect()}
    assert got == expected


def test_dependence_matches_counts_of_all_best_routings(route_rows):
    """An airport is on a best routing if the flights to it and from it add up; the counts on both sides multiply."""
    routes, rows = route_rows
    nodes = sorted({v for a, b, _ in rows for v in (a, b)})
    index = {v: i for i, v in enumerate(nodes)}
    step = np.zeros((len(nodes), len(nodes)))
    for a, b, _ in rows:
        if a != b:
            step[index[a], index[b]] = 1
    legs, ways, power = np.where(np.eye(len(nodes)) > 0, 0, np.inf), np.eye(len(nodes)), np.eye(len(nodes))
    for n in range(1, len(nodes)):
        power = power @ step
        new = np.isinf(legs) & (power > 0)
        if not new.any():
            break
        legs[new], ways[new] = n, power[new]
        power = np.where(legs == n, power, 0)
    known = np.isfinite(legs) & (legs > 0)
    got = {r.airport: r.dependence for r in network.airport_dependence(routes).collect()}
    assert got.keys() == index.keys()
    for v, i in index.items():
        through = known & known[:, [i]] & known[[i], :] & (legs[:, [i]] + legs[[i], :] == legs)
        expected = (np.outer(ways[:, i], ways[i]) / np.where(known, ways, 1))[through].sum()
        assert got[v] == pytest.approx(expected, rel=1e-9, abs=1e-9)
    assert sum(got.values()) == pytest.approx((legs[known] - 1).sum())


def test_shortest_distance_matches_dijkstra(route_rows):
    routes, rows = route_rows
    adj = _adjacency(rows, weighted=True)
    expected = {}
    for s in list(adj):
        best = {s: (0, 0)}
        heap = [(0, 0, s)]
        while heap:
            km, legs, u = heapq.heappop(heap)
            if (km, legs) > best[u]:
                continue
            for v, w in adj.get(u, {}).items():
                cand = (km + w, legs + 1)
                if v not in best or cand < best[v]:
                    best[v] = cand
                    heapq.heappush(heap, (cand[0], cand[1], v))
        for t, (km, legs) in best.items():
            if t != s:
                expected[(s, t)] = (km, legs)
    got = {(r.from_airport, r.to_airport): (r.shortest_km, r.legs) for r in network.shortest_route_distance(routes).collect()}
    assert got == expected


def test_traffic_rank_matches_power_iteration(spark, sf_small):
    segments = load_tables(spark, sf_small).segments
    pairs = [
        (r.ORIG_AP_CD, r.DESTN_AP_CD)
        for r in segments.select("ORIG_AP_CD", "DESTN_AP_CD").collect()
        if r.ORIG_AP_CD is not None and r.DESTN_AP_CD is not None and r.ORIG_AP_CD != r.DESTN_AP_CD
    ]
    nodes = sorted({v for p in pairs for v in p})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b in pairs:
        m[index[b], index[a]] += 1
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        r_new = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
        if np.abs(r_new - r).max() < 1e-15:
            r = r_new
            break
        r = r_new
    got = {row.airport: row.rank for row in network.airport_traffic_rank(segments).collect()}
    assert set(got) == set(nodes)
    for v in nodes:
        assert got[v] == pytest.approx(r[index[v]], rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)
