"""Network jobs against plain-Python breadth-first search, Dijkstra and power iteration."""

from __future__ import annotations

import heapq
from collections import defaultdict, deque

from farelake.operators import graph

# Made-up legs for the tests: a small network with a cycle back to the origin,
# a repeated edge, a non-positive duration and a NULL airport id.
LEGS = [
    ("CDG", "IST", 200), ("IST", "NSI", 300), ("CDG", "NSI", 600), ("NSI", "DLA", 50),
    ("DLA", "CDG", 400), ("CDG", "IST", 180), ("IST", "DXB", 0), ("DXB", "BKK", 300),
    ("BKK", None, 10), ("ORY", "CDG", 60), ("IST", "DXB", 250), ("NSI", "BKK", 700),
]


def _flights(spark):
    rows = [(f"s{i}", f"t{i}", 0, a, b, d) for i, (a, b, d) in enumerate(LEGS)]
    return spark.createDataFrame(
        rows,
        "search_id string, departure_token string, leg_number int, departure_airport_id string, "
        "arrival_airport_id string, flight_duration bigint",
    )


def test_reachability_matches_bfs(spark):
    adj = defaultdict(set)
    for a, b, _ in LEGS:
        if a and b:
            adj[a].add(b)
    dist = {}
    queue = deque([("CDG", 0)])
    seen_origin = False
    while queue:
        node, d = queue.popleft()
        for nxt in adj[node]:
            if nxt not in dist and not (nxt == "CDG" and seen_origin):
                dist[nxt] = d + 1
                seen_origin = seen_origin or nxt == "CDG"
                queue.append((nxt, d + 1))
    got = {r.airport_id: r.min_legs for r in graph.reachability(_flights(spark), "CDG").collect()}
    assert got == dist


def test_shortest_paths_match_dijkstra(spark):
    w = {}
    for a, b, d in LEGS:
        if a and b and d > 0:
            w[(a, b)] = min(w.get((a, b), d), d)
    best = {"CDG": (0, 0)}
    heap = [(0, 0, "CDG")]
    while heap:
        m, legs, node = heapq.heappop(heap)
        if best.get(node, (1 << 60, 0)) < (m, legs):
            continue
        for (a, b), x in w.items():
            if a == node and (m + x, legs + 1) < best.get(b, (1 << 60, 0)):
                best[b] = (m + x, legs + 1)
                heapq.heappush(heap, (m + x, legs + 1, b))
    best.pop("CDG")
    got = {r.airport_id: (r.min_minutes, r.legs)
           for r in graph.shortest_flying_time(_flights(spark), "CDG").collect()}
    assert got == best


def test_rank_matches_power_iteration(spark):
    nodes = sorted({x for a, b, _ in LEGS for x in (a, b) if x})
    w = defaultdict(int)
    for a, b, _ in LEGS:
        if a and b:
            w[(a, b)] += 1
    out = defaultdict(int)
    for (a, _), c in w.items():
        out[a] += c
    n, d = len(nodes), 0.85
    r = {v: 1.0 / n for v in nodes}
    for _ in range(500):
        dangling = sum(r[v] for v in nodes if out[v] == 0)
        nxt = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for (a, b), c in w.items():
            nxt[b] += d * r[a] * c / out[a]
        r = nxt
    got = {x.airport_id: x.score for x in graph.airport_rank(_flights(spark)).collect()}
    assert set(got) == set(nodes)
    for v in nodes:
        assert abs(got[v] - r[v]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9
