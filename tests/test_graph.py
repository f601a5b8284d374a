"""Conversion graphs against a brute-force search on small lists."""

from collections import deque

from candlewick.operators.graph import connected_components, hops_to, pair_graph

ROWS = [("AAA", "USD"), ("BBB", "EUR"), ("EUR", "USD"), ("CCC", "GBP"), ("ddd", None), ("AAA", "usd"), ("AAA", "USD")]


def _brute(rows):
    adj = {}
    for a, b in rows:
        for x in (a, b):
            if x is not None:
                adj.setdefault(x, set())
        if a is not None and b is not None:
            adj[a].add(b)
            adj[b].add(a)
    comps, hops = {}, {}
    for start in adj:
        seen, queue = {start: 0}, deque([start])
        while queue:
            n = queue.popleft()
            for m in adj[n]:
                if m not in seen:
                    seen[m] = seen[n] + 1
                    queue.append(m)
        comps[start] = (min(seen), len(seen))
        if start == "USD":
            hops = seen
    return comps, {n: hops.get(n) for n in adj}


def test_components_and_hops(spark):
    df = spark.createDataFrame(ROWS, "from_currency string, to_currency string")
    nodes, edges = pair_graph(df)
    comps, hops = _brute(ROWS)
    got = {r["code"]: (r["component"], r["component_size"]) for r in connected_components(nodes, edges).collect()}
    assert got == comps
    assert {r["code"]: r["hops"] for r in hops_to(nodes, edges, "USD").collect()} == hops


def test_hops_without_target(spark):
    df = spark.createDataFrame([("AAA", "EUR")], "from_currency string, to_currency string")
    nodes, edges = pair_graph(df)
    assert {r["hops"] for r in hops_to(nodes, edges, "USD").collect()} == {None}
