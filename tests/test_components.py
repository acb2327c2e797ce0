"""Connected components, ranks and neighbours on hand-made rows."""

from __future__ import annotations

import random

from wenfen.operators.blocking import connected_components


def test_components_of_a_long_chain_a_star_and_random_links(spark):
    rng = random.Random(1)
    chain = list(range(500))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), *((1000, 1000 + i) for i in range(1, 300))]
    links += [(2000 + rng.randrange(300), 2000 + rng.randrange(300)) for _ in range(200)]
    part = {n: n for link in links for n in link}
    for a, b in links:
        old, new = max(part[a], part[b]), min(part[a], part[b])
        part = {n: new if p == old else p for n, p in part.items()}
    loops = {a for a, b in links if a == b} - {n for a, b in links if a != b for n in (a, b)}
    got = connected_components(spark.createDataFrame(links, "src long, dst long"))
    assert {r["node"]: r["component"] for r in got.collect()} == {n: p for n, p in part.items() if n not in loops}
