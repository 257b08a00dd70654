"""Connected components of chains, stars and loops."""

from __future__ import annotations

import random

from synopflow.operators.components import connected_components


def test_components_of_long_chains(spark):
    chain = [(k, k + 1) for k in range(300)] + [(k, 999) for k in range(500, 600)] + [(None, 4), (7, 7)]
    random.Random(1).shuffle(chain)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long"), "a", "b").collect()}
    assert found == {k: 0 for k in range(301)} | {k: 500 for k in [*range(500, 600), 999]}
