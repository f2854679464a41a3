"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from ledgerworks.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, low string"


def by_comparison(rows: list[tuple], scale: int = 256) -> list[tuple]:
    """Every anchor against every row."""
    known = {(i, label, tuple(math.floor(x * scale) for x in v)) for i, v, label, *_ in rows
             if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor in (r for r in known if r[0] % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(anchor[2], r[2])), r[0], r[1]) for r in known if r != anchor)
        for minus, positive, _ in [s for s in scores if s[2] == anchor[1]][:5]:
            fitting = [s for s in scores if s[2] != anchor[1] and 80 * -minus <= 100 * -s[0] <= 100 * -minus]
            out += [(anchor[0], positive, k + 1, s[1], -minus, -s[0]) for k, s in enumerate(fitting[:5])]
    return sorted(out)


def clustered(count: int, dim: int, seed: int) -> list[tuple]:
    """Made-up vectors around a few centres, many of them equal."""
    rnd = random.Random(seed)
    centres = [[rnd.gauss(0, 1) for _ in range(dim)] for _ in range(6)]
    rows = []
    for k in range(count):
        centre = rnd.choice(centres)
        spread = rnd.choice([0, 0.05, 0.3])
        rows.append((k, [x + rnd.gauss(0, spread) if spread else x for x in centre], rnd.randrange(4), "x"))
    return rows


def single(x: float) -> float:
    """``x`` in single precision."""
    return struct.unpack("f", struct.pack("f", x))[0]


@pytest.mark.parametrize("sizes", [{"splits": 4, "tree_rows": 40, "leaf_rows": 8}, {}])
def test_results_equal_a_full_comparison(spark, sizes):
    rows = clustered(500, 5, 2)
    rows += [rows[10], rows[20], (30, rows[7][1], 2, None), (1000, [1.0, 2.0], 1, None), (1001, [], 1, None), (1010, [0.0] * 5, 3, None),
             (None, [1.0] * 5, 1, None), (1020, None, 1, None), (1030, [1.0] * 5, None, None), (1040, [1.0, None, 1.0, 1.0, 1.0], 1, None),
             (1050, [float("nan")] * 5, 1, None), (1060, [float("inf")] * 5, 1, None), (1070, [9.0] * 5, 99, None), (-10, [1.0] * 5, 1, None)]
    stored = [(i, v and [x if x is None else single(x) for x in v], label, s) for i, v, label, s in rows]
    got = hard_negatives(spark.createDataFrame(stored, SCHEMA), F.col("vec_id") % 10 == 0, **sizes)
    assert sorted(map(tuple, got.collect())) == by_comparison(stored)


def test_no_rows_and_very_large_components(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0
    rows = [(k, [1e5 * (k % 7 + 1), 1.5e5], k % 2, None) for k in range(40)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == by_comparison(rows)
