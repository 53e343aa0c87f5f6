"""Targets of a mixture against filling up sources step by step, over made-up sizes."""

from __future__ import annotations

import random

import pytest

from dealcast.llm import mixing


def plain_targets(sizes: list[int]) -> list[float]:
    weights = [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sizes))]
    targets, rest, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        level = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if level * weights[i] > 3 * sizes[i]}
        for i in full or open_:
            targets[i] = 3.0 * sizes[i] if full else level * weights[i]
            rest -= targets[i]
        open_ -= full or set(open_)
    return targets


def made_up_sizes() -> list[list[int]]:
    pick = random.Random(2)
    ties = [[50, 20], [40, 16, 100], [50, 20, 10, 50, 20, 10], [5, 2, 1, 1000], [0, 0, 7], [0], [9], [1, 1, 1]]
    return ties + [[pick.choice([0, 1, 10, 100, 1000]) * pick.randint(1, 5) for _ in range(pick.randint(1, 9))] for _ in range(12)]


@pytest.mark.parametrize("sizes", made_up_sizes())
def test_targets_fill_up(spark, sizes):
    rows = [(f"s{i:02}", size) for i, size in enumerate(sizes)]
    found = mixing.source_targets(spark.createDataFrame(rows, "source string, size long"), (5, 2, 1), 1.0, 3)
    assert [r.target for r in found.orderBy("source_no").collect()] == pytest.approx(plain_targets(sizes))
