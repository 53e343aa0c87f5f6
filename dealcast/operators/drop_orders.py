"""Backtest error of every order in which the model could drop its categories.

A deal is estimated from the finest group that is large enough, and which groups it tries
depends on the order of dropping. All orders choose from the same groups: one for each
subset of the categories. So one cube over the training deals holds every model, an order
is a path through its subsets, and each test deal is compared once with each estimate that
some order gives it, not once an order.
"""

from __future__ import annotations

from itertools import permutations
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.config import BACKTEST_OUTCOMES, HIERARCHY, KEY_COLUMNS, BuildConfig
from dealcast.functions.columns import mean_half_up
from dealcast.operators.backtest import error_columns
from dealcast.operators.dimensions import bounded, dimension_info
from dealcast.operators.scoring import MAX_BROADCAST_SEGMENTS
from dealcast.operators.segments import key_widths, match_key, outcome_specs, scoring_candidates, training_set

SUBSETS = range(2 ** len(HIERARCHY))


def _dropped(subset: int, category: int) -> bool:
    """Whether a subset's number drops a category, counted as ``grouping_id`` does: the first is the highest bit."""
    return bool(subset >> (len(HIERARCHY) - 1 - category) & 1)


def drop_paths() -> list[tuple[str, list[int]]]:
    """Every order of the categories, and the subsets it tries, from all of them to none."""
    bit = {c: 1 << (len(HIERARCHY) - 1 - i) for i, c in enumerate(HIERARCHY)}
    return [
        (" > ".join(order), [sum(bit[c] for c in order[kept:]) for kept in range(len(order), -1, -1)])
        for order in permutations(HIERARCHY)
    ]


def _subset_estimates(train: DataFrame, dims: DataFrame, min_obs: int) -> DataFrame:
    """``_key``, ``subset``, ``OutcomeName`` and ``est`` of every group with at least ``min_obs`` observations."""
    specs = outcome_specs(BACKTEST_OUTCOMES)
    values = [o.value.cast(f"decimal(38,{o.scale})").alias(o.name) for o in specs]
    sums = [f(o.name).alias(f"{o.name}_{n}") for o in specs for n, f in (("sum", F.sum), ("n", F.count))]
    cube = train.select(*KEY_COLUMNS, *values).cube(*KEY_COLUMNS).agg(*sums, F.grouping_id().cast("int").alias("subset"))
    each = F.array(
        *[
            F.struct(
                F.lit(o.name).alias("OutcomeName"),
                mean_half_up(F.col(f"{o.name}_sum"), F.col(f"{o.name}_n"), o.scale).alias("est"),
                F.col(f"{o.name}_n").alias("n"),
            )
            for o in specs
        ]
    )
    key = match_key(key_widths(dims), F.lit(0), [F.col(k) for k in KEY_COLUMNS])
    return cube.select(key.alias("_key"), "subset", F.inline(each)).where((F.col("n") >= min_obs) & (F.col("n") > 0)).drop("n")


def drop_order_search(fact: DataFrame, dims: DataFrame, cfg: BuildConfig) -> DataFrame:
    """Number of backtested deals, MAE, RMSE and bias per ``DropOrder`` and outcome.

    ``DropOrder`` names the categories from the one kept longest to the one dropped first.
    """
    widths = key_widths(dims)
    # Rows that the dimension sizes allow: combinations of categories, each with every subset and outcome.
    most = prod(max(dimension_info(dims).members.get(d, 1), 1) + 1 for d in HIERARCHY) * len(SUBSETS) * len(BACKTEST_OUTCOMES)
    test = scoring_candidates(fact, cfg.windows).where("DatasetType = 'Test'")
    masked = [
        F.struct(F.lit(s).alias("subset"), match_key(widths, F.lit(0), [None if _dropped(s, i) else F.col(k) for i, k in enumerate(KEY_COLUMNS)]).alias("_key"))
        for s in SUBSETS
    ]
    group = match_key(widths, F.lit(0), [F.col(k) for k in KEY_COLUMNS]).alias("group")

    # Per combination of categories, of which the dimensions allow few: the estimate of each subset and each order's choice.
    combinations = test.select(group, *KEY_COLUMNS).distinct().select("group", F.inline(F.array(*masked)))
    estimates = (
        combinations.join(_subset_estimates(training_set(fact, cfg.windows), dims, cfg.min_obs), ["_key", "subset"])
        .groupBy("group", "OutcomeName")
        .agg(F.map_from_entries(F.collect_list(F.struct("subset", "est"))).alias("of_subset"))
    )
    orders = F.array(*[F.struct(F.lit(name).alias("DropOrder"), F.array(*map(F.lit, path)).alias("path")) for name, path in drop_paths()])
    choices = estimates.select("group", "OutcomeName", "of_subset", F.inline(orders)).select(
        "group", "OutcomeName", "DropOrder", "of_subset",
        F.filter("path", lambda s: F.map_contains_key("of_subset", s))[0].alias("subset"),
    )
    used = choices.select("group", "OutcomeName", "subset", F.element_at("of_subset", F.col("subset")).alias("est")).distinct()

    actual = F.array(*[F.struct(F.lit(o.name).alias("OutcomeName"), o.value.cast("decimal(18,6)").alias("actual")) for o in outcome_specs(BACKTEST_OUTCOMES)])
    deals = test.select(group, F.inline(actual)).where("actual is not null")
    errors = (
        deals.join(bounded(used, MAX_BROADCAST_SEGMENTS, most), ["group", "OutcomeName"])
        .select("group", "OutcomeName", "subset", *error_columns(F.col("est"), F.col("actual")))
        .groupBy("group", "OutcomeName", "subset")
        .agg(
            F.count("*").alias("n"),
            *[F.sum(F.col(c).cast("double")).alias(c) for c in ("AbsoluteError", "SquaredError", "Error")],
        )
    )
    total = F.sum("n")
    return (
        choices.join(errors, ["group", "OutcomeName", "subset"])
        .groupBy("DropOrder", "OutcomeName")
        .agg(
            total.cast("bigint").alias("N"),
            (F.sum("AbsoluteError") / total).alias("MAE"),
            F.sqrt(F.sum("SquaredError") / total).alias("RMSE"),
            (F.sum("Error") / total).alias("Bias"),
        )
    )
