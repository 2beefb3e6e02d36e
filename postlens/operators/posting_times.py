"""When to post: the weekday and hour with the largest chance of HIGH engagement.

A request has 168 possible slots, but a tree that asks neither for the time nor for
anything made from it gives the same answer in all of them.  Such trees are evaluated
once for each request.  The others see the slots only through their thresholds, so slots
between the same thresholds count as one.  Everything is one projection over a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.parsing import PEAK_HOURS
from postlens.operators.features import NUMERIC
from postlens.operators.requests import request_features
from postlens.operators.trees import Ensemble, Tree, tree_sql

# Features that follow the slot.
SLOT_FEATURES = ["post_weekday", "post_hour", "is_weekend", "is_peak_hour", "video_x_peak", "paid_x_weekend"]
EQUAL_MARGINS = 1e-9


def distinct_slots(trees: list[Tree]) -> list[tuple[int, int]]:
    """The first (weekday, hour) of each group of slots that no tree can tell apart."""
    cuts: dict[str, set[float]] = {"post_weekday": set(), "post_hour": set()}
    for tree in trees:
        for node in tree.nodes.values():
            if node.feature in cuts and node.threshold is not None:
                cuts[node.feature].add(node.threshold)

    def firsts(values: range, name: str, special: set[int]) -> list[int]:
        seen: dict[tuple, int] = {}
        for v in values:
            seen.setdefault((v in special, *(v <= c for c in sorted(cuts[name]))), v)
        return list(seen.values())

    return [(day, hour) for day in firsts(range(1, 8), "post_weekday", {6, 7}) for hour in firsts(range(24), "post_hour", set(PEAK_HOURS))]


def plan_times(valid: DataFrame, model: Ensemble, keys: list[str]) -> DataFrame:
    """For each validated request the slot as sent, the best slot, and P(HIGH) in both.

    The best slot has the largest margin.  Margins less than 1e-9 apart are equal; among
    equals the slot as sent wins, then the lowest weekday, then the lowest hour.
    """
    moving = [t for t in model.trees if t.features() & set(SLOT_FEATURES)]
    fixed = [t for t in model.trees if t not in moving]

    def total(trees: list[Tree], name_of) -> str:
        return " + ".join(f"({tree_sql(t, name_of)})" for t in trees) or "0D"

    def slot(day, hour, weekend, peak):
        return F.struct(day.cast("int").alias("post_weekday"), hour.cast("int").alias("post_hour"), weekend.cast("int").alias("is_weekend"),
                        peak.cast("int").alias("is_peak_hour"), (F.col("_f_is_video") * peak).cast("int").alias("video_x_peak"),
                        (F.col("_f_is_paid") * weekend).cast("int").alias("paid_x_weekend"))

    slots = [slot(F.lit(d), F.lit(h), F.lit(int(d > 5)), F.lit(int(h in PEAK_HOURS))) for d, h in distinct_slots(moving)]
    sent = slot(*(F.col(f"_f_{n}") for n in SLOT_FEATURES[:4]))
    rows = request_features(valid).select(*keys, *[f"_f_{n}" for n in NUMERIC])
    rows = rows.select(*keys, F.array(sent, *slots).alias("slots"), F.expr(total(fixed, lambda f: f"_f_{f}")).alias("fixed"), *[f"_f_{n}" for n in NUMERIC])
    by_slot = total(moving, lambda f: f"s`.`{f}" if f in SLOT_FEATURES else f"_f_{f}")
    rows = rows.withColumn("margins", F.expr(f"transform(slots, s -> fixed + ({by_slot}))"))
    rows = rows.withColumn("largest", F.array_max("margins"))
    # The slot as sent comes first, the others by weekday and hour.
    best = F.array_position(F.transform("margins", lambda m: m > F.col("largest") - EQUAL_MARGINS), True).cast("int")
    rows = rows.withColumn("best", best)

    def chance(margin):
        return 1.0 / (1.0 + F.exp(-margin))

    first, chosen = F.element_at("slots", 1), F.element_at("slots", F.col("best"))
    return rows.select(
        *keys, first["post_weekday"].alias("post_weekday"), first["post_hour"].alias("post_hour"),
        chance(F.element_at("margins", 1)).alias("p_high"), chosen["post_weekday"].alias("best_weekday"),
        chosen["post_hour"].alias("best_hour"), chance(F.element_at("margins", F.col("best"))).alias("best_p_high"))
