"""Posts that repeat each other, and a train/test split that keeps them on one side."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.ranking import materialise, running_totals
from postlens.operators.sampling import hash_order
from postlens.sources.feeds import FEED_OF_TABLE

PLATFORM_OF_FEED = {"youtube_trending": "youtube"}


def _unit(table: str, columns: list[str]) -> Column:
    """What all repeats of a post share: its video, or else all cells as exported."""
    feed = FEED_OF_TABLE[table]
    if "video_id" in columns:
        platform = F.lit(PLATFORM_OF_FEED.get(feed, feed))
        own = F.concat_ws(":", F.lit("post"), F.lit(feed), F.col("rec_no").cast("string"))
        return F.when(F.col("video_id").isNull(), own).otherwise(F.concat_ws(":", F.lit("video"), platform, "video_id"))
    # Null cells are written out, so they equal only each other.
    cells = F.to_json(F.struct(*[c for c in columns if c != "rec_no"]), {"ignoreNullFields": "false"})
    return F.concat_ws(":", F.lit("cells"), F.lit(feed), F.sha2(cells, 256))


def post_units(feeds: dict[str, DataFrame]) -> DataFrame:
    """(feed, rec_no, unit) of every exported row; repeats have the same unit.

    Videos repeat each other by platform and id, across both YouTube feeds; posts of feeds
    without ids when all their cells are equal, nulls included.
    """
    parts = [df.select(F.lit(FEED_OF_TABLE[t]).alias("feed"), "rec_no", _unit(t, df.columns).alias("unit")) for t, df in feeds.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def split_units(posts: DataFrame, test_share: float = 0.2, seed: int = 42, into: str = "by_unit") -> tuple[DataFrame, int]:
    """Add ``into`` ('train' or 'test') so that repeats stay together; also the number of units.

    ceil(test_share n) of the n units are tested: those first in a seeded random order.
    The last of them is read to the Spark driver, so each post finds its side by itself,
    without a join that a much repeated post would slow down.
    """
    units = materialise(posts.select("unit").distinct().withColumn("_h", hash_order(f"units:{seed}", ["unit"])), "units")
    n = units.count()
    quota = math.ceil(test_share * n)
    last = running_totals(units, [], "_h", tiebreak_cols=["unit"]).where(F.col("position") == quota).first() if n else None
    if last is None:
        return posts.withColumn(into, F.lit("train")), n
    order = hash_order(f"units:{seed}", ["unit"])
    tested = (order < last["_h"]) | ((order == last["_h"]) & (F.col("unit") <= last["unit"]))
    return posts.withColumn(into, F.when(tested, "test").otherwise("train")), n


def count_seen_in_training(posts: DataFrame, split: str) -> int:
    """Test posts of the column ``split`` that have a repeat among the training posts."""
    test = F.col(split) == "test"
    sizes = posts.groupBy("unit").agg(F.count_if(test).alias("tested"), F.count_if(~test).alias("trained"))
    return sizes.where("trained > 0").agg(F.coalesce(F.sum("tested"), F.lit(0))).first()[0]
