"""The post table on storage: written partitioned by platform, read back typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postlens.operators.labels import POST_TABLE_COLUMNS

_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType()}

POST_TABLE_SCHEMA = T.StructType(
    [T.StructField(n, _TYPES[t], n not in ("feed", "rec_no")) for n, t in POST_TABLE_COLUMNS]
)


def write_post_table(posts: DataFrame, path: str) -> str:
    """Write the post table as Parquet partitioned by platform; returns ``path``.

    Partitioning by platform lets per-platform readers prune whole folders.
    """
    posts.write.mode("errorifexists").partitionBy("platform").parquet(path)
    return path


def read_post_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a written post table with its declared schema, columns in order."""
    df = spark.read.schema(POST_TABLE_SCHEMA).parquet(path)
    return df.select(*[n for n, _ in POST_TABLE_COLUMNS])
