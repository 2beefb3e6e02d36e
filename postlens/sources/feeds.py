"""Readers for the raw platform exports.

Each feed is declared as a text schema: every export cell is a nullable
string, exactly as the platform wrote it, plus the record number the loader
attached.  Reading by the declared schema prunes the scan to those columns;
any other columns in the files are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _text_schema(*names: str, typed: dict[str, T.DataType] | None = None) -> T.StructType:
    typed = typed or {}
    fields = [T.StructField("rec_no", T.LongType(), False)]
    fields += [T.StructField(n, typed.get(n, T.StringType()), True) for n in names]
    return T.StructType(fields)


FEED_SCHEMAS: dict[str, T.StructType] = {
    "fb_posts": _text_schema(
        "page_total_likes", "type", "category", "post_month", "post_weekday", "post_hour",
        "paid", "lifetime_post_total_reach", "comment", "like", "share",
    ),
    "tiktok_videos": _text_schema(
        "claim_status", "video_id", "video_duration_sec", "video_transcription_text",
        "verified_status", "author_ban_status", "video_view_count", "video_like_count",
        "video_share_count", "video_download_count", "video_comment_count",
    ),
    "tweets": _text_schema(
        "time", "day", "content_type", "wc", "followers", "like_count", "reply_count",
        "retweet_count", "text",
    ),
    "yt_videos": _text_schema(
        "video_id", "published_at", "channel_title", "title", "category_id", "tags",
        "duration", "view_count", "likes", "comment_count",
    ),
    "yt_trending": _text_schema(
        "src_file", "video_id", "trending_date", "title", "channel_title", "category_id",
        "publish_time", "tags", "views", "likes", "dislikes", "comment_count",
        "comments_disabled", "description",
    ),
}

# The feed name each table carries through the pipeline.
FEED_OF_TABLE = {
    "fb_posts": "facebook",
    "tiktok_videos": "tiktok",
    "tweets": "twitter",
    "yt_videos": "youtube",
    "yt_trending": "youtube_trending",
}

FEED_TABLES = list(FEED_OF_TABLE)

# Identical rows of an export without record numbers that one task writes out at a time.
COPY_BLOCK = 10_000


def read_feed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one feed stored as Parquet, projected to its declared text schema."""
    schema = FEED_SCHEMAS[table]
    return spark.read.schema(schema).parquet(path)


def read_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All five feeds of ``folder`` (``<folder>/<table>.parquet``) by table name."""
    base = folder.rstrip("/")
    return {t: read_feed(spark, f"{base}/{t}.parquet", t) for t in FEED_TABLES}


def _normal_header(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    table: str,
    sep: str = ",",
    encoding: str = "UTF-8",
    keep_path: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read headed delimited exports as text and project them to ``table``'s schema.

    Columns are matched by header name, never by position, so an export with
    reordered or extra columns reads correctly; a declared column the export
    lacks becomes null.  Headers are compared after trimming, lower-casing
    and replacing spaces with underscores (``Post Hour`` -> ``post_hour``).
    ``rec_no`` is taken from the file when present; otherwise it is a hash
    of the file name, the row's cells and its number among identical rows,
    so the same files give the same keys however they are split.  All files
    read together must share one header (see ``read_trending_folder`` for
    mixed folders).  With ``keep_path`` the source file path is kept as
    ``_path``.  Cells may hold line breaks, so one task reads each file; turn
    ``multi_line`` off for exports without them, and large files are split.
    """
    raw = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )
    names = [_normal_header(c) for c in raw.columns]
    renamed = raw.select(
        *[F.col(f"`{c}`").alias(n) for c, n in zip(raw.columns, names)],
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_path").alias("_path"),
    )
    schema = FEED_SCHEMAS[table]
    if "rec_no" in names:
        keyed = renamed.withColumn("rec_no", F.col("rec_no").try_cast("long"))
    else:
        # Identical rows are counted before the shuffle and written out again in blocks,
        # so a row repeated many times is spread over many tasks.
        counted = renamed.groupBy(*renamed.columns).agg(F.count("*").alias("_n"))
        first = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"), F.lit(COPY_BLOCK).cast("long")))
        blocks = counted.withColumn("_first", first)
        # Nulls do not change a hash, so their places are hashed too.
        nulls = F.array(*[F.col(n).isNull() for n in names])
        blocks = blocks.withColumn("_content", F.xxhash64("_file", nulls, *names)).repartition("_content", "_first")
        last = F.least(F.col("_n"), F.col("_first") + (COPY_BLOCK - 1))
        keyed = blocks.withColumn("_copy", F.explode(F.sequence("_first", last))).withColumn(
            "rec_no", F.xxhash64("_content", "_copy"))
    cols = [F.col("rec_no")]
    for field in schema.fields[1:]:
        if field.name == "src_file" and "src_file" not in names:
            cols.append(F.col("_file").alias("src_file"))
        elif field.name in names:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    if keep_path:
        cols.append(F.col("_path"))
    return keyed.select(*cols)


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Entries directly inside ``folder`` (any Hadoop file system).

    An entry is a file or a folder written as one dataset (such as Spark's
    own CSV output); hidden entries (``_`` or ``.`` prefix) are left out.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    names = [str(st.getPath().toString()) for st in fs.listStatus(path)]
    return sorted(n for n in names if not n.rsplit("/", 1)[-1].startswith(("_", ".")))


def read_trending_folder(
    spark: SparkSession, folder: str, suffix: str = "videos.csv", encoding: str = "ISO-8859-1"
) -> tuple[DataFrame, DataFrame]:
    """Read every trending export of a folder; returns (rows, file report).

    Files whose name does not end with ``suffix`` are ignored; a file whose
    header cannot be read or lacks a views column is skipped.  Files are
    grouped by header and each group is one scan, so columns are always
    matched by name.  Fails when no file is readable.  The report has one
    row per file: src_file, status ('read', 'skipped', 'ignored'), reason.
    """
    report, groups = [], {}
    for path in list_files(spark, folder):
        name = path.rsplit("/", 1)[-1]
        if not name.endswith(suffix):
            report.append((name, "ignored", "not a video list"))
            continue
        try:
            header = tuple(_normal_header(c) for c in spark.read.option("header", True)
                           .option("encoding", encoding).csv(path).columns)
        except Exception as exc:
            report.append((name, "skipped", f"unreadable: {type(exc).__name__}"))
            continue
        if "views" not in header:
            report.append((name, "skipped", "no views column"))
            continue
        groups.setdefault(header, []).append(path)
        report.append((name, "read", ""))
    if not groups:
        raise ValueError(f"no readable trending file in {folder}")
    frames = [read_delimited(spark, paths, "yt_trending", ",", encoding, keep_path=True)
              for paths in groups.values()]
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    # The source file is the folder entry a row came from (a file, or a
    # folder of part files written as one export).
    source = F.lit(None).cast("string")
    for paths in groups.values():
        for p in paths:
            name = p.rsplit("/", 1)[-1]
            inside = F.col("_path").endswith("/" + name) | F.col("_path").contains("/" + name + "/")
            source = F.when(inside, F.lit(name)).otherwise(source)
    rows = rows.withColumn("src_file", source).drop("_path")
    files = spark.createDataFrame(report, "src_file string, status string, reason string")
    return rows, files
