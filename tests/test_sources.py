"""Delimited exports: header matching by name, encodings, folder scans by header group."""

from __future__ import annotations

import os

from postlens.operators.normalise import normalise_facebook, normalise_youtube_trending
from postlens.sources.feeds import read_delimited, read_trending_folder


def _write(path: str, text: str, encoding: str = "utf-8") -> None:
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)


def test_semicolon_export_by_header_name(spark, tmp_path):
    # A small invented Facebook export with reordered and extra columns.
    path = str(tmp_path / "fb.csv")
    _write(path, "Post Hour;Type;like;comment;share;Extra;Paid;Page total likes;Post Weekday;"
                 "Lifetime Post Total Reach\n9;Photo;10;2;1;x;0;1,234;6;500\nabc;Video;3.7;0;0;y;1;100;;7\n")
    df = read_delimited(spark, path, "fb_posts", sep=";")
    rows = sorted(normalise_facebook(df).collect(), key=lambda r: r["post_type"])
    photo, video = rows
    assert photo["post_hour"] == 9 and photo["is_peak_hour"] == 1 and photo["is_weekend"] == 1
    assert photo["follower_count"] == 0 and photo["engagement_score"] == 13
    assert video["post_hour"] == 12 and video["is_peak_hour"] == 0 and video["total_likes"] == 3
    assert video["post_weekday"] == 1 and video["is_weekend"] == 0
    assert df.select("rec_no").distinct().count() == 2


def test_trending_folder_groups_headers_and_skips(spark, tmp_path):
    folder = tmp_path / "trending"
    os.makedirs(folder)
    # Invented country files: one normal, one with reordered columns, one without views.
    head = "video_id,publish_time,tags,views,likes,comment_count,title\n"
    _write(str(folder / "USvideos.csv"), head + 'a1,2024-01-06T19:00:00.000Z,"""x""|""y""",100,5,1,Caf\xe9\n',
           "latin-1")
    _write(str(folder / "CAvideos.csv"), "likes,views,video_id,comment_count,publish_time,tags\n"
                                         "7,200,b2,3,2024-01-07T23:30:00-05:00,[none]\n", "latin-1")
    _write(str(folder / "BRvideos.csv"), "video_id,publish_time,tags,likes,comment_count\nc3,x,,1,1\n", "latin-1")
    _write(str(folder / "notes.csv"), "note\nnot a list\n", "latin-1")
    rows, report = read_trending_folder(spark, str(folder))
    status = {r["src_file"]: r["status"] for r in report.collect()}
    assert status == {"USvideos.csv": "read", "CAvideos.csv": "read", "BRvideos.csv": "skipped",
                      "notes.csv": "ignored"}
    mapped = {r["total_views"]: r for r in normalise_youtube_trending(rows).collect()}
    assert set(mapped) == {100, 200}
    assert mapped[100]["hashtag_count"] == 2 and mapped[100]["post_hour"] == 19
    assert mapped[200]["total_likes"] == 7 and mapped[200]["post_hour"] == 4 and mapped[200]["hashtag_count"] == 0


def test_keyless_export_numbers_repeated_rows(spark, tmp_path):
    # Invented rows: the same TikTok row three times and one other row, no record numbers.
    path = str(tmp_path / "tt.csv")
    row = "claim,1,10,text,verified,active,100,5,1,0,2\n"
    _write(path, "claim_status,video_id,video_duration_sec,video_transcription_text,verified_status,"
                 "author_ban_status,video_view_count,video_like_count,video_share_count,"
                 "video_download_count,video_comment_count\n" + row * 3 + row.replace("100", "200"))
    df = read_delimited(spark, path, "tiktok_videos")
    assert df.count() == 4 and df.select("rec_no").distinct().count() == 4
    again = read_delimited(spark, path, "tiktok_videos")
    assert sorted(r["rec_no"] for r in df.collect()) == sorted(r["rec_no"] for r in again.collect())


def test_keys_do_not_depend_on_how_files_are_split(spark, tmp_path):
    # Invented rows: repeated ones, and two that differ only in which cell is empty.
    path = str(tmp_path / "fb.csv")
    _write(path, "type,category,like\n" + "Photo,a,1\n" * 60 + "Photo,,2\n,Photo,2\n" + "Video,b,3\n" * 60)
    size = "spark.sql.files.maxPartitionBytes"
    before, keys = spark.conf.get(size), []
    try:
        for most in ("1m", "200b"):
            spark.conf.set(size, most)
            df = read_delimited(spark, path, "fb_posts", multi_line=False)
            keys.append(sorted((r["rec_no"], r["type"] or "", r["like"]) for r in df.collect()))
    finally:
        spark.conf.set(size, before)
    assert keys[0] == keys[1] and len({k[0] for k in keys[0]}) == len(keys[0]) == 122
