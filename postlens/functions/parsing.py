"""Column expressions that read the text cells of raw platform exports.

Every function returns a ``Column`` built from Spark's own functions, so the
parsing runs inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point (or a point
# and digits), optional exponent.  No thousands separators.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_LEADING_INTEGER = r"^([+-]?[0-9]+)"

# Cell texts that exports use for "no value".
NULL_TOKENS = ["", "NA", "N/A", "n/a", "null", "NULL", "nan", "NaN", "None"]

# Hours that count as peak posting time: 8-10, 12-14 and 18-22 inclusive.
PEAK_HOURS = [8, 9, 10, 12, 13, 14, 18, 19, 20, 21, 22]

# Weekday numbers the Facebook export treats as weekend (0 included).
FACEBOOK_WEEKEND_DAYS = [0, 6, 7]

# ISO-8601 instant: date, 'T', time with optional fraction, then Z or +hh:mm.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)



def trimmed(c: Column) -> Column:
    """The cell with leading and trailing white space removed."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _plain_integer(c: Column) -> Column:
    """The cell as a BIGINT when it is written as a plain integer, else null.

    Spark's string-to-integer cast accepts an optional sign and digits with
    surrounding white space, and rejects fractions, exponents, separators
    and out-of-range values, which is exactly the integer case of
    ``parse_int``.
    """
    return c.try_cast("long")


def parse_int(c: Column, default: int | None = 0) -> Column:
    """Read a text cell as a whole number, truncating toward zero.

    Missing cells, null tokens, anything that is not a decimal number, and
    values outside BIGINT give ``default`` (``None`` keeps them null).  Plain
    integers are cast directly so values above 2**53 stay exact; decimals
    keep their integer digits; exponent forms are read as exact decimals.
    """
    t = trimmed(c)
    plain = t.rlike(_PLAIN_DECIMAL)
    integer_digits = F.regexp_extract(t, _LEADING_INTEGER, 1)
    from_plain = F.when(integer_digits == "", F.lit(0).cast("long")).otherwise(
        integer_digits.try_cast("long")
    )
    from_exponent = t.try_cast("decimal(38,18)").try_cast("long")
    slow = F.when(t.rlike(DECIMAL_PATTERN), F.when(plain, from_plain).otherwise(from_exponent))
    # Most cells are plain integers: a direct cast reads them without any
    # pattern matching, and only the rest take the slow path.
    value = F.coalesce(_plain_integer(c), slow)
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast("long"))


def parse_small_int(c: Column, default: int) -> Column:
    """As ``parse_int`` for INT columns: values outside INT give ``default`` too."""
    return F.coalesce(parse_int(c, None).try_cast("int"), F.lit(default))


def cell_kind(c: Column) -> Column:
    """Classify a numeric text cell as 'missing', 'numeric' or 'unparseable'."""
    t = trimmed(c)
    return (
        F.when(c.isNull() | t.isin(*NULL_TOKENS), F.lit("missing"))
        .when(t.rlike(DECIMAL_PATTERN), F.lit("numeric"))
        .otherwise(F.lit("unparseable"))
    )


def peak_hour_flag(hour: Column) -> Column:
    """1 for hours 8-10, 12-14 and 18-22; 0 otherwise, including null."""
    return F.when(hour.isin(*PEAK_HOURS), 1).otherwise(0)


def weekend_flag(weekday: Column, days: list[int] | None = None) -> Column:
    """1 when the weekday number is one of ``days`` (default 0, 6, 7)."""
    return F.when(weekday.isin(*(days or FACEBOOK_WEEKEND_DAYS)), 1).otherwise(0)


def content_type_exact(c: Column) -> Column:
    """Exact-match content type: (post_type, has_media, is_video).

    Photo -> (Photo, 1, 0), Video -> (Video, 1, 1), Link -> (Link, 0, 0), and
    anything else, null included, -> (Text, 0, 0).  Case and spaces matter.
    """
    def triple(name: str, media: int, video: int) -> Column:
        return F.struct(
            F.lit(name).alias("post_type"),
            F.lit(media).alias("has_media"),
            F.lit(video).alias("is_video"),
        )

    return (
        F.when(c == "Photo", triple("Photo", 1, 0))
        .when(c == "Video", triple("Video", 1, 1))
        .when(c == "Link", triple("Link", 0, 0))
        .otherwise(triple("Text", 0, 0))
    )


def content_type_keywords(c: Column) -> Column:
    """Keyword content type, case-insensitive, first match wins.

    'video' -> (Video, 1, 1); 'photo' or 'image' -> (Photo, 1, 0); anything
    else or null -> (Text, 0, 0).
    """
    low = F.lower(c)

    def triple(name: str, media: int, video: int) -> Column:
        return F.struct(
            F.lit(name).alias("post_type"),
            F.lit(media).alias("has_media"),
            F.lit(video).alias("is_video"),
        )

    return (
        F.when(low.contains("video"), triple("Video", 1, 1))
        .when(low.contains("photo") | low.contains("image"), triple("Photo", 1, 0))
        .otherwise(triple("Text", 0, 0))
    )


def business_hours(c: Column) -> Column:
    """True when a time-of-day category names business hours (no 'non')."""
    return c.isNotNull() & ~F.lower(c).contains("non")


def weekend_category(c: Column) -> Column:
    """True when a day category contains 'weekend' (case-insensitive)."""
    return c.isNotNull() & F.lower(c).contains("weekend")


def verified_flag(c: Column) -> Column:
    """1 when the lower-cased cell equals 'verified' exactly (no trimming)."""
    return F.when(F.lower(c) == "verified", 1).otherwise(0)


def iso_instant(c: Column) -> Column:
    """Parse an ISO-8601 instant with 'Z' or an offset; null when malformed."""
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp"))


def utc_time_parts(ts: Column) -> Column:
    """(post_hour, post_weekday, is_weekend, is_peak_hour) of an instant in UTC.

    Computed from epoch seconds so the session time zone plays no part.
    Monday is weekday 1, Sunday 7.  A null instant gives (0, 1, 0, 0).
    """
    secs = F.unix_seconds(ts)
    hour = F.pmod(F.floor(secs / 3600), F.lit(24)).cast("int")
    # 1970-01-01 was a Thursday (weekday 4).
    weekday = (F.pmod(F.floor(secs / 86400) + 3, F.lit(7)) + 1).cast("int")
    return F.struct(
        F.coalesce(hour, F.lit(0)).alias("post_hour"),
        F.coalesce(weekday, F.lit(1)).alias("post_weekday"),
        F.coalesce(F.when(weekday >= 6, 1).otherwise(0), F.lit(0)).alias("is_weekend"),
        F.coalesce(peak_hour_flag(hour), F.lit(0)).alias("is_peak_hour"),
    )


def tag_count(c: Column) -> Column:
    """Number of '|'-separated tags, empty pieces included.

    Null, empty or exactly '[none]' gives 0.
    """
    return (
        F.when(c.isNull() | (c == "") | (c == "[none]"), F.lit(0).cast("long"))
        .otherwise(F.size(F.split(c, r"\|", -1)).cast("long"))
    )


def short_date(c: Column) -> Column:
    """A date written yy.dd.mm, years 2000 to 2099; null if there is no such date."""
    return F.when(c.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}\z"), F.try_to_timestamp(c, F.lit("yy.dd.MM")).cast("date"))
