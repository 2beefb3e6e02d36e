"""Plain SQL (DuckDB dialect) statements of what the request-validation jobs return."""

from __future__ import annotations

_FIELDS = [
    ("platform", "text"), ("post_type", "text"), ("post_hour", "hour"), ("post_weekday", "day"),
    ("has_media", "flag"), ("is_video", "flag"), ("is_paid", "flag"),
    ("caption_length", "count"), ("hashtag_count", "count"), ("follower_count", "count"),
]
_OUT_TYPES = {"text": "VARCHAR", "hour": "INTEGER", "day": "INTEGER", "flag": "INTEGER", "count": "BIGINT"}


def _checks(name: str, kind: str) -> tuple[str, str]:
    t = f"json_type(body, '$.{name}')"
    missing = f"({t} IS NULL OR {t} = 'NULL')"
    if kind == "text":
        typed = f"({t} = 'VARCHAR')"
        value = f"json_extract_string(body, '$.{name}')"
        rng = "TRUE"
    else:
        typed = f"({t} IN ('BIGINT', 'UBIGINT'))"
        value = f"TRY_CAST(json_extract_string(body, '$.{name}') AS HUGEINT)"
        rng = {
            "hour": f"{value} BETWEEN 0 AND 23",
            "day": f"{value} BETWEEN 1 AND 7",
            "flag": f"{value} IN (0, 1)",
            "count": f"{value} BETWEEN 0 AND 9223372036854775807",
        }[kind]
    code = (
        f"CASE WHEN {missing} THEN 'missing:{name}' WHEN NOT {typed} THEN 'type:{name}' "
        f"WHEN NOT ({rng}) THEN 'range:{name}' END"
    )
    out = f"CASE WHEN NOT {missing} AND {typed} AND ({rng}) THEN CAST({value} AS {_OUT_TYPES[kind]}) END"
    return code, out


_CODES = ", ".join(_checks(n, k)[0] for n, k in _FIELDS)
_VALUES = ", ".join(f"CASE WHEN is_obj THEN {_checks(n, k)[1]} END AS {n}" for n, k in _FIELDS)

VALIDATED_CTE = f"""
WITH raw AS (
  SELECT request_id, received_at,
    CASE WHEN json_valid(body) THEN body END AS jbody
  FROM score_requests
),
src AS (
  SELECT request_id, received_at, CASE WHEN json_type(jbody) = 'OBJECT' THEN jbody END AS body,
    coalesce(json_type(jbody) = 'OBJECT', FALSE) AS is_obj
  FROM raw
),
checked AS (
  SELECT request_id, received_at, is_obj,
    CASE WHEN is_obj THEN list_filter([{_CODES}], lambda x: x IS NOT NULL) ELSE ['malformed'] END AS errors,
    {_VALUES}
  FROM src
),
validated AS (
  SELECT request_id, received_at, len(errors) = 0 AS valid, errors,
    platform, post_type, post_hour, post_weekday, has_media, is_video, is_paid,
    caption_length, hashtag_count, follower_count,
    CASE WHEN post_weekday IS NULL THEN NULL WHEN post_weekday IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN post_hour IS NULL THEN NULL
         WHEN post_hour IN (8, 9, 10, 12, 13, 14, 18, 19, 20, 21, 22) THEN 1 ELSE 0 END AS is_peak_hour
  FROM checked
)
"""

VALIDATE_REQUESTS_SQL = VALIDATED_CTE + "SELECT * FROM validated"

REQUEST_ERROR_COUNTS_SQL = VALIDATED_CTE + """
SELECT error, count(*)::BIGINT AS n_rows, count(DISTINCT request_id)::BIGINT AS n_requests
FROM (
  SELECT request_id, unnest(CASE WHEN len(errors) = 0 THEN ['valid'] ELSE errors END) AS error
  FROM validated
) GROUP BY error
"""

REQUESTS_SQL = {
    "validate_requests": VALIDATE_REQUESTS_SQL,
    "request_error_counts": REQUEST_ERROR_COUNTS_SQL,
}
