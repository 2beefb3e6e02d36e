"""Scoring requests: validation, scoring with a stored model, and reasons.

A request is one JSON object with ten fields.  Validation lists every
problem of a request (at most one code per field, in field order) and keeps
each field's value only when it passed.  Valid requests are scored with a
tree model that does not use views (unknown before posting), explained with
their own exact Shapley values, and given a one-sentence reason.  Every step
is a column expression or the batch-wise Shapley job, so the same functions
serve batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.parsing import PEAK_HOURS
from postlens.operators.features import NUMERIC, derived_columns
from postlens.operators.trees import Ensemble, margin_expression
from postlens.operators.treeshap import tree_shap_wide
from postlens.session import spread

# Request fields in validation order, with their output types.
REQUEST_FIELDS: list[tuple[str, str]] = [
    ("platform", "string"),
    ("post_type", "string"),
    ("post_hour", "int"),
    ("post_weekday", "int"),
    ("has_media", "int"),
    ("is_video", "int"),
    ("is_paid", "int"),
    ("caption_length", "bigint"),
    ("hashtag_count", "bigint"),
    ("follower_count", "bigint"),
]
TEXT_FIELDS = {"platform", "post_type"}
FLAG_FIELDS = {"has_media", "is_video", "is_paid"}
COUNT_FIELDS = {"caption_length", "hashtag_count", "follower_count"}
# Features a poster can still change; the suggestion picks among these.
CHANGEABLE_FEATURES = [
    "post_hour", "post_weekday", "is_weekend", "is_peak_hour", "has_media", "is_video",
    "is_paid", "caption_length", "hashtag_count", "log_caption_length", "video_x_peak",
    "paid_x_weekend", "media_x_hashtag",
]
STRONG_CONFIDENCE = 0.8

_INTEGER_TEXT = r"^-?[0-9]+$"


def _in_range(name: str, v: Column) -> Column:
    """Whether an integer field's value is allowed; null stands for one too large to hold."""
    if name == "post_hour":
        allowed = (v >= 0) & (v <= 23)
    elif name == "post_weekday":
        allowed = (v >= 1) & (v <= 7)
    elif name in FLAG_FIELDS:
        allowed = v.isin(0, 1)
    else:
        allowed = v >= 0
    return F.coalesce(allowed, F.lit(False))


def _worked_out(rows: DataFrame, keep: list[str], columns: list[Column]) -> DataFrame:
    """The columns ``keep`` and the new ``columns``, each worked out once for a row.

    A later filter on a plain projection would be moved before it, and would then
    repeat a body's parsing for every place that reads a field.
    """
    return rows.select(*keep, F.inline(F.array(F.struct(*columns))))


def validate_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Add ``valid``, ``errors`` and the typed fields; drop the body.

    Codes: 'malformed' (null body, not JSON, or not an object), then per
    field 'missing:F' (absent or null), 'type:F' (text fields must be JSON
    strings, the others JSON integers: "19" and 12.5 fail) and 'range:F'
    (hour 0-23, weekday 1-7, flags 0/1, counts 0..2^63-1).  is_weekend
    (weekday 6 or 7) and is_peak_hour follow from passed fields.
    """
    # The parser stops after the first value.  As the first of two members of an array, a body
    # with anything after its object leaves the array broken or with other members.
    parsed = F.expr(f"try_parse_json(concat('[', `{body}`, ',1]'))")
    whole = F.expr("try_variant_get(_v, '$[1]', 'int') = 1 and variant_get(_v, '$[2]') is null")
    raw = F.from_json(
        F.col(body),
        "struct<" + ", ".join(f"`{n}`: string" for n, _ in REQUEST_FIELDS) + ">",
        {"mode": "PERMISSIVE"},
    )
    keep = [c for c in requests.columns if c != body]
    staged = _worked_out(spread(requests), keep, [parsed.alias("_v"), raw.alias("_raw")])
    staged = _worked_out(staged, [*keep, "_raw"], [F.when(whole, F.expr("variant_get(_v, '$[0]')")).alias("_v")])
    is_object = F.schema_of_variant(F.col("_v")).startswith("OBJECT")
    codes, values = [], {}
    for name, typ in REQUEST_FIELDS:
        field = F.expr(f"variant_get(_v, '$.{name}')")
        vtype = F.schema_of_variant(field)
        missing = field.isNull() | (vtype == "VOID")
        if name in TEXT_FIELDS:
            typed_ok = vtype == "STRING"
            value = F.expr(f"try_variant_get(_v, '$.{name}', 'string')")
            ok = ~missing & typed_ok
            code = F.when(missing, F.lit(f"missing:{name}")).when(~typed_ok, F.lit(f"type:{name}"))
        else:
            typed_ok = (vtype != "STRING") & F.col(f"_raw.`{name}`").rlike(_INTEGER_TEXT)
            value = F.expr(f"try_variant_get(_v, '$.{name}', 'bigint')")
            in_range = _in_range(name, value)
            ok = ~missing & typed_ok & in_range
            code = (
                F.when(missing, F.lit(f"missing:{name}"))
                .when(~typed_ok, F.lit(f"type:{name}"))
                .when(~in_range, F.lit(f"range:{name}"))
            )
        codes.append(F.when(is_object, code))
        values[name] = F.when(is_object & ok, value).cast(typ)
    errors = F.when(
        F.col("_v").isNull() | ~is_object, F.array(F.lit("malformed"))
    ).otherwise(F.array_compact(F.array(*codes)))
    out = _worked_out(staged, keep, [errors.alias("errors"), *[v.alias(n) for n, v in values.items()]])
    hour, day = F.col("post_hour"), F.col("post_weekday")
    return out.select(
        *keep,
        (F.size("errors") == 0).alias("valid"),
        "errors",
        *[n for n, _ in REQUEST_FIELDS],
        F.when(day.isNotNull(), F.when(day.isin(6, 7), 1).otherwise(0)).cast("int").alias("is_weekend"),
        F.when(hour.isNotNull(), F.when(hour.isin(*PEAK_HOURS), 1).otherwise(0)).cast("int").alias("is_peak_hour"),
    )


def request_features(valid: DataFrame) -> DataFrame:
    """Model features of validated requests; views are unknown and set to 0."""
    base = {n: F.col(n) for n, _ in REQUEST_FIELDS}
    base["is_weekend"] = F.col("is_weekend")
    base["is_peak_hour"] = F.col("is_peak_hour")
    base["total_views"] = F.lit(0).cast("bigint")
    derived = derived_columns(base)
    cols = {n: base[n] if n in base else derived[n] for n in NUMERIC}
    return valid.select("*", *[c.alias(f"_f_{n}") for n, c in cols.items()])


def _signed(x: Column) -> Column:
    return F.format_string("%+.2f", F.round(x, 2))


def score_and_explain(valid: DataFrame, ensemble: Ensemble, keys: list[str]) -> DataFrame:
    """Score validated requests with ``ensemble`` and explain each in words.

    Output per row: keys, engagement_class, label, confidence, margin,
    strength, two drivers with their Shapley values, suggest_feature, reason.
    """
    feats = request_features(valid)
    renamed = feats.select(*keys, *[F.col(f"_f_{n}").alias(n) for n in NUMERIC])
    margin = margin_expression(ensemble)
    scored = renamed.withColumn("margin", margin)
    wide = tree_shap_wide(scored, [ensemble], NUMERIC, keys + ["margin"])
    p_high = 1.0 / (1.0 + F.exp(-F.col("margin")))
    high = F.col("margin") > 0
    names = F.array(*[F.lit(n) for n in NUMERIC])
    order = F.array(*[F.lit(i) for i in range(len(NUMERIC))])
    items = F.arrays_zip(names.alias("f"), F.col("shap").alias("s"), order.alias("o"))

    def toward(a: Column, b: Column) -> Column:
        # Larger shap first for HIGH, smaller first for LOW; ties in declared order.
        sa = F.when(high, a["s"]).otherwise(-a["s"])
        sb = F.when(high, b["s"]).otherwise(-b["s"])
        return (
            F.when(sa > sb, F.lit(-1)).when(sa < sb, F.lit(1))
            .when(a["o"] < b["o"], F.lit(-1)).when(a["o"] > b["o"], F.lit(1)).otherwise(F.lit(0))
        )

    drivers = F.array_sort(items, toward)
    changeable = F.filter(items, lambda x: x["f"].isin(*CHANGEABLE_FEATURES) & (x["s"] < 0))

    def most_negative(a: Column, b: Column) -> Column:
        return (
            F.when(a["s"] < b["s"], F.lit(-1)).when(a["s"] > b["s"], F.lit(1))
            .when(a["o"] < b["o"], F.lit(-1)).when(a["o"] > b["o"], F.lit(1)).otherwise(F.lit(0))
        )

    suggestion = F.element_at(F.array_sort(changeable, most_negative), 1)
    out = wide.select(
        *keys,
        "margin",
        F.when(high, 1).otherwise(0).cast("int").alias("engagement_class"),
        F.when(high, "HIGH").otherwise("LOW").alias("label"),
        F.when(high, p_high).otherwise(1.0 - p_high).alias("confidence"),
        F.element_at(drivers, 1)["f"].alias("driver_1"),
        F.element_at(drivers, 1)["s"].alias("driver_1_shap"),
        F.element_at(drivers, 2)["f"].alias("driver_2"),
        F.element_at(drivers, 2)["s"].alias("driver_2_shap"),
        F.when(F.size(changeable) > 0, suggestion["f"]).alias("suggest_feature"),
    )
    strength = F.when(F.col("confidence") >= STRONG_CONFIDENCE, "Strong").otherwise("Moderate")
    advice = F.when(
        F.col("suggest_feature").isNotNull(),
        F.concat(F.lit("; consider changing "), F.col("suggest_feature")),
    ).otherwise(F.lit("; no single change stands out"))
    reason = F.concat(
        strength, F.lit(" "), F.col("label"), F.lit(" engagement expected, mainly from "),
        F.col("driver_1"), F.lit(" ("), _signed(F.col("driver_1_shap")), F.lit(") and "),
        F.col("driver_2"), F.lit(" ("), _signed(F.col("driver_2_shap")), F.lit(")"), advice, F.lit("."),
    )
    return out.withColumn("strength", strength).withColumn("reason", reason)
