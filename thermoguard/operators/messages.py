"""Judging, scoring and tagging of JSON reading messages.

A message is one record of a topic: an offset, a partition, a send time and a
payload of UTF-8 JSON. Judging gives each message the first reason that stops
it from being scored:

- ``malformed``: the payload is not a UTF-8 JSON object (bare NaN and
  +/-Infinity count as numbers);
- ``missing_field``: one of the keys temp, out/in or category is absent;
- ``invalid_value``: out/in is not exactly ``In`` or ``Out``, or temp or
  category is null, NaN, infinite, or text that is not a signed decimal number.

Numbers sent as text are scored as their number. Everything here is a column
expression over the message row, so the same code judges a batch table and a
stream, one message at a time, with no state and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoguard.functions.bands import LOCATION_CODES, band_code, location_code
from thermoguard.functions.payload import (
    has_key,
    json_with_key,
    json_with_members,
    payload_map,
    payload_text,
    variant_integer,
    variant_kind,
    variant_number,
    variant_string,
)
from thermoguard.operators.model import LinearModel, is_finite, prediction_text, route_of

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
INVALID_VALUE = "invalid_value"
REASONS = [MALFORMED, MISSING_FIELD, INVALID_VALUE]

REJECT_ROUTE = "reject"
NORMAL_ROUTE = "iot_normal"
ANOMALY_ROUTE = "iot_anormal"
ROUTES = [NORMAL_ROUTE, ANOMALY_ROUTE, REJECT_ROUTE]

# Keys of the three model features in a message payload.
TEMP_KEY = "temp"
LOCATION_KEY = "out/in"
CATEGORY_KEY = "category"
FEATURE_KEYS = [TEMP_KEY, LOCATION_KEY, CATEGORY_KEY]
PREDICTION_KEY = "prediction"


def decoded_fields(messages: DataFrame) -> DataFrame:
    """Typed reading fields of each message, one row per message.

    ``is_object`` tells whether the payload is a UTF-8 JSON object; when it is
    not, every field is null. Strings are taken only from JSON strings; temp and
    category from JSON numbers or decimal text; label only from an integral
    JSON number.
    """
    m = payload_map(F.col("payload"))
    return messages.select("msg_offset", m.alias("_m")).select(
        "msg_offset",
        F.col("_m").isNotNull().alias("is_object"),
        variant_string(F.col("_m")["id"]).alias("id"),
        variant_number(F.col("_m")[TEMP_KEY]).alias("temp"),
        variant_string(F.col("_m")[LOCATION_KEY]).alias("out_in"),
        variant_number(F.col("_m")[CATEGORY_KEY]).alias("category"),
        variant_integer(F.col("_m")["label"]).alias("label"),
    )


def reject_reason(m: Column, temp: Column, out_in: Column, category: Column) -> Column:
    """The first reason that rejects a message, or null when it can be scored."""
    missing = None
    for key in FEATURE_KEYS:
        absent = ~has_key(m, key)
        missing = absent if missing is None else missing | absent
    invalid = (
        ~F.coalesce(out_in.isin(*LOCATION_CODES), F.lit(False))
        | ~F.coalesce(is_finite(temp), F.lit(False))
        | ~F.coalesce(is_finite(category), F.lit(False))
    )
    return (
        F.when(m.isNull(), F.lit(MALFORMED))
        .when(missing, F.lit(MISSING_FIELD))
        .when(invalid, F.lit(INVALID_VALUE))
    )


def judged(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages with their parsed payload map, features and reject reason.

    Keeps msg_offset, the raw payload and the columns of ``keep``, and adds ``_m`` (the payload map),
    ``temp``, ``out_in``, ``category`` and ``reason``.
    """
    m = payload_map(F.col("payload"))
    step = messages.select("msg_offset", *keep, "payload", m.alias("_m"))
    mm = F.col("_m")
    step = step.select(
        "msg_offset",
        *keep,
        "payload",
        "_m",
        variant_number(mm[TEMP_KEY]).alias("temp"),
        variant_string(mm[LOCATION_KEY]).alias("out_in"),
        variant_number(mm[CATEGORY_KEY]).alias("category"),
    )
    return step.withColumn(
        "reason", reject_reason(mm, F.col("temp"), F.col("out_in"), F.col("category"))
    )


def message_features(df: DataFrame) -> dict[str, Column]:
    return {
        "temp": F.col("temp"),
        "out/in": location_code(F.col("out_in")).cast("double"),
        "category": F.col("category"),
    }


def scored(messages: DataFrame, model: LinearModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """Judged messages with ``predicted``: the model's class, null for rejects."""
    j = judged(messages, keep)
    predicted = F.when(F.col("reason").isNull(), model.predict(message_features(j)))
    return j.withColumn("predicted", predicted)


def routed(messages: DataFrame, model: LinearModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per message: msg_offset, ``keep``, route, reason, prediction, payload.

    Rejects keep their payload as received (decoded as UTF-8 text). Scored
    messages carry the input object with ``prediction`` set to Normal or
    Anomalik, replacing any earlier value, and go to the normal or anomaly route.
    """
    s = scored(messages, model, keep)
    text = prediction_text(F.col("predicted"))
    is_reject = F.col("reason").isNotNull()
    return s.select(
        "msg_offset",
        *keep,
        F.when(is_reject, F.lit(REJECT_ROUTE)).otherwise(route_of(F.col("predicted"))).alias("route"),
        "reason",
        F.when(~is_reject, text).alias("prediction"),
        F.when(is_reject, payload_text(F.col("payload")))
        .otherwise(json_with_key(F.col("payload"), F.col("_m"), PREDICTION_KEY, text))
        .alias("payload"),
    )


def rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot be scored: msg_offset, reason, payload text."""
    j = judged(messages)
    return j.where(F.col("reason").isNotNull()).select(
        "msg_offset", "reason", payload_text(F.col("payload")).alias("payload")
    )


def repaired(messages: DataFrame) -> DataFrame:
    """Rejected messages, with what preparation would have mended set right in their payload.

    ``In`` and ``Out`` get their spelling back, a missing temp becomes 0 (where filled gaps
    sit), and a missing or unusable category becomes the band of the temp. Messages that
    can be scored as they are, are left out.
    """
    j = judged(messages).where(F.col("reason").isNotNull())
    m = F.col("_m")
    plain = F.trim(F.translate("out_in", "INOUT", "inout"))
    location = F.when(plain == "in", F.lit("In")).when(plain == "out", F.lit("Out"))
    kind = F.coalesce(variant_kind(m[TEMP_KEY]), F.lit("VOID"))
    gap = (kind == "VOID") | ((kind != "STRING") & F.coalesce(F.isnan("temp"), F.lit(False)))
    temp = F.when(gap, F.lit(0.0)).otherwise(F.col("temp"))
    unusable = ~F.coalesce(is_finite(F.col("category")), F.lit(False))
    band = F.when(unusable & F.coalesce(is_finite(temp), F.lit(False)), band_code(temp))
    mended = {
        LOCATION_KEY: F.concat(F.lit('"'), location, F.lit('"')),
        TEMP_KEY: F.when(gap, F.lit("0.0")),
        CATEGORY_KEY: band.cast("string"),
    }
    payload = F.when(m.isNull(), F.col("payload")).otherwise(json_with_members(F.col("payload"), m, mended).cast("binary"))
    return j.select("msg_offset", payload.alias("payload"))
