"""Typed fields from JSON message payloads.

A payload is decoded as UTF-8 and parsed once into ``map<string, variant>``,
which keeps every key (nested values included) and tells a JSON string from a
JSON number. Anything that is not exactly one JSON object parses to null. Bare
``NaN`` and ``Infinity`` tokens are read as numbers. Of a repeated key the last
value counts. Spark's parser takes integers of up to 1000 digits and 1000 levels of
nesting; objects beyond that count as malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that counts as a number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
PAYLOAD_LIST_TYPE = "array<map<string,variant>>"
END_KEY = "#end"
JSON_OPTIONS = {"allowSingleQuotes": "false"}
STRING_LITERAL = r'(?s)"(?:[^"\\]|\\.)*+"'


def payload_text(payload: Column) -> Column:
    """The payload bytes as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def payload_map(payload: Column) -> Column:
    """The payload as a key-to-variant map; null unless it is a UTF-8 JSON object.

    The parser stops after the first value of a text, so the payload is read as the
    first of two list items; anything after the object then breaks the list. A payload
    that closes the list itself breaks an object that it is the value of.
    """
    raw = payload.cast("string")
    closed = F.concat(F.lit("["), raw, F.lit(f',{{"{END_KEY}":0}}]'))
    items = F.from_json(closed, PAYLOAD_LIST_TYPE, JSON_OPTIONS)
    alone = (F.size(items) == 2) & (F.map_keys(F.get(items, F.lit(1))) == F.array(F.lit(END_KEY)))
    member = F.from_json(F.concat(F.lit('{"value":'), raw, F.lit(f',"{END_KEY}":0}}')), f"`{END_KEY}` int", JSON_OPTIONS)
    # The parser also reads the token INF, which isn't JSON.
    other_token = raw.contains("INF") & F.regexp_replace(raw, STRING_LITERAL, "").contains("INF")
    valid = F.is_valid_utf8(raw) & alone & F.coalesce(member[END_KEY] == 0, F.lit(False)) & ~other_token
    return F.when(valid, _last_of_each_key(F.get(items, F.lit(0))))


def _last_of_each_key(m: Column) -> Column:
    keys = F.map_keys(m)
    last = F.filter(
        F.map_entries(m), lambda e, i: ~F.exists(F.slice(keys, i + 2, F.size(keys)), lambda k: k == e["key"])
    )
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), F.map_from_entries(last)).otherwise(m)


def variant_kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def variant_string(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(variant_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def variant_number(v: Column) -> Column:
    """A double from a JSON number, or from a string that is a decimal number."""
    kind = variant_kind(v)
    text = F.try_variant_get(v, "$", "string")
    return F.when(
        kind == "STRING", F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
    ).when(kind.rlike(NUMERIC_VARIANT), F.try_variant_get(v, "$", "double"))


def variant_integer(v: Column) -> Column:
    """The integer value of a JSON number that is integral, else null."""
    kind = variant_kind(v)
    x = F.try_variant_get(v, "$", "double")
    whole = kind.rlike(NUMERIC_VARIANT) & (x == F.floor(x)) & (F.abs(x) < F.lit(2.0**31))
    return F.when(whole, x.cast("int"))


def has_key(m: Column, key: str) -> Column:
    return F.map_contains_key(m, F.lit(key))


def json_with_key(payload: Column, m: Column, key: str, value: Column) -> Column:
    """The JSON object with ``key`` set to the string ``value``, replacing any old one.

    ``m`` is the payload's map. An object without the key is kept as it was written.
    """
    member = F.concat(F.lit('"'), value, F.lit('"'))
    written = F.regexp_replace(payload_text(payload), r"\}\s*\z", "")
    added = F.concat(written, F.when(F.size(m) > 0, ",").otherwise(""), F.lit(f'"{key}":'), member, F.lit("}"))
    return F.when(has_key(m, key), json_with_members(payload, m, {key: member})).otherwise(added)


def json_with_members(payload: Column, m: Column, members: dict[str, Column]) -> Column:
    """The JSON object with each of ``members`` (JSON texts by key) that isn't null set.

    ``m`` is the payload's map. All other values are kept, but for the spelling of fractions
    and of NaN inside lists and objects.
    """
    texts = _last_of_each_key(F.from_json(payload.cast("string"), "map<string,string>", JSON_OPTIONS))

    def member(name: Column) -> Column:
        text = F.to_json(F.create_map(name, F.coalesce(texts[name], F.lit(""))))
        bare = F.concat(F.regexp_extract(F.to_json(F.create_map(name, F.lit(""))), r'(?s)^\{(.*)""\}$', 1), F.coalesce(_unquoted(texts[name]), F.lit("null")))
        return F.when(variant_kind(m[name]) == "STRING", F.regexp_extract(text, r"(?s)^\{(.*)\}$", 1)).otherwise(bare)

    names = F.array_compact(F.array(*[F.when(v.isNotNull(), F.lit(k)) for k, v in members.items()]))
    new = F.array_compact(F.array(*[F.concat(F.lit(f'"{k}":'), v) for k, v in members.items()]))
    others = F.transform(F.array_except(F.map_keys(m), names), member)
    return F.concat(F.lit("{"), F.array_join(F.concat(others, new), ","), F.lit("}"))


def _unquoted(text: Column) -> Column:
    """A number that isn't finite, as a bare token; any other text as it is."""
    return F.regexp_replace(text, r'^"(NaN|-?Infinity)"\z', "$1")
