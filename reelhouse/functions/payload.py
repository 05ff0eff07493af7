"""Payload columns: text views and JSON path reads.

Payloads are bytes, normally UTF-8 JSON.  JSON is parsed once per row into a
VARIANT (``try_parse_json``), so several path reads on one payload share the
parse through common-subexpression elimination and stay in generated code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.headers import headers_get

# Envelope paths that read message columns instead of the payload.
ENVELOPE_PATHS = {
    "$.topic": "topic",
    "$.partition": "kafka_partition",
    "$.offset": "kafka_offset",
    "$.timestamp": "kafka_timestamp",
    "$.key": "kafka_key",
    "$.recorded_at": "recorded_at",
}
_HEADER_PATH = re.compile(r"^\$\.headers\[(.+)\]$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_string(value: Column | str = "kafka_value") -> Column:
    """The payload bytes as a string (UTF-8)."""
    return _col(value).cast("string")


def payload_json(value: Column | str = "kafka_value") -> Column:
    """The payload parsed as a VARIANT; null when it is null, not UTF-8 or not JSON as a whole.

    Spark's parser stops after the first value.  Inside brackets, text behind
    it is an error or a second element, unless it closes the brackets itself;
    only payloads that hold three closing brackets in a row need the second
    parse that rules this out.
    """
    text = payload_string(value)
    nested = F.try_parse_json(F.concat(F.lit("[[["), text, F.lit("]]]")))
    alone = F.try_variant_get(nested, "$[0][0][1]", "variant").isNull()
    closed = F.when(text.rlike(r"\]\s*\]\s*\]"), F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()).otherwise(True)
    return F.when(F.is_valid_utf8(_col(value)) & alone & closed, F.try_variant_get(nested, "$[0][0][0]", "variant"))


def as_spelt(text: Column, value: Column | str, path: str) -> Column:
    """The text of a value at a member path, with a number as the payload spells it (``1.50``, not ``1.5``)."""
    member = re.search(r"\.([^.\[\]]+)$", path)
    if not member:
        return text
    spelling = rf'"{re.escape(member[1])}"\s*:\s*(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)'
    equal = F.filter(F.regexp_extract_all(payload_string(value), F.lit(spelling), F.lit(1)),
                     lambda number: number.cast("double") == text.cast("double"))
    return F.when(text.rlike(r"^-?\d+(\.\d+)?(E-?\d+)?$"), F.coalesce(F.get(equal, 0), text)).otherwise(text)


def is_json_object(value: Column | str = "kafka_value") -> Column:
    """True when the payload parses as a JSON object.

    Looks at the first non-blank character next to the (shared) parse, rather
    than deriving the whole document's type.
    """
    text = payload_string(value)
    return F.coalesce(text.rlike(r"^\s*\{") & payload_json(value).isNotNull(), F.lit(False))


def json_text(value: Column | str, path: str) -> Column:
    """Text at a JSON path (``$.a.b``, ``$.a[0].b``) of the payload.

    Strings give their text, numbers and booleans their JSON text, objects and
    arrays their JSON; a missing member, JSON null, a null or unparseable
    payload give null.
    """
    return as_spelt(F.try_variant_get(payload_json(value), path, "string"), value, path)


def json_number(value: Column | str, path: str) -> Column:
    """Double at a JSON path when the value there is a JSON number, else null."""
    v = F.try_variant_get(payload_json(value), path, "variant")
    kind = F.schema_of_variant(v)
    is_number = kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(v, "$", "double"))


def json_kind(value: Column | str, path: str) -> Column:
    """Variant type name at a path (``OBJECT<...>``, ``STRING``, ``BIGINT``, ``VOID``...)."""
    return F.schema_of_variant(F.try_variant_get(payload_json(value), path, "variant"))


def field(path: str, value: Column | str = "kafka_value", headers: Column | str = "headers") -> Column:
    """Resolve a field path against a message row.

    Envelope paths (``$.topic``, ``$.partition``, ``$.offset``, ``$.timestamp``,
    ``$.key``, ``$.recorded_at``) read the message columns, ``$.headers[k]``
    the first header ``k``, ``$.value.x`` and any other ``$.x`` the payload.
    """
    if path in ENVELOPE_PATHS:
        return F.col(ENVELOPE_PATHS[path])
    m = _HEADER_PATH.match(path)
    if m:
        return headers_get(headers, m.group(1))
    if path.startswith("$.value."):
        path = "$." + path[len("$.value."):]
    return json_text(value, path)


def base64_text(value: Column | str) -> Column:
    """Standard base64 with padding on one line (Spark may chunk it MIME-style)."""
    return F.regexp_replace(F.base64(_col(value)), "[\\r\\n]", "")


def value_text(value: Column | str = "kafka_value") -> Column:
    """Payload as UTF-8 text when it is valid UTF-8, else standard base64."""
    v = _col(value)
    return F.when(F.is_valid_utf8(v), v.cast("string")).otherwise(base64_text(v))


def value_encoding(value: Column | str = "kafka_value") -> Column:
    """'utf8' or 'base64' matching :func:`value_text`; null for a null payload."""
    v = _col(value)
    return F.when(v.isNull(), F.lit(None)).when(F.is_valid_utf8(v), F.lit("utf8")).otherwise(F.lit("base64"))


def base64url(value: Column | str = "kafka_value") -> Column:
    """URL-safe base64 without padding (export form of a payload)."""
    b = base64_text(value)
    return F.regexp_replace(F.translate(b, "+/", "-_"), "=+$", "")


def members(value: Column | str, kind: str) -> Column:
    """The members of an object payload in their order, as ``map<string,kind>``; the last of a repeated member counts."""
    read = F.from_json(F.when(is_json_object(value), payload_string(value)), f"map<string,{kind}>")
    return F.map_from_entries(F.map_entries(read))


def top_level_map(value: Column | str = "kafka_value") -> Column:
    """Top-level members of an object payload as ``map<string,string>``.

    String members give their text, other members their JSON text; a payload
    that is not an object gives null.
    """
    return members(value, "string")


def event_name(type_field: str | None = None) -> Column:
    """Event label for sequence work: message_type, else a payload field, else topic."""
    parts = [F.col("message_type")]
    if type_field:
        parts.append(json_text("kafka_value", "$." + type_field))
    parts.append(F.col("topic"))
    return F.coalesce(*parts)
