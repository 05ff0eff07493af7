"""Masking of ids wherever they stand: in keys, header values and nested payloads.

The ids may be too many to send to every task, so the texts of each message
are taken out and joined with them.  A message then carries the few ids that
it really holds, and is rewritten with those alone.
"""

from __future__ import annotations

import json
import re
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators import mergepatch as mp

# A JSON string with what follows it, if it is the name of a member.
_STRING = re.compile(r'"(?:[^"\\]|\\.)*"(\s*:)?')
_HALF = re.compile("[\ud800-\udfff]")


def _text(value) -> str | None:
    """The payload as text, if it is UTF-8 and JSON."""
    return bytes(value).decode() if mp.parses(value) else None


@F.pandas_udf(T.ArrayType(T.StringType()))
def _strings(values: pd.Series) -> pd.Series:
    """All different string values in each JSON payload, at any depth; null if it is no JSON."""
    def found(value) -> list[str] | None:
        text = _text(value)
        if text is None:
            return None
        strings = {json.loads(m[0], strict=False) for m in _STRING.finditer(text) if not m[1]}
        # Half a surrogate pair is no text, and no id.
        return [s for s in strings if not _HALF.search(s)]

    return values.map(found)


def _masked_payload(prefix: str, salt: str):
    @F.pandas_udf("string")
    def rewrite(values: pd.Series, ids: pd.Series) -> pd.Series:
        def masked(value, held) -> str | None:
            text = _text(value)
            if text is None or held is None or not len(held):
                return text
            masks = {i: f'"{prefix}{sha256((salt + i).encode()).hexdigest()}"' for i in held}
            return _STRING.sub(lambda m: m[0] if m[1] else masks.get(json.loads(m[0], strict=False), m[0]), text)

        return pd.Series([masked(v, h) for v, h in zip(values, ids, strict=True)], dtype=object)

    return rewrite


def mask_ids(messages: DataFrame, ids: DataFrame, prefix: str, salt: str) -> DataFrame:
    """The messages with every text that is one of the ``ids`` (column ``id``) replaced by its mask.

    A mask is ``prefix`` and the lower-case hex SHA-256 of ``salt`` and the id,
    so it is the same everywhere.  Masked are ``kafka_key``, the values in
    ``headers`` and the string values in the JSON payload; an id inside a
    longer text stays.  ``value`` is the payload's text, null if it is no JSON,
    in which case ``unreadable`` says so unless there is no payload.  All else
    in the payload keeps its spelling.
    """
    # Equal messages share a hash, and so may others: they only learn of ids that they don't hold.
    parts = messages.withColumn("_hash", F.xxhash64("kafka_key", "headers", "kafka_value"))
    texts = F.array_distinct(F.concat(
        F.array("kafka_key"), F.coalesce("headers.value", F.array().cast("array<string>")),
        F.coalesce(_strings("kafka_value"), F.array().cast("array<string>"))))
    held = parts.select("_hash", F.explode(texts).alias("id")).where("id is not null").distinct().join(
        ids.where("id is not null").distinct(), "id").groupBy("_hash").agg(F.collect_set("id").alias("_ids"))

    def masked(text: Column) -> Column:
        return F.when(F.array_contains("_ids", text), F.concat(F.lit(prefix), F.sha2(F.concat(F.lit(salt), text), 256))).otherwise(text)

    headers = F.transform("headers", lambda h: F.struct(h["key"].alias("key"), masked(h["value"]).alias("value")))
    value = _masked_payload(prefix, salt)("kafka_value", "_ids")
    return parts.join(held, "_hash", "left").withColumn("value", value).select(
        *[{"kafka_key": masked(F.col("kafka_key")), "headers": headers}.get(c, F.col(c)).alias(c) for c in messages.columns if c != "kafka_value"],
        "value", (F.col("value").isNull() & F.col("kafka_value").isNotNull()).alias("unreadable"))
