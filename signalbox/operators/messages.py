"""Unnesting, routing and flattening of JSON messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalbox.functions.scalars import json_elements, json_exists, text_elements


def unnest_messages(feed: DataFrame, schema: StructType, text: str = "text",
                    keep: Sequence[str] = ("partition", "offset", "rowtime"),
                    objects_only: bool = True, with_keys: bool = False) -> DataFrame:
    """One row per element of each envelope's JSON array.

    Columns: the ``keep`` columns of the envelope, ``pos`` (1-based index of
    the element), ``is_object`` and ``msg`` (the element parsed with
    ``schema``). NULL, empty, truncated or non-array text gives no rows.
    Elements that are not objects still count for positions; with
    ``objects_only`` they are dropped. Each element is parsed once, inside
    the array, before the explode; what concerns the whole envelope is found
    before that, once for all its elements. ``with_keys`` adds the element's
    top-level keys.
    """
    parsed = F.transform(
        "_elements",
        # An object's text starts with its brace; with a space before the brace it can only be a text.
        lambda m, i: F.struct((F.coalesce(m.startswith("{"), F.lit(False)) & ~F.coalesce(F.get("_texts", i), F.lit(False))).alias("is_object"),
                              F.from_json(m, schema).alias("msg"),
                              *([F.json_object_keys(m).alias("keys")] if with_keys else [])))
    out = (feed.select(*keep, json_elements(F.col(text)).alias("_elements"), text_elements(F.col(text)).alias("_texts"))
           .select(*keep, F.posexplode(parsed).alias("_pos", "_m"))
           .select(*keep, (F.col("_pos") + 1).alias("pos"),
                   F.col("_m.is_object").alias("is_object"), F.col("_m.msg").alias("msg"),
                   *([F.col("_m.keys").alias("keys")] if with_keys else [])))
    if objects_only:
        out = out.where(F.col("is_object"))
    return out


def route_messages(messages: DataFrame, msg_type: str | Sequence[str],
                   type_col: str = "msg.header.msg_type") -> DataFrame:
    """Keep messages of one type (or several); others go nowhere."""
    if isinstance(msg_type, str):
        return messages.where(F.col(type_col) == msg_type)
    return messages.where(F.col(type_col).isin(list(msg_type)))


def select_record_kind(lines: DataFrame, kind: str, record: str = "record") -> DataFrame:
    """Keep lines whose parsed record holds ``kind`` and unwrap it as ``kind``."""
    return lines.where(F.col(f"{record}.{kind}").isNotNull()).withColumn(kind, F.col(f"{record}.{kind}"))


def exclude_value(df: DataFrame, column: str, value) -> DataFrame:
    """Drop rows equal to ``value``; like SQL ``<>``, NULL rows are dropped too."""
    return df.where(F.col(column) != F.lit(value))


def project_fields(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Lift nested fields into named, typed top-level columns in one select."""
    return df.select(*[c.alias(name) for name, c in fields.items()])


def flatten_variants(df: DataFrame, spec: dict[str, Sequence[tuple[str, Column]]],
                     defaults: dict[str, Column] | None = None,
                     keep: Sequence[str] = (), keys: str | None = None) -> DataFrame:
    """Flatten a tagged union of nullable wrapper structs.

    ``spec`` maps each output column to ``(wrapper, value)`` pairs, where
    ``wrapper`` names a struct column. The first *present* wrapper wins even
    when its value is NULL, which a ``coalesce`` would get wrong. Without a
    present wrapper the column takes ``defaults[column]`` or NULL. A wrapper
    is present when it is not NULL or, with ``keys``, when that array column
    names it, even if it holds NULL.
    """
    defaults = defaults or {}
    cols = []
    for name, options in spec.items():
        expr = None
        for wrapper, value in options:
            present = json_exists(wrapper)
            if keys:
                present = present | F.array_contains(F.col(keys), wrapper.rpartition(".")[2])
            expr = F.when(present, value) if expr is None else expr.when(present, value)
        fallback = defaults.get(name, F.lit(None).cast("string"))
        expr = fallback if expr is None else expr.otherwise(fallback)
        cols.append(expr.alias(name))
    return df.select(*keep, *cols)
