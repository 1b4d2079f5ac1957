"""Scalar column expressions.

Every function takes and returns ``Column`` objects built from Spark's own
functions, so expressions stay inside whole-stage code generation; none of
them calls Python per row. Feed text is dirty, so every cast is a ``try_``
cast: bad input gives NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "json_value", "json_query", "json_elements", "json_exists", "epoch_ms_to_timestamp",
    "parse_date", "composite_key", "pad_code", "geo_point", "fill_default", "decode_codes",
    "swap_schedule_type", "route_endpoints", "late_indicator", "variation_label",
    "platform_label", "payload_text", "nested_row", "whole_number", "utc_day", "utc_hour",
    "is_json_object_text", "json_object", "text_elements", "decimal_number",
    "clock_minutes", "day_time", "computed_once",
]


# Instants are kept as 64-bit microseconds.
_MAX_EPOCH_MS = (2 ** 63 - 1) // 1000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_value(json: Column | str, path: str) -> Column:
    """Scalar at a JSON path as text; NULL when the path is absent."""
    return F.get_json_object(_col(json), path)


def json_query(json: Column | str, path: str) -> Column:
    """Sub-document at a JSON path, as JSON text."""
    return F.get_json_object(_col(json), path)


def json_elements(json: Column | str) -> Column:
    """A JSON array as an array of element texts; NULL unless the whole text is one array."""
    return _whole(json, "array<array<string>>", '["', '"]', lambda end: F.get(end, F.lit(0)))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with a costly ``value`` computed once per row, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _whole(json: Column | str, schema: str, opening: str = '"', closing: str = '"', end_of=lambda end: end) -> Column:
    """The text's one JSON value; NULL where anything stands before or after it.

    The text is parsed as the first of two elements. The second is the text's own hash, which
    comes out in its place only when the text is exactly one value: a bracket too many would end
    the array before it, and a second value would move it.
    """
    c = _col(json)
    mark = F.xxhash64(c).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), c, F.lit("," + opening), mark, F.lit(closing + "]")), schema,
                         {"allowSingleQuotes": "false"})
    return computed_once(parsed, lambda p: F.when(
        (F.size(p) == 2) & (end_of(F.get(p, F.lit(1))) == mark), F.get(p, F.lit(0))))


def json_object(json: Column | str) -> Column:
    """The text if the whole of it is one JSON object, else NULL."""
    c = _col(json)
    return F.when(F.ltrim(c).startswith("{") & _whole(c, "array<string>").isNotNull(), c)


def text_elements(json: Column | str) -> Column:
    """For each element of a JSON array whether it is a text.

    NULL where no text in the array starts with a brace, which one search of the raw text rules out cheaply.
    An object may repeat a key only with ``spark.sql.variant.allowDuplicateKeys``, which the
    package's session settings include.
    """
    c = _col(json)
    return F.when(c.contains('"{'), F.transform(
        F.from_json(c, "array<variant>"), lambda v: F.schema_of_variant(v) == "STRING"))


def json_exists(wrapper: Column | str) -> Column:
    """Whether a parsed wrapper key was present (also when it holds ``{}``)."""
    return _col(wrapper).isNotNull()


def is_json_object_text(element: Column | str) -> Column:
    """True when an array element taken as text is a JSON object."""
    return F.coalesce(F.ltrim(_col(element)).startswith("{"), F.lit(False))


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    """Epoch-millisecond text to an instant; blank, non-numeric or out-of-range text gives NULL."""
    ms = _col(c).try_cast("long")
    return F.timestamp_millis(F.when(ms.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS), ms))


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else gives NULL."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def composite_key(*parts: Column | str, sep: str = "/") -> Column:
    """Join parts with ``sep``; a NULL part keeps an empty slot."""
    return F.concat_ws(sep, *[F.coalesce(_col(p), F.lit("")) for p in parts])


def pad_code(c: Column | str, width: int = 5) -> Column:
    """Left-pad a code with zeros; blank gives all zeros, longer text is cut."""
    return F.lpad(_col(c), width, "0")


def geo_point(lat: Column | str, lon: Column | str) -> Column:
    """A non-NULL point whose fields are NULL when the text is not a number."""
    return F.struct(decimal_number(lat).alias("lat"), decimal_number(lon).alias("lon"))


def decimal_number(c: Column | str) -> Column:
    """Text in decimal notation as a double; ``NaN``, ``Infinity``, type suffixes and other text give NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), c.try_cast("double"))


def fill_default(c: Column | str, value: str) -> Column:
    """Replace NULL with a default label; empty strings stay empty."""
    return F.coalesce(_col(c), F.lit(value))


def decode_codes(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look a code up in a literal table; unknown codes and NULL give NULL."""
    pairs = []
    for code, label in mapping.items():
        pairs += [F.lit(code), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def swap_schedule_type(c: Column | str) -> Column:
    """Swap ``O`` and ``P``; other values pass through."""
    c = _col(c)
    return F.when(c == "O", "P").when(c == "P", "O").otherwise(c)


def route_endpoints(stops: Column | str) -> tuple[Column, Column, Column]:
    """First stop, last stop and stop count of a stop array (NULL-safe)."""
    stops = _col(stops)
    return (F.try_element_at(stops, F.lit(1)), F.try_element_at(stops, F.lit(-1)),
            F.array_size(stops))


def late_indicator(status: Column | str) -> Column:
    """1 for ``LATE``, 0 for ``ON TIME`` and ``EARLY``, otherwise NULL."""
    s = _col(status)
    return (F.when(s == "ON TIME", F.lit(0)).when(s == "LATE", F.lit(1))
            .when(s == "EARLY", F.lit(0)))


def variation_label(status: Column | str, minutes: Column | str) -> Column:
    """``ON TIME``, ``<n> MINS LATE`` or ``<n> MINS EARLY``; NULL otherwise."""
    s, m = _col(status), _col(minutes)
    return (F.when(s == "ON TIME", F.lit("ON TIME"))
            .when(s == "LATE", F.concat(m, F.lit(" MINS LATE")))
            .when(s == "EARLY", F.concat(m, F.lit(" MINS EARLY"))))


def platform_label(c: Column | str) -> Column:
    """``Platform <p>`` for a non-empty platform, else the empty string."""
    c = _col(c)
    return F.when(F.char_length(c) > 0, F.concat(F.lit("Platform "), c)).otherwise(F.lit(""))


def payload_text(c: Column | str) -> Column:
    """A raw log value as text."""
    return _col(c).cast("string")


def nested_row(**fields: Column | str) -> Column:
    """A struct with named fields."""
    return F.struct(*[_col(v).alias(k) for k, v in fields.items()])


def whole_number(c: Column | str) -> Column:
    """Text read as a whole number; empty or non-numeric text gives NULL."""
    return _col(c).try_cast("int")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour containing an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def clock_minutes(c: Column | str) -> Column:
    """Minutes since midnight of a time ``HHMM``; other text gives NULL."""
    c = _col(c)
    return F.when(c.rlike(r"\A([01][0-9]|2[0-3])[0-5][0-9]\z"),
                  F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 3, 2).cast("int"))


def day_time(day: Column | str, minutes: Column | str) -> Column:
    """The instant so many minutes after the start of a UTC day."""
    return F.timestamp_micros((F.unix_date(_col(day)).cast("long") * 1440 + _col(minutes)) * F.lit(60_000_000))
