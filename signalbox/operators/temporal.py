"""Point-in-time (as-of) joins between facts and a versioned table.

A versioned table is the append-only history of an upsert table: every
version carries its key, the time it became valid and its arrival order.
A fact matches the version of its key with the greatest
``(version_time, order)`` at or before the fact's time:

* equal times match; among versions with the same time the last in order wins;
* a fact never fans out and a NULL key never matches;
* a version is attached whole, as one struct, so a NULL field is never filled
  from an older version;
* a later version never changes an earlier fact's match.

Plan shape: each version first learns when the next version of its key
starts (``valid_to``). That step is a window over the versions alone,
partitioned by key *and* a time bucket, plus a small per-key window over
bucket starts, so one key with a large share of the versions is still spread
over many tasks. Facts then meet versions in an equi-join on the key with a
range condition that at most one version satisfies. A key with many versions
is cut into slices of time first, and the join takes the slice as a second key:
a fact is compared with the few versions of its slice, and the rows of the key
spread over as many tasks as it has slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_VK, _VT, _TO = "_v_key", "_v_time", "_v_valid_to"

# A key with more versions than this is cut into slices of time.
SLICE_ABOVE = 64
# Busy keys are broadcast up to this number; each takes four numbers or short texts.
BROADCAST_KEYS = 100_000


def next_in_key(rows: DataFrame, key: str, time: str, order: Sequence[str] = (),
                carry: Sequence[str] = (), bucket_seconds: int | None = 3600,
                name: str = "next") -> DataFrame:
    """Add struct ``name``: the next row of the same key by ``(time, *order)``.

    The struct holds ``time`` and the ``carry`` columns of that row; it is
    NULL for a key's last row. With ``bucket_seconds`` the rows of a key are
    windowed per time bucket, and the first row of the key's next non-empty
    bucket is found with a small per-key window over bucket starts, so no
    task ever holds all rows of one key. ``None`` uses one window per key.
    """
    ordering = [F.col(time), *[F.col(o) for o in order]]
    row = F.struct(F.col(time).alias(time), *[F.col(o).alias(f"_order{i}") for i, o in enumerate(order)],
                   *[F.col(c).alias(c) for c in carry])

    def visible(c: str):
        return F.struct(*[F.col(f"{c}.{f}").alias(f) for f in (time, *carry)])

    if bucket_seconds is None:
        w = Window.partitionBy(key).orderBy(*ordering)
        return rows.withColumn("_nk_row", row).withColumn(name, F.lead("_nk_row").over(w)) \
            .withColumn(name, F.when(F.col(name).isNotNull(), visible(name))).drop("_nk_row")
    micros = F.col(time) if _is_numeric(rows, time) else F.unix_micros(F.col(time))
    v = rows.withColumn("_nk_bucket", F.floor(micros / F.lit(bucket_seconds * 1_000_000))).withColumn("_nk_row", row)
    in_bucket = Window.partitionBy(key, "_nk_bucket").orderBy(*ordering)
    v = v.withColumn("_nk_next", F.lead("_nk_row").over(in_bucket))
    starts = v.groupBy(key, "_nk_bucket").agg(F.min("_nk_row").alias("_nk_start"))
    next_start = (starts
                  .withColumn("_nk_next_start", F.lead("_nk_start").over(Window.partitionBy(key).orderBy("_nk_bucket")))
                  .drop("_nk_start"))
    out = (v.join(next_start, [key, "_nk_bucket"], "left")
           .withColumn(name, F.coalesce(F.col("_nk_next"), F.col("_nk_next_start"))))
    return (out.withColumn(name, F.when(F.col(name).isNotNull(), visible(name)))
            .drop("_nk_bucket", "_nk_row", "_nk_next", "_nk_next_start"))


def validity_intervals(versions: DataFrame, key: str, time: str, order: Sequence[str] = (),
                       bucket_seconds: int | None = 3600, valid_to: str = "valid_to") -> DataFrame:
    """Add ``valid_to``: the time the next version of the same key takes over.

    NULL for a key's newest version. A version followed by another with the
    same time gets ``valid_to == time``, an empty interval, so it never
    matches. With ``bucket_seconds`` the window is split by time bucket (see
    the module notes); ``None`` uses one window per key.
    """
    nxt = next_in_key(versions, key, time, order, bucket_seconds=bucket_seconds, name="_next_version")
    return nxt.withColumn(valid_to, F.col(f"_next_version.{time}")).drop("_next_version")


def _is_numeric(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.typeName() in ("long", "integer", "short", "byte")


def cut_busy_keys(versions: DataFrame, slice_above: int = SLICE_ABOVE) -> DataFrame:
    """Keys with more than ``slice_above`` versions: first and last start, and the number of slices between them.

    The slices of a key are equally long, and there is one for every quarter of
    ``slice_above`` versions.
    """
    n = F.count(F.lit(1))
    return (versions.groupBy(F.col(_VK).alias("_busy_key"))
            .agg(F.min(_VT).alias("_first"), F.max(_VT).alias("_last"),
                 F.ceil(n * 4 / F.lit(slice_above)).alias("_slices"), n.alias("_versions"))
            .where((F.col("_versions") > slice_above) & (F.col("_first") < F.col("_last"))).drop("_versions"))


def _slice_of(time: Column) -> Column:
    """The slice a time falls in; 0 before the first version, and for keys that are not cut."""
    return F.coalesce(F.width_bucket(time, F.col("_first"), F.col("_last"), F.col("_slices")), F.lit(0).cast("long"))


def with_slices(facts: DataFrame, versions: DataFrame, fact_key: str, fact_time: Column,
                 busy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Facts with their ``_f_slice``; versions once for every ``_v_slice`` in which they are current."""
    facts = (facts.join(busy, F.col(fact_key) == F.col("_busy_key"), "left")
             .withColumn("_f_slice", _slice_of(fact_time)).drop(*busy.columns))
    until = F.when(F.col("_slices").isNull(), F.lit(0)) \
        .when(F.col(_TO).isNull(), F.col("_slices") + 1).otherwise(_slice_of(F.col(_TO) - 1))
    versions = (versions.join(busy, F.col(_VK) == F.col("_busy_key"), "left")
                .withColumn("_v_slice", F.explode(F.sequence(_slice_of(F.col(_VT)), until))).drop(*busy.columns))
    return facts, versions


def as_of_join(facts: DataFrame, versions: DataFrame, fact_key: str, fact_time: str,
               version_key: str, version_time: str, order: Sequence[str] = (),
               payload: Sequence[str] | None = None, name: str = "version",
               how: str = "inner", ttl_seconds: int | None = None,
               bucket_seconds: int | None = 3600, direction: str = "backward",
               slice_above: int = SLICE_ABOVE) -> DataFrame:
    """Attach to each fact, as struct ``name``, the version current at ``fact_time``.

    ``how`` is ``"inner"`` (facts without a version are dropped) or
    ``"left"`` (they get a NULL struct). With ``ttl_seconds``, the matched
    version counts only while ``fact_time <= version_time + ttl``; an expired
    match is not replaced by an older version, as with join state that
    expires. The struct holds ``payload`` (all version columns by default)
    plus the version's own time as ``version_time``.

    ``direction="forward"`` matches the *earliest* version at or after the
    fact's time instead (ties: the first in order).

    Keys with more than ``slice_above`` versions are joined by slices of time.
    Whether there are any is counted when this is called, since the versions
    of most tables need no second key and their facts no extra step.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    sign = 1 if direction == "backward" else -1
    if name in facts.columns:
        raise ValueError(f"facts already have a column named {name!r}")
    payload = list(payload) if payload is not None else [c for c in versions.columns]
    order_aliases = [f"_v_order{i}" for i in range(len(order))]
    # Times are compared as signed microseconds; a forward join negates them
    # (and the order), which turns "earliest at or after" into "latest at or before".
    v = (versions
         .where(F.col(version_key).isNotNull() & F.col(version_time).isNotNull())
         .select(F.col(version_key).alias(_VK), (F.unix_micros(F.col(version_time)) * sign).alias(_VT),
                 *[(F.col(o) * sign if sign < 0 else F.col(o)).alias(a) for o, a in zip(order, order_aliases)],
                 F.struct(*[F.col(c) for c in payload],
                          F.col(version_time).alias("version_time")).alias(name)))
    busy = cut_busy_keys(v, slice_above)
    busy_keys = busy.limit(BROADCAST_KEYS + 1).count()
    v = (validity_intervals(v, _VK, _VT, order_aliases, bucket_seconds, valid_to=_TO).drop(*order_aliases)
         .where(F.col(_TO).isNull() | (F.col(_TO) > F.col(_VT))))
    ft = F.unix_micros(F.col(fact_time)) * sign
    cond = ((F.col(fact_key) == F.col(_VK)) & (ft >= F.col(_VT))
            & (F.col(_TO).isNull() | (ft < F.col(_TO))))
    if ttl_seconds is not None:
        cond = cond & (ft - F.col(_VT) <= F.lit(ttl_seconds * 1_000_000))
    if busy_keys:
        facts, v = with_slices(facts, v, fact_key, ft, F.broadcast(busy) if busy_keys <= BROADCAST_KEYS else busy)
        cond = cond & (F.col("_f_slice") == F.col("_v_slice"))
    return facts.join(v, cond, how).drop(_VK, _VT, _TO, "_f_slice", "_v_slice")


def temporal_join(facts: DataFrame, versions: DataFrame, on: str | tuple[str, str], time: str | tuple[str, str],
                  order: Sequence[str] = (), payload: Sequence[str] | None = None,
                  name: str = "version", **kwargs) -> DataFrame:
    """Inner as-of join: facts without a version current at their time are dropped."""
    fk, vk = (on, on) if isinstance(on, str) else on
    ft, vt = (time, time) if isinstance(time, str) else time
    return as_of_join(facts, versions, fk, ft, vk, vt, order, payload, name, "inner", **kwargs)


def temporal_left_join(facts: DataFrame, versions: DataFrame, on: str | tuple[str, str],
                       time: str | tuple[str, str], order: Sequence[str] = (),
                       payload: Sequence[str] | None = None, name: str = "version",
                       **kwargs) -> DataFrame:
    """Left as-of join: facts without a version keep a NULL struct."""
    fk, vk = (on, on) if isinstance(on, str) else on
    ft, vt = (time, time) if isinstance(time, str) else time
    return as_of_join(facts, versions, fk, ft, vk, vt, order, payload, name, "left", **kwargs)


def temporal_enrich(facts: DataFrame, lookups: Sequence[dict]) -> DataFrame:
    """Chain several as-of joins, all at each fact's own time.

    Each entry of ``lookups`` holds the keyword arguments of ``as_of_join``
    (``versions``, ``fact_key``, ``fact_time``, ``version_key``,
    ``version_time``, ``name``, ``how`` ...). Put the inner joins first: they
    shrink the facts before the left joins run.
    """
    ordered = sorted(lookups, key=lambda spec: spec.get("how", "inner") != "inner")
    out = facts
    for spec in ordered:
        out = as_of_join(out, **spec)
    return out
