"""Regular joins to the current state of small lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(facts: DataFrame, current: DataFrame, on: str | tuple[str, str],
                columns: dict[str, str], defaults: dict[str, str] | None = None) -> DataFrame:
    """Left-join facts to a lookup keyed by one column, with default labels.

    ``columns`` maps output names to lookup columns. The lookup must hold one
    row per key, so a fact never fans out. NULL keys match nothing.

    Spark decides how to join: it broadcasts the lookup only when
    its size statistics (or, under adaptive execution, the measured shuffle
    size) fall below ``spark.sql.autoBroadcastJoinThreshold``, and shuffles
    both sides otherwise.
    """
    fact_key, lookup_key = (on, on) if isinstance(on, str) else on
    defaults = defaults or {}
    tag = "_lk"
    side = current.select(F.col(lookup_key).alias(f"{tag}_key"),
                          *[F.col(src).alias(f"{tag}_{out}") for out, src in columns.items()])
    joined = facts.join(side, F.col(fact_key) == F.col(f"{tag}_key"), "left")
    outs = []
    for out in columns:
        c = F.col(f"{tag}_{out}")
        if out in defaults:
            c = F.coalesce(c, F.lit(defaults[out]))
        outs.append(c.alias(out))
    return joined.select(*[c for c in facts.columns if c not in columns], *outs)


def role_join(facts: DataFrame, current: DataFrame, lookup_key: str,
              roles: dict[str, tuple[str, dict[str, str]]]) -> DataFrame:
    """Join one lookup several times, once per role (for example origin and destination).

    ``roles`` maps a role name to ``(fact_key_column, {output: lookup_column})``.
    """
    out = facts
    for fact_key, columns in roles.values():
        out = lookup_join(out, current, (fact_key, lookup_key), columns)
    return out
