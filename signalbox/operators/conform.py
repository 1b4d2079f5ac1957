"""Fitting a result to declared columns, types and NOT NULL constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType, not_null: Sequence[str] = ()) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types.

    A NULL in a ``not_null`` column makes the query fail when it runs, as a
    table with a NOT NULL constraint refuses the row; Parquet itself would
    not enforce it.
    """
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if field.name in not_null:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in NOT NULL column {field.name}"))
                       .cast(field.dataType)).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)
