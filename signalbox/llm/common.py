"""Helpers shared by the corpus operators: stored tables and Arrow-batch text functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalbox.session import new_run_dir

# Texts are handed to Python functions in slices of about this many bytes, so
# that numpy temporaries stay small beside the JVM heap.
SLICE_BYTES = 4_000_000


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared working folder and read it back, which cuts its lineage.

    The files live where every executor can reach them, so losing an executor costs at
    most a re-read.
    """
    path = f"{new_run_dir(df.sparkSession, name)}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def slices(batch: pa.RecordBatch, text_at: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a record batch into runs of rows that hold about ``limit`` bytes of text each."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text_at)), 0).to_pylist()
    start, held = 0, 0
    for row, size in enumerate(lengths):
        if held and held + size > limit:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def raw_texts(column: pa.Array) -> list[bytes | None]:
    """UTF-8 bytes of a string column, without decoding them."""
    return column.cast(pa.binary()).to_pylist()


def add_text_columns(df: DataFrame, text_col: str, fields: list[T.StructField],
                     fn: Callable[[pa.Array], Iterable[pa.Array]]) -> DataFrame:
    """``df`` with the columns that ``fn`` computes from the text column of each slice of rows.

    Existing columns of the same names are replaced. ``fn`` gets a string array and
    returns one array per field.
    """
    names = {f.name.lower() for f in fields}
    text = free_name(df, "text_in")
    kept = [c for c in df.columns if c.lower() not in names]
    source = df.select(F.col(f"`{text_col}`").alias(text), *[F.col(f"`{c}`") for c in kept])
    schema = T.StructType([*source.schema.fields[1:], *fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                made = [pa.array(x) if not isinstance(x, (pa.Array, pa.ChunkedArray)) else x for x in fn(part.column(0))]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], *made], names=schema.fieldNames())

    return source.mapInArrow(run, schema)


def fold(id_col: Column, parts: int) -> Column:
    """A row's part out of ``parts``, from the CRC-32 of its id as text: the same on every run."""
    return F.crc32(id_col.cast("string")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents (text, label) of at most ``rows`` labelled ids, chosen by a hash of the id.

    The bound is what makes the label side safe to broadcast. Ids with a NULL label or a
    NULL id are left out; an id labelled twice counts once, with its larger label.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("sample_id"))
              .agg(F.max(label_col).alias("label"))
              .orderBy(F.xxhash64("sample_id"), "sample_id").limit(rows))
    return (docs.select(F.col(id_col).alias("sample_id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "sample_id").select("text", "label"))
