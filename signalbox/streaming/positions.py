"""The train positions table kept current as movements stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalbox.operators.keyed import latest_by_key
from signalbox.plans.reports import POSITION_COLUMNS
from signalbox.sinks.tables import write_upsert
from signalbox.streaming.common import file_stream, read_batches, with_trigger

POSITION_ORDER = ["actual_timestamp", "rowtime", "partition", "offset", "pos"]


def positions_upsert_step(table: str):
    """Per batch: write each train's newest position in the batch under the batch id.

    Reducing inside the batch first keeps the table to at most one version
    per train and batch; readers take the newest version per train
    (``current_positions``), so a replayed batch changes nothing.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        known = batch.where(F.col("actual_timestamp").isNotNull())
        write_upsert(latest_by_key(known, "train_id", POSITION_ORDER, POSITION_COLUMNS + POSITION_ORDER[1:]),
                     table, batch_id=batch_id)
    return upsert


def start_positions_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Upsert positions from movement rows (with their message positions) landing in ``source``."""
    moves = file_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    writer = moves.writeStream.foreachBatch(positions_upsert_step(table)).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now).start()


def current_positions(spark: SparkSession, table: str) -> DataFrame:
    """One row per train: its latest reported position over all batches."""
    versions = read_batches(spark, table).drop("batch_id")
    return latest_by_key(versions, "train_id", POSITION_ORDER, POSITION_COLUMNS).select("train_id", *POSITION_COLUMNS)
