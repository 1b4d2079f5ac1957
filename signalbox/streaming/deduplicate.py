"""The movement feed with every broker message once, as a stream.

The ids seen so far are kept in the state store for good, since a message may be delivered
again at any time; no watermark ever removes one. Ids are dealt into a fixed number of
buckets, each with a map of its ids, so that a micro-batch looks up only its own ids and calls
Python once per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from signalbox.streaming.common import file_stream, keep_state_on_disk, with_trigger

RECORD = "partition int, offset long, t_us long, message_id string, redelivered boolean, text string"


class FirstDelivery(StatefulProcessor):
    """Let the first record of every message id pass and remember the id."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getMapState("seen", "message_id string", "offset long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        first = None
        for part in rows:
            both = part if first is None else pd.concat([first, part])
            first = both.sort_values(["partition", "offset"], kind="stable").drop_duplicates("message_id")
        new = first[[not self.seen.containsKey((message,)) for message in first["message_id"]]]
        for message, offset in zip(new["message_id"], new["offset"]):
            self.seen.updateValue((message,), (int(offset),))
        yield new.drop(columns="bucket")

    def close(self) -> None:
        pass


def first_deliveries(feed: DataFrame, buckets: int = 256) -> DataFrame:
    """The records of a streamed feed whose ``message_id`` did not come before.

    Within a micro-batch the record with the least (partition, offset) counts as the first.
    ``buckets`` must stay the same for the life of a checkpoint.
    """
    dealt = feed.select(F.pmod(F.xxhash64("message_id"), F.lit(buckets)).alias("bucket"), "partition", "offset",
                        F.unix_micros("rowtime").alias("t_us"), "message_id", "redelivered", "text")
    kept = dealt.groupBy("bucket").transformWithStateInPandas(FirstDelivery(), RECORD, "Append", "None")
    return kept.select("partition", "offset", F.timestamp_micros("t_us").alias("rowtime"), "message_id", "redelivered", "text")


def start_deduplication(spark: SparkSession, source: str, out_path: str, checkpoint: str, buckets: int = 256,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append first deliveries from records landing in ``source`` to a Parquet table.

    State, output log and read position share one checkpoint, so a restart neither loses nor
    doubles a record.
    """
    keep_state_on_disk(spark)
    feed = file_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    writer = (first_deliveries(feed, buckets).writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return with_trigger(writer, available_now).start()
