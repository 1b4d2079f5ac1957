"""Point-in-time join of movements to activations on a stream, with an event-time watermark.

Versions (activations) and facts (movement messages) of one train id meet in
a keyed stateful processor, many trains to a key: a call to the state costs far
more than the rows it moves. A fact is held in state until the watermark
passes its arrival time; by then every activation that arrived at or before
it has been seen (given the watermark delay), so the fact is matched to the
latest such version and emitted.

An activation may still come later than that. Versions carry no event time, so
Spark never discards them, and released facts stay in state for a while: those
that a late version changes are emitted again with a higher ``revision``.
``latest_matches`` keeps the last revision of each fact. Each train keeps the
versions of that period and the newest older one.

Facts behind the watermark are discarded by Spark before the processor sees
them. ``late_matches`` finds those facts by their log position and matches
them against the stored history, so none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from signalbox.operators.messages import route_messages
from signalbox.operators.temporal import temporal_left_join
from signalbox.streaming.common import with_event_time

# Trains are dealt into this many groups that share their state; a stream keeps the number it was started with.
GROUPS = 256
CORRECTED_FOR_SECONDS = 86_400

_AT = ["t_us", "partition", "offset", "pos"]
# ``revision`` is -1 for a fact that was not matched yet.
_VERSION = {"train_id": "string", **dict.fromkeys(_AT, "int64"), "schedule_key": "string"}
_FACT = {"train_id": "string", **dict.fromkeys(_AT, "int64"), "revision": "int64"}
MATCH_SCHEMA = ("partition int, offset long, pos int, t_us long, train_id string, "
                "activation_t_us long, schedule_key string, matched boolean, revision int")
_MATCH_COLUMNS = ["partition", "offset", "pos", "t_us", "train_id", "activation_t_us", "schedule_key", "matched",
                  "revision"]


class _Rows:
    """Rows in keyed state, stored as Arrow tables, so that one call reads or writes many of them."""

    def __init__(self, handle: StatefulProcessorHandle, name: str, columns: dict[str, str]):
        self.state, self.columns = handle.getListState(name, "rows binary"), columns
        self.schema = pa.schema([(c, pa.type_for_alias(t)) for c, t in columns.items()])

    def append(self, rows: pd.DataFrame) -> None:
        if len(rows):
            self.state.appendValue((self._packed(rows),))

    def read(self, new: pd.DataFrame) -> pd.DataFrame:
        """The stored rows followed by ``new`` ones."""
        stored = [pa.ipc.open_stream(bytes(r[0])).read_pandas() for r in self.state.get()]
        return pd.concat([*stored, new[list(self.columns)]], ignore_index=True).astype(self.columns)

    def replace(self, rows: pd.DataFrame) -> None:
        if len(rows):
            self.state.put([(self._packed(rows),)])
        else:
            self.state.clear()

    def _packed(self, rows: pd.DataFrame) -> bytes:
        table = pa.Table.from_pandas(rows[list(self.columns)], schema=self.schema, preserve_index=False)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, self.schema) as out:
            out.write_table(table)
        return sink.getvalue().to_pybytes()


class AsOfProcessor(StatefulProcessor):
    """Hold the facts of a group of trains until the watermark passes them, then match each to its train's latest version.

    A timer wakes a group when its next fact is due and, when none is left, at the end of the
    period in which its released facts may be corrected.
    """

    def __init__(self, corrected_for_seconds: int = CORRECTED_FOR_SECONDS):
        self.corrected_for_us = corrected_for_seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.versions = _Rows(handle, "versions", _VERSION)
        self.facts = _Rows(handle, "facts", _FACT)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows), ignore_index=True).assign(revision=-1)
        versions, facts = new[new["kind"] == "v"], new[new["kind"] == "f"]
        watermark = timerValues.getCurrentWatermarkInMs() * 1000
        if new["t_us"].min() <= watermark:
            return self._release(versions, facts, watermark)
        self.versions.append(versions)
        self.facts.append(facts)
        if len(facts):
            self._wake_at(facts["t_us"].min())
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        none = pd.DataFrame(columns=[*_VERSION, "revision"])
        return self._release(none, none, timerValues.getCurrentWatermarkInMs() * 1000)

    def _release(self, new_versions: pd.DataFrame, new_facts: pd.DataFrame, watermark: int) -> Iterator[pd.DataFrame]:
        """Emit the facts that the watermark has passed and those that new versions change."""
        versions = self.versions.read(new_versions)
        versions["late"] = np.arange(len(versions)) >= len(versions) - len(new_versions)
        versions = versions.sort_values(_AT, kind="stable")
        facts = self.facts.read(new_facts).sort_values("t_us", kind="stable")
        # The last version of the train that is not after the fact.
        found = pd.merge_asof(facts, versions[["train_id", "t_us", "schedule_key", "late"]].assign(
            activation_t_us=versions["t_us"].astype("Int64")), on="t_us", by="train_id")
        found["matched"] = found["activation_t_us"].notna()
        # Copies of a fact share their revision, so that all of them outlive earlier ones.
        changed = (found["revision"] + found["late"].eq(True).astype("int64")).where(found["revision"] >= 0)
        shared = changed.groupby([found[c] for c in ["train_id", *_AT]]).transform("max").fillna(0).astype("int64")
        before, due = found["revision"], found["t_us"] <= watermark
        found["revision"] = shared.where(due, before)
        out = found.loc[found["revision"] != before, _MATCH_COLUMNS]

        since = watermark - self.corrected_for_us
        kept = found[(found["revision"] < 0) | (found["t_us"] > since)]
        older = versions["t_us"] <= since
        self.versions.replace(pd.concat([versions[older].drop_duplicates("train_id", keep="last"), versions[~older]]))
        self.facts.replace(kept)
        if len(kept):
            held = kept.loc[kept["revision"] < 0, "t_us"]
            self._wake_at(held.min() if len(held) else kept["t_us"].max() + self.corrected_for_us)
        if len(out):
            yield out

    def _wake_at(self, t_us: int) -> None:
        self.handle.registerTimer(-(-int(t_us) // 1000))

    def close(self) -> None:
        pass


def tagged_versions_and_facts(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Activation versions and movement facts as one tagged stream keyed by train id."""
    versions = history.select(F.lit("v").alias("kind"), "train_id", F.unix_micros("rowtime").alias("t_us"),
                              "partition", "offset", F.col("pos").cast("int").alias("pos"), "schedule_key")
    facts = route_messages(messages, "0003").select(
        F.lit("f").alias("kind"), F.col("msg.body.train_id").alias("train_id"),
        F.unix_micros("rowtime").alias("t_us"), "partition", "offset", F.col("pos").cast("int").alias("pos"),
        F.lit(None).cast("string").alias("schedule_key"))
    return versions.unionByName(facts).withColumn(
        "event_time", F.when(F.col("kind") == "f", F.timestamp_micros("t_us")))


def stream_as_of_matches(tagged: DataFrame, delay: str,
                         corrected_for_seconds: int = CORRECTED_FOR_SECONDS, groups: int = GROUPS) -> DataFrame:
    """Match each fact to its key's latest version at or before it, once the watermark passes it.

    A version that comes after that emits the facts it changes again, as long as they are not older
    than ``corrected_for_seconds`` at the watermark; read the output through ``latest_matches``.
    Facts without a train id can never match and would all share one state, so they are left to
    ``late_matches``. Trains are dealt into ``groups`` that share their state; keep the number for
    the life of a checkpoint.
    """
    matched = (with_event_time(tagged.where(F.col("train_id").isNotNull()), delay, "event_time")
               .withColumn("_group", F.pmod(F.xxhash64("train_id"), F.lit(groups))).groupBy("_group")
               .transformWithStateInPandas(AsOfProcessor(corrected_for_seconds), MATCH_SCHEMA, "Append", "EventTime"))
    return matched.select("partition", "offset", "pos", F.timestamp_micros("t_us").alias("rowtime"), "train_id",
                          F.timestamp_micros("activation_t_us").alias("activation_rowtime"), "schedule_key",
                          "matched", "revision")


def latest_matches(matches: DataFrame) -> DataFrame:
    """The stream's output with only the last revision of each fact; a fact delivered twice stays twice."""
    last = F.max("revision").over(Window.partitionBy("partition", "offset", "pos"))
    return matches.withColumn("_last", last).where("revision = _last").drop("revision", "_last")


def late_matches(messages: DataFrame, history: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches of the movement facts in ``messages`` that the stream's output ``matches`` lacks.

    Run it over the log positions that the stream has finished with; the columns are those of
    ``latest_matches``.
    """
    facts = (route_messages(messages, "0003")
             .select("partition", "offset", F.col("pos").cast("int").alias("pos"), "rowtime",
                     F.col("msg.body.train_id").alias("train_id"))
             .join(matches.select("partition", "offset", "pos"), ["partition", "offset", "pos"], "left_anti"))
    found = temporal_left_join(facts, history, "train_id", "rowtime", order=["partition", "offset", "pos"],
                               payload=["schedule_key"], name="version")
    return found.select("partition", "offset", "pos", "rowtime", "train_id",
                        F.col("version.version_time").alias("activation_rowtime"),
                        F.col("version.schedule_key").alias("schedule_key"),
                        F.col("version").isNotNull().alias("matched"))
