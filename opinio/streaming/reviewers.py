"""Reviewer activity from the landing stream: alerts on bursts, and sittings of reviews.

Two keyed states follow one another in each stream.  The first knows which
review ids have passed, so re-delivered and re-sent lines never count.  The
second keeps what a user's next review is judged by.  Neither state expires: a
review may be re-sent, or arrive late, at any time, and results must not depend
on when a batch ran.  A user's state is a few numbers for bursts, and one entry
per sitting for sessions.

Times travel as microseconds, so the session's time zone plays no part.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from opinio.session import ship_package
from opinio.streaming import sinks
from opinio.streaming.feed_stream import StreamSource, _accepted, _run

PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MICROS = 1_000_000
HOUR = 3600

PASSED = "feed_seq bigint, user_id string, business_id string, posted bigint, landed bigint"
ALERTS = "user_id string, first_landed bigint, alerted bigint, alert_feed_seq bigint"
SITTINGS = "user_id string, revision bigint, sittings string"


@contextmanager
def _keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which keyed state variables need."""
    before = spark.conf.get(PROVIDER_CONF, None)
    spark.conf.set(PROVIDER_CONF, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(PROVIDER_CONF)
        else:
            spark.conf.set(PROVIDER_CONF, before)


class FirstLine(StatefulProcessor):
    """Pass the first line of a review id, once."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.passed = handle.getValueState("passed", "passed boolean")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timers: object) -> Iterator[pd.DataFrame]:
        first = None
        for chunk in rows:
            least = chunk.nsmallest(1, "feed_seq")
            if first is None or least["feed_seq"].iloc[0] < first["feed_seq"].iloc[0]:
                first = least
        if first is not None and not self.passed.exists():
            self.passed.update((True,))
            yield first.drop(columns="review_id")

    def close(self) -> None:
        pass


class Bursts(StatefulProcessor):
    """Raise an alert when a user's unbroken run of reviews reaches ``size``."""

    def __init__(self, gap: int, size: int) -> None:
        self.gap, self.size = gap * MICROS, size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.run = handle.getValueState("run", "first bigint, last bigint, reviews bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timers: object) -> Iterator[pd.DataFrame]:
        first, last, reviews = self.run.get() if self.run.exists() else (None, None, 0)
        alerts = []
        for seq, landed in sorted((int(s), int(t)) for chunk in rows for s, t in zip(chunk["feed_seq"], chunk["landed"])):
            if last is None or landed - last > self.gap:
                first, reviews = landed, 0
            last, reviews = landed, reviews + 1
            if reviews == self.size:
                alerts.append((key[0], first, landed, seq))
        self.run.update((first, last, reviews))
        yield pd.DataFrame(alerts, columns=["user_id", "first_landed", "alerted", "alert_feed_seq"])

    def close(self) -> None:
        pass


def join_sittings(sittings: list[list], gap: int) -> list[list]:
    """Sort sittings [start, end, reviews, businesses] and join those at most ``gap`` apart."""
    joined: list[list] = []
    for start, end, reviews, businesses in sorted(sittings, key=lambda s: s[:2]):
        if joined and start - joined[-1][1] <= gap:
            held = joined[-1]
            held[1], held[2], held[3] = max(held[1], end), held[2] + reviews, sorted({*held[3], *businesses})
        else:
            joined.append([start, end, reviews, list(businesses)])
    return joined


class Sittings(StatefulProcessor):
    """Keep a user's sittings by posting time; each batch that touches a user gives all of them anew."""

    def __init__(self, gap: int) -> None:
        self.gap = gap * MICROS

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.known = handle.getValueState("known", "revision bigint, sittings string")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timers: object) -> Iterator[pd.DataFrame]:
        revision, text = self.known.get() if self.known.exists() else (0, "[]")
        sittings = json.loads(text)
        for chunk in rows:
            fresh = [[int(t), int(t), 1, [] if b is None else [b]] for t, b in zip(chunk["posted"], chunk["business_id"])]
            sittings = join_sittings(sittings + fresh, self.gap)
        self.known.update((revision + 1, json.dumps(sittings)))
        counted = [{"started": s, "ended": e, "reviews": n, "businesses": len(b)} for s, e, n, b in sittings]
        yield pd.DataFrame({"user_id": [key[0]], "revision": [revision + 1], "sittings": [json.dumps(counted)]})

    def close(self) -> None:
        pass


def _first_lines(spark: SparkSession, source: StreamSource) -> DataFrame:
    """The first accepted line of every review id that names its user."""
    lines = _accepted(source.read(spark)).where(F.col("review_id").isNotNull()).select(
        "review_id", "feed_seq", "user_id", "business_id", F.unix_micros("posted_at").alias("posted"),
        F.unix_micros("landed_at").alias("landed"))
    passed = lines.groupBy("review_id").transformWithStateInPandas(FirstLine(), PASSED, "append", "none")
    return passed.where(F.col("user_id").isNotNull())


def _append(spark: SparkSession, rows: DataFrame, root: str, checkpoint: str, continuous: bool) -> None:
    with _keyed_state(spark):
        _run(rows.writeStream.outputMode("append").foreachBatch(
            lambda batch, batch_id: sinks.append_batch(batch, root, batch_id)), checkpoint, continuous)


def stream_reviewer_bursts(spark: SparkSession, source: StreamSource, out_root: str, checkpoint: str,
                           gap: int = 12 * HOUR, size: int = 3, continuous: bool = False) -> DataFrame:
    """One alert per burst: an unbroken run of a user's reviews that reaches ``size``.

    A review continues the run if it landed at most ``gap`` seconds after the one
    before.  The alert is written with the review that reaches ``size``; what
    follows in the same run raises nothing.
    """
    ship_package(spark)
    root = f"{out_root}/alerts"
    alerts = _first_lines(spark, source).groupBy("user_id").transformWithStateInPandas(
        Bursts(gap, size), ALERTS, "append", "none")
    _append(spark, alerts, root, checkpoint, continuous)
    return sinks.read_appended(spark, root, ALERTS).select(
        "user_id", F.timestamp_micros("first_landed").alias("first_landed_at"),
        F.timestamp_micros("alerted").alias("alerted_at"), "alert_feed_seq")


def stream_reviewer_sessions(spark: SparkSession, source: StreamSource, out_root: str, checkpoint: str,
                             gap: int = 24 * HOUR, continuous: bool = False) -> DataFrame:
    """Each user's reviews as sittings: by posting time, no more than ``gap`` seconds apart.

    A late review counts at its own posting time and may join two sittings into
    one.  A batch appends the sittings of the users it touched, and the latest
    revision of a user counts on reading.
    """
    ship_package(spark)
    root = f"{out_root}/sittings"
    timed = _first_lines(spark, source).where(F.col("posted").isNotNull())
    sittings = timed.groupBy("user_id").transformWithStateInPandas(Sittings(gap), SITTINGS, "append", "none")
    _append(spark, sittings, root, checkpoint, continuous)
    latest = sinks.read_appended(spark, root, SITTINGS).groupBy("user_id").agg(F.max_by("sittings", "revision").alias("s"))
    parsed = F.from_json("s", "array<struct<started:bigint,ended:bigint,reviews:bigint,businesses:bigint>>")
    return latest.select("user_id", F.explode(parsed).alias("s")).select(
        "user_id", F.timestamp_micros("s.started").alias("started_at"), F.timestamp_micros("s.ended").alias("ended_at"),
        "s.reviews", "s.businesses")
