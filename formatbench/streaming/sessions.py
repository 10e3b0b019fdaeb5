"""Sessions of each user's events, kept as streaming state.

A session is a longest run of events of which each comes at most a gap after the one
before. Spark's session windows keep open sessions in the state store; once event
time has passed a session's end by the gap, it is appended to the sessions dataset
and its state is dropped. Offsets, state and the file sink's log lie under the
checkpoint, so a stopped query resumes without losing or repeating a session.

Events must arrive in order of time, up to ``DISORDER``. Sessions that are still open
when the input ends are closed by ``close_sessions``: a mark far in the future, which
the same query reads from a folder of its own, moves event time past them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formatbench.streaming.source import read_parquet_stream

GAP = "8 hours"
#: How late an event may come; also what separates "just after the gap" from "within it" at the edge of a batch.
DISORDER = "1 minute"
MARKS = "user_id bigint, ts timestamp"
SESSIONS = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, events bigint"


def in_utc(column: str) -> Column:
    """A time without a zone as the same time in UTC; only times with a zone can drive a watermark."""
    return F.concat(F.col(column).cast("string"), F.lit("Z")).cast("timestamp")


def without_zone(column: str) -> Column:
    return F.expr(f"timestamp_ntz'1970-01-01' + unix_micros({column}) * interval '0.000001' second")


def user_sessions(events: DataFrame, gap: str = GAP) -> DataFrame:
    """``user_id, session_start, session_end, events`` of a table or stream of events; those without a user or time are left out."""
    known = events.where("user_id is not null and ts is not null")
    counted = known.groupBy("user_id", F.session_window("ts", gap)).agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("events"))
    return counted.select("user_id", without_zone("session_start").alias("session_start"), without_zone("session_end").alias("session_end"), "events")


def start_sessions(
    spark: SparkSession, source_path: str, sessions_path: str, checkpoint_path: str, gap: str = GAP, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start publishing finished sessions of the events landing at ``source_path`` to ``sessions_path``.

    Repeated events count each. With ``available_now`` the query ends when it has
    processed what has landed; otherwise it keeps running.
    """
    marks = f"{checkpoint_path}/marks"
    spark.createDataFrame([], MARKS).write.mode("ignore").parquet(marks)
    events = read_parquet_stream(spark, source_path, max_files_per_trigger).select("user_id", in_utc("ts").alias("ts"))
    timed = events.unionByName(spark.readStream.schema(MARKS).parquet(marks)).withWatermark("ts", DISORDER)
    writer = user_sessions(timed, gap).writeStream.format("parquet").outputMode("append").option("path", sessions_path).option("checkpointLocation", f"{checkpoint_path}/query")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def close_sessions(spark: SparkSession, checkpoint_path: str) -> None:
    """Mark the end of the input: the next run of the query publishes all open sessions. Later events would come too late.

    The mark needs a user, since rows without one are dropped before their time counts; its own session never ends.
    """
    spark.sql("select cast(0 as bigint) as user_id, timestamp'9000-01-01' as ts").write.mode("append").parquet(f"{checkpoint_path}/marks")


def published_sessions(spark: SparkSession, sessions_path: str) -> DataFrame:
    """The sessions published so far."""
    return spark.read.schema(SESSIONS).parquet(sessions_path)
