"""Load-job runs from a live stream of log lines.

The batch rules of :mod:`caseframe.operators.logs` apply unchanged.  Spark finds each line's
markers and messages; the raw text is not kept.  Lines may arrive out of order up to the
allowed lateness, so each pod's state holds its lines until the event-time watermark has
passed them and only then adds them, in ``(ts, seq)`` order, to the pod's open run.  An open
run stays, however long its pod is silent, until an end line closes it or a later start
abandons it.  Closed runs are emitted once, in append mode; the sink's checkpoint makes the
output exactly-once across stop and restart.

Event time is the line's ``ts`` (TIMESTAMP_NTZ) turned into an instant by its epoch value, so
the watermark does not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from caseframe.functions.columns import contains_ci, micros_since_epoch, ts_lit
from caseframe.operators.logs import (
    BATCH_CONTAINER, END_MARKER, MESSAGE_PATTERN, START_MARKER, first_error_of, is_failed, summary_of, tail_of,
)

RUN_SCHEMA = "pod STRING, start_us BIGINT, start_seq BIGINT, end_us BIGINT, n_lines INT, messages ARRAY<STRING>"
STATE_SCHEMA = ("waiting ARRAY<STRUCT<us: BIGINT, seq: BIGINT, is_start: BOOLEAN, is_end: BOOLEAN, "
                "messages: ARRAY<STRING>>>, start_us BIGINT, start_seq BIGINT, n_lines INT, messages ARRAY<STRING>")


def _run_builder(last_messages: int | None) -> Callable[..., Iterator[pd.DataFrame]]:
    def build(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        waiting, start_us, start_seq, n_lines, messages = state.get if state.exists else ([], None, None, 0, [])
        waiting, messages, closed = list(waiting), list(messages), []
        for lines in batches:
            columns = (lines[name].tolist() for name in ("us", "seq", "is_start", "is_end"))
            waiting.extend(zip(*columns, map(list, lines["messages"])))
        waiting.sort(key=itemgetter(0, 1))

        watermark_ms = state.getCurrentWatermarkMs()
        passed = sum(line[0] <= watermark_ms * 1000 for line in waiting)
        for us, seq, is_start, is_end, found in waiting[:passed]:
            if is_start:
                start_us, start_seq, n_lines, messages = us, seq, 0, []
            if start_seq is None:
                continue
            n_lines += 1
            messages.extend(found)
            if last_messages is not None:
                del messages[:-last_messages]
            if is_end:
                closed.append((key[0], start_us, start_seq, us, n_lines, messages))
                start_us, start_seq, n_lines, messages = None, None, 0, []

        waiting = waiting[passed:]
        if waiting or start_seq is not None:
            state.update((waiting, start_us, start_seq, n_lines, messages))
            if waiting:
                state.setTimeoutTimestamp(max(waiting[0][0] // 1000, watermark_ms + 1))
        elif state.exists:
            state.remove()
        if closed:
            yield pd.DataFrame(closed, columns=["pod", "start_us", "start_seq", "end_us", "n_lines", "messages"])

    return build


def closed_runs_stream(lines: DataFrame, lateness: str = "12 hours", last_messages: int | None = None,
                       container: str | None = BATCH_CONTAINER, start: str = START_MARKER, end: str = END_MARKER,
                       pattern: str = MESSAGE_PATTERN, key: str = "pod") -> DataFrame:
    """Every closed run of a stream of log lines, with its messages in order, or only the last few of them.

    Only the container's lines are considered, and only they move event time on.  A line that is
    exactly ``lateness`` late still counts, hence the watermark's extra millisecond.
    """
    if container is not None:
        lines = lines.filter(F.col("container_name") == container)
    us, raw = micros_since_epoch("ts"), F.coalesce("raw", F.lit(""))
    lines = lines.select(
        F.col(key).alias("pod"), "seq", us.alias("us"), F.timestamp_micros(us).alias("event_time"),
        contains_ci(raw, start).alias("is_start"), contains_ci(raw, end).alias("is_end"),
        F.regexp_extract_all(raw, F.lit(pattern), 1).alias("messages"))
    runs = lines.withWatermark("event_time", f"{lateness} 1 millisecond").groupBy("pod").applyInPandasWithState(
        _run_builder(last_messages), RUN_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)

    start_ts, end_ts = (F.timestamp_add("MICROSECOND", F.col(c), ts_lit("1970-01-01 00:00:00"))
                        for c in ("start_us", "end_us"))
    return runs.select("pod", "start_seq", start_ts.alias("start_ts"), end_ts.alias("end_ts"), "n_lines", "messages")


def failed_runs_stream(lines: DataFrame, **options) -> DataFrame:
    """Closed runs whose second-to-last message is an error; options as in :func:`closed_runs_stream`."""
    runs = closed_runs_stream(lines, last_messages=2, **options)
    return runs.filter(is_failed("messages")).select("pod", "start_ts", "start_seq", "end_ts", "n_lines",
                                                     tail_of(F.col("messages")).alias("tail"))


def run_report_stream(lines: DataFrame, **options) -> DataFrame:
    """Closed runs with all messages, their summary and the position of the first error."""
    return closed_runs_stream(lines, **options).select(
        "*", summary_of("messages").alias("summary"), first_error_of("messages").alias("first_error"))


def start_runs_sink(runs: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Append the stream's runs to a Parquet table; progress and run state live in ``checkpoint_path``."""
    w = (runs.writeStream.format("parquet").outputMode("append")
         .option("path", output_path).option("checkpointLocation", checkpoint_path))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()
