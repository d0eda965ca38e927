"""State per key that lives in the stream and is updated message by message.

A caller's function gets a key's state and one message, and returns the new
state and what to report about the message.  Messages take effect in order of
their time, whenever they arrive: each key keeps its messages by hour, with the
state that the hour began with.  A late message is put in its place, and only
the messages after it are run, and reported, anew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Row
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from gantry.streaming.runner import run_available
from gantry.streaming.sinks import UpdateLog

State = dict | None
#: Gets the state (None without one) and a message; returns the new state (None to remove it) and the report.
Step = Callable[[State, dict], tuple[State, dict | None]]

HOUR = 3_600_000_000
PLACE = ["msg_time", "partition", "offset"]
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _stored(schema: T.StructType) -> T.StructType:
    """How fields lie in the state store: times as microseconds, so that no time zone matters."""
    kinds = (T.LongType() if isinstance(field.dataType, T.TimestampType) else field.dataType for field in schema)
    return T.StructType([T.StructField(name, kind) for name, kind in zip(schema.names, kinds)])


def _packed(value):
    if isinstance(value, datetime):
        return ((value if value.tzinfo else value.replace(tzinfo=timezone.utc)) - _EPOCH) // timedelta(microseconds=1)
    return value


def _tuple(values) -> tuple:
    """A struct within a stored value, which the state store hands back as a dict."""
    return tuple(values.values() if isinstance(values, dict) else values)


def _named(schema: T.StructType, values: tuple) -> dict:
    times = (isinstance(field.dataType, T.TimestampType) for field in schema)
    return {
        name: _EPOCH + timedelta(microseconds=value) if time and value is not None else value
        for name, time, value in zip(schema.names, times, values)
    }


class MessageSteps(StatefulProcessor):
    """Runs a step function over each key's messages.

    The state is a map from hours to the state before the hour (absent if None)
    and the hour's messages, and the number of the newest hour with the state
    after it.  With ``forget``, a timer drops an hour's messages once the
    watermark has left it behind by that much.
    """

    def __init__(self, step: Step, state: str, report: str, fields: T.StructType, forget: timedelta | None = None):
        self.step, self.forget = step, forget
        self.state = T.StructType.fromDDL(state)
        self.report = T.StructType.fromDDL(f"msg_key string, partition int, offset long, {report}")
        place = T.StructType.fromDDL("msg_time timestamp, partition int, offset long")
        self.message = T.StructType([*place, *fields])
        state = _stored(self.state)
        self.hour = T.StructType().add("before", state).add("messages", T.ArrayType(_stored(self.message)))
        self.now = T.StructType().add("hour", "long").add("now", state)

    def init(self, handle) -> None:
        self.handle = handle
        self.hours = handle.getMapState("hours", T.StructType().add("hour", "long"), self.hour)
        self.newest = handle.getValueState("newest", self.now)

    def _as_dict(self, values) -> State:
        return None if values is None else _named(self.state, _tuple(values))

    def _as_row(self, state: State) -> tuple | None:
        return None if state is None else tuple(_packed(state[name]) for name in self.state.names)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        arrived: dict[int, list[tuple]] = {}
        for row in rows:
            message = tuple(_packed(row[name]) for name in self.message.names)
            arrived.setdefault(message[0] // HOUR, []).append(message)
        newest, latest = self.newest.get() or (None, None)
        late = newest is not None and min(arrived) < newest
        stored = [h for (h,) in self.hours.keys()] if late else [] if newest is None else [newest]
        reports, begun = [], False
        for hour in sorted({*arrived, *(h for h in stored if h >= min(arrived))}):
            before, known = self.hours.getValue((hour,)) if hour in stored else (None, [])
            if not begun:
                # The state before an hour without messages so far is that before the next hour with some.
                following = min((h for h in stored if h >= hour), default=None)
                state = self._as_dict(latest if following is None else self.hours.getValue((following,))[0])
            known = [_tuple(message) for message in known]
            seen = {message[1:3] for message in known}
            new = {message[1:3]: message for message in arrived.get(hour, []) if message[1:3] not in seen}
            if not new and not begun:
                continue
            before, first = state, min(message[:3] for message in new.values()) if new else None
            messages = sorted([*known, *new.values()], key=lambda message: message[:3])
            for message in messages:
                state, report = self.step(state, _named(self.message, message))
                begun = begun or message[:3] == first
                if begun and report is not None:
                    reports.append(Row(msg_key=key[0], partition=message[1], offset=message[2], **report))
            self.hours.updateValue((hour,), (self._as_row(before), messages))
            if self.forget is not None and not known:
                self.handle.registerTimer((hour + 1) * HOUR // 1000 + int(self.forget.total_seconds() * 1000))
        if begun:
            self.newest.update((max(newest or hour, hour), self._as_row(state)))
        return iter(reports)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        hour = (expiredTimerInfo.getExpiryTimeInMs() - int(self.forget.total_seconds() * 1000)) * 1000 // HOUR - 1
        newest = self.newest.get()
        if newest is not None and hour < newest[0]:
            self.hours.removeKey((hour,))
        return iter(())

    def handleInitialState(self, key, initialState: Row, timerValues) -> None:
        self.newest.update((-(2**40), self._as_row(initialState.asDict())))
        self.hours.updateValue((-(2**40),), (None, []))


def run_steps(stream: DataFrame, step: Step, state: str, report: str, root: str, initial: DataFrame | None = None,
              forget: timedelta | None = None) -> DataFrame:
    """Run ``step`` over the messages that ``stream`` has had since the last run in ``root``; return all reports.

    A message has ``msg_key``, its place (``msg_time``, ``partition``, ``offset``) and
    any other fields.  The function gets all but the key; times, also in states, are in
    UTC and say so.

    Returns ``msg_key``, ``partition``, ``offset`` and the fields of ``report`` for
    each message that has one.  Messages of a key take effect by time, partition
    and offset; null keys are skipped, and a message delivered again is ignored.
    ``initial`` holds the state that keys start with, as ``msg_key`` and the fields
    of ``state``, one row per key; it counts in the first run only.

    State is kept for good by default.  ``forget`` bounds it: messages later than
    that, by the stream's watermark, are dropped, and older ones are forgotten.
    """
    fields = T.StructType([field for field in stream.schema if field.name not in ("msg_key", *PLACE)])
    processor = MessageSteps(step, state, report, fields, forget)
    rows = stream.where("msg_key IS NOT NULL")
    if forget is not None:
        rows = rows.withWatermark("msg_time", f"{int(forget.total_seconds())} seconds")
    reports = rows.groupBy("msg_key").transformWithState(
        statefulProcessor=processor, outputStructType=processor.report, outputMode="Update",
        timeMode="None" if forget is None else "EventTime",
        initialState=None if initial is None else initial.groupBy("msg_key"),
    )
    log = UpdateLog(f"{root}/reports")
    run_available(reports.writeStream.outputMode("update").foreachBatch(log), f"{root}/checkpoint")
    return log.latest(stream.sparkSession, ["msg_key", "partition", "offset"], processor.report)
