"""Column rules shared by every job.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and push down where the optimizer can use them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.tables import MONEY

# Business time window of the tracking data: event times outside it are
# treated as broken client clocks.
EVENT_TIME_FROM = _dt.datetime(2024, 3, 1, tzinfo=_dt.timezone.utc)
EVENT_TIME_UNTIL = _dt.datetime(2024, 6, 1, tzinfo=_dt.timezone.utc)

# Order statuses of the order state machine.
ORDER_STATUSES = ["created", "paid", "shipped", "finished", "cancelled", "refunded"]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_name(c: str | Column) -> Column:
    """Trim spaces and lower-case; an empty result becomes NULL."""
    v = F.lower(F.trim(col_of(c)))
    return F.when(v != F.lit(""), v)


def norm_status(c: str | Column) -> Column:
    """Order and SKU statuses: trimmed and lower-cased."""
    return F.lower(F.trim(col_of(c)))


def money_half_up(c: str | Column) -> Column:
    """A double amount rounded half-up to cents, as decimal(18,2).

    The double goes through its shortest decimal text first, so 2.675 rounds
    to 2.68 rather than to the binary neighbour below it.
    """
    return F.round(col_of(c).cast(T.DecimalType(38, 10)), 2).cast(MONEY)


def ts_literal(value) -> Column:
    """A UTC timestamp literal from a datetime or ISO text."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, _dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value).cast(T.TimestampType())


def date_literal(value) -> Column:
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value).cast(T.DateType())


def event_time_valid(event_time: str | Column = "event_time",
                     arrival_time: str | Column = "arrival_time") -> Column:
    """A client event time is trusted when present, inside the business window
    and not after the server received the event.  NULL tests count as false."""
    et, at = col_of(event_time), col_of(arrival_time)
    ok = (et.isNotNull() & (et >= ts_literal(EVENT_TIME_FROM))
          & (et < ts_literal(EVENT_TIME_UNTIL)) & (et <= at))
    return F.coalesce(ok, F.lit(False))


def event_ts(event_time: str | Column = "event_time",
             arrival_time: str | Column = "arrival_time") -> Column:
    """Event time: the client time when trusted, else the arrival time."""
    return F.when(event_time_valid(event_time, arrival_time), col_of(event_time)) \
        .otherwise(col_of(arrival_time))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (bigint)."""
    micros = F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))
    return F.floor(micros / F.lit(1_000_000)).cast(T.LongType())


def utc_date(c: str | Column) -> Column:
    return F.to_date(col_of(c))


def year_month(c: str | Column) -> Column:
    return F.date_format(col_of(c), "yyyy-MM")


def json_entries(props: str | Column) -> Column:
    """The top-level entries of a JSON object as a map of texts; NULL when the text
    is NULL, invalid JSON, or a JSON value other than an object.  A key may occur
    several times."""
    return F.from_json(col_of(props), T.MapType(T.StringType(), T.StringType()), {"allowSingleQuotes": "false"})


def json_map(props: str | Column) -> Column:
    """As :func:`json_entries`, with the last value of repeated keys."""
    entries = json_entries(props)
    keys = F.array_distinct(F.map_keys(entries))
    last = F.transform(keys, lambda k: F.element_at(F.filter(F.map_entries(entries), lambda e: e["key"] == k), -1)["value"])
    return F.when(F.size(keys) == F.size(entries), entries).otherwise(F.map_from_arrays(keys, last))


def json_field(entries: Column, key: str, type_name: str) -> Column:
    """The value of ``key`` in a map of texts, cast to ``type_name``; NULL when
    absent or of another shape."""
    return F.try_element_at(entries, F.lit(key)).try_cast(type_name)
