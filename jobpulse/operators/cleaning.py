"""From topic messages or raw-table rows to clean funnel events.

Cleaning rules, shared by every funnel job:

- drop events with NULL job_id or NULL event time;
- keep only the four funnel event types, matched exactly;
- a NaN job_id, and a NULL or NaN publisher, campaign or ad group id, become 0;
- a click's NULL or NaN bid becomes 0; other events keep their bid, which no
  measure uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from jobpulse.functions.event_time import is_v1_uuid, parse_wire_time, uuid_event_time
from jobpulse.functions.wire import decoded_fields, message_text, parse_typed
from jobpulse.schemas import CLICK, FUNNEL_TYPES

EVENT_COLUMNS = ["ts", "job_id", "custom_track", "bid", "campaign_id", "group_id", "publisher_id"]


def zero_if_missing(c: Column) -> Column:
    """NULL or NaN becomes 0."""
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Parse every message once into the seven typed fields, keeping the named columns.

    Adds ``is_object`` (the payload was a JSON object), ``ts_text`` (the wire
    ts as text; a non-string ts shows as its JSON text, which never parses) and
    ``ts`` (its strict parse).

    The typed fields leave through a one-row generator. Filters on them (the
    funnel's cleaning) therefore stay above it: predicate pushdown would
    otherwise copy the JSON parse into a filter at the scan, once per field the
    filter reads, and parse every message several times.
    """
    text = message_text(F.col("value"))
    parsed = messages.select(*keep, text.alias("_text")).withColumn("_typed", parse_typed(F.col("_text")))
    is_object, ts_text, *fields = decoded_fields(F.col("_text"), F.col("_typed"))
    decoded = F.struct(is_object, ts_text.alias("ts_text"), *fields, parse_wire_time(ts_text).alias("ts"))
    return parsed.select(*keep, F.inline(F.array(decoded)))


def parse_wire_events(messages: DataFrame) -> DataFrame:
    """One row per message with broker position, broker time and the seven typed event fields."""
    return decode_messages(messages).select("partition", "offset", "timestamp", *EVENT_COLUMNS)


def keep_funnel_events(events: DataFrame, check_ts: bool = True) -> DataFrame:
    """Drop unusable events and keep the four funnel types (exact match).

    ``check_ts=False`` skips the event-time check when the caller has already
    guaranteed it (raw-table events keyed by a valid version-1 UUID).
    """
    keep = F.col("job_id").isNotNull() & F.col("custom_track").isin(*FUNNEL_TYPES)
    return events.where(keep & F.col("ts").isNotNull() if check_ts else keep)


def fill_funnel_events(events: DataFrame) -> DataFrame:
    """Zero-fill ids and click bids as the funnel defines; keeps every other column."""
    is_click = F.col("custom_track") == F.lit(CLICK)
    return events.withColumns({
        "job_id": F.nanvl(F.col("job_id"), F.lit(0.0)),
        "publisher_id": zero_if_missing(F.col("publisher_id")),
        "campaign_id": zero_if_missing(F.col("campaign_id")),
        "group_id": zero_if_missing(F.col("group_id")),
        "bid": F.when(is_click, zero_if_missing(F.col("bid"))).otherwise(F.col("bid")),
    })


def clean_funnel_events(messages: DataFrame) -> DataFrame:
    """Topic messages to clean funnel events, one row per kept message (repeats kept)."""
    events = parse_wire_events(messages)
    return fill_funnel_events(keep_funnel_events(events)).select(
        "partition", "offset", "ts", "job_id", "custom_track", "bid", "campaign_id", "group_id", "publisher_id")


def store_funnel_events(store: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw-table rows to clean funnel events, with event time taken from the create_time key.

    Rows whose key is not a version-1 UUID are dropped first (the key's shape
    guarantees an event time); the client's ``ts`` text is ignored. ``free_bid`` records whether a click's original bid was
    NULL, NaN or 0, before the fill. Extra raw columns named in ``keep`` are
    carried along (Catalyst prunes whatever a report does not use).
    """
    bid = F.col("bid")
    events = store.where(is_v1_uuid(F.col("create_time"))).select(
        uuid_event_time(F.col("create_time"), validate=False).alias("ts"),
        "job_id", "custom_track", "bid", "campaign_id", "group_id", "publisher_id",
        (bid.isNull() | F.isnan(bid) | (bid == F.lit(0.0))).alias("free_bid"),
        *keep,
    )
    return fill_funnel_events(keep_funnel_events(events, check_ts=False))
