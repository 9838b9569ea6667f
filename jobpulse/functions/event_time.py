"""Event time carried by version-1 (time-based) UUID keys.

A version-1 UUID stores a 60-bit count of 100 ns ticks since 1582-10-15
00:00:00 UTC, split over its first three groups: the third group's last three
hex digits are the high bits, then the second group, then the first group.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

HEX = "[0-9a-fA-F]"
# Canonical 8-4-4-4-12 hex form, any case, nothing else around it.
UUID_SHAPE = rf"^{HEX}{{8}}-{HEX}{{4}}-{HEX}{{4}}-{HEX}{{4}}-{HEX}{{12}}\z"
# The same form with version digit 1 (first digit of the third group).
V1_UUID = rf"^{HEX}{{8}}-{HEX}{{4}}-1{HEX}{{3}}-{HEX}{{4}}-{HEX}{{12}}\z"

# 100 ns ticks from the Gregorian calendar reform to the Unix epoch, and per second.
GREGORIAN_EPOCH_TICKS = 122192928000000000
TICKS_PER_SECOND = 10_000_000

WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def is_v1_uuid(key: Column) -> Column:
    """True for a canonical version-1 UUID; False otherwise, including NULL."""
    return F.coalesce(key.rlike(V1_UUID), F.lit(False))


def key_fault(key: Column) -> Column:
    """Why a key is not a usable version-1 UUID: 'null', 'malformed', 'wrong_version', or NULL if usable."""
    return (F.when(key.isNull(), F.lit("null"))
            .when(~key.rlike(UUID_SHAPE), F.lit("malformed"))
            .when(~key.rlike(V1_UUID), F.lit("wrong_version")))


def uuid_ticks(key: Column, validate: bool = True) -> Column:
    """The 60-bit timestamp of a version-1 UUID as BIGINT ticks; NULL for any other key.

    ``validate=False`` skips the shape check for keys already filtered with ``is_v1_uuid``.
    """
    hex_time = F.concat(F.substring(key, 16, 3), F.substring(key, 10, 4), F.substring(key, 1, 8))
    ticks = F.conv(hex_time, 16, 10).cast("bigint")
    return F.when(is_v1_uuid(key), ticks) if validate else ticks


def uuid_epoch_seconds(key: Column, validate: bool = True) -> Column:
    """Unix seconds of a version-1 UUID, floored (not truncated) before 1970; exact in integers."""
    ticks = uuid_ticks(key, validate) - F.lit(GREGORIAN_EPOCH_TICKS)
    whole = ticks - F.pmod(ticks, F.lit(TICKS_PER_SECOND))
    return F.round(whole / F.lit(TICKS_PER_SECOND)).cast("bigint")


def uuid_event_time(key: Column, validate: bool = True) -> Column:
    """Event time of a version-1 UUID key as a TIMESTAMP floored to the second."""
    return F.timestamp_seconds(uuid_epoch_seconds(key, validate))


def wire_time_text(ts: Column) -> Column:
    """A timestamp as the wire's text form, yyyy-MM-dd HH:mm:ss (session time zone, UTC for the jobs)."""
    return F.date_format(ts, WIRE_TIME_FORMAT)


WIRE_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_wire_time(text: Column) -> Column:
    """Strictly parse yyyy-MM-dd HH:mm:ss text as a UTC second; any other text gives NULL."""
    return F.when(text.rlike(WIRE_TIME_SHAPE), F.try_to_timestamp(text, F.lit(WIRE_TIME_FORMAT)))
