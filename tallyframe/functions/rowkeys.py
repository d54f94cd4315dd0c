"""Column expressions for keyed page-view rows and keyed-store cell values.

A page-view row key is 24 bytes: the raw 16-byte MD5 digest of the UTF-8 user
id, then the event time as a big-endian signed 64-bit count of epoch
milliseconds. Hashing first spreads users over the key space; the time suffix
keeps one user's views in time order. The user cannot be recovered from a key.

Everything here is a built-in expression, so it stays inside whole-stage code
generation and never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_LENGTH = 24
DIGEST_LENGTH = 16

# Epoch milliseconds of 0001-01-01T00:00:00Z and 10000-01-01T00:00:00Z
# (proleptic Gregorian): an instant is representable when it lies in between.
MIN_VALID_MS = -62_135_596_800_000
END_VALID_MS = 253_402_300_800_000

# Time given to a view whose key cannot be decoded.
BAD_TIME = -1

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

UTC_NAMES = ("UTC", "Etc/UTC", "Z", "GMT", "Etc/GMT", "+00:00")


def utf8(text: Column) -> Column:
    """UTF-8 bytes of a string."""
    return F.encode(text, "UTF-8")


def md5_digest(text: Column) -> Column:
    """Raw 16-byte MD5 digest of the UTF-8 bytes of ``text``."""
    return F.unhex(F.md5(utf8(text)))


def big_endian_long(value: Column) -> Column:
    """8-byte big-endian two's-complement encoding of a bigint."""
    return F.unhex(F.lpad(F.hex(value.cast("long")), 16, "0"))


def big_endian_int(value: Column) -> Column:
    """4-byte big-endian two's-complement encoding of a value in int range.

    ``hex`` of a bigint is its 64-bit two's complement, so the low 32 bits are
    the last eight hex digits once the text is padded to sixteen.
    """
    return F.unhex(F.substring(F.lpad(F.hex(value.cast("long")), 16, "0"), 9, 8))


def page_view_key(user_id: Column, ts_ms: Column) -> Column:
    """24-byte row key of a view; NULL when the user or the time is NULL."""
    return F.concat(md5_digest(user_id), big_endian_long(ts_ms))


def key_length(row_key: Column) -> Column:
    """Byte length of a binary key."""
    return F.octet_length(row_key)


def stored_time(row_key: Column) -> Column:
    """Bytes 17-24 of ``row_key`` as a signed 64-bit big-endian number.

    NULL when the key is shorter than 24 bytes; bytes after the 24th are
    ignored. ``conv`` to a negative base reads the hex as a signed value.
    """
    return F.when(
        key_length(row_key) >= KEY_LENGTH,
        F.conv(F.hex(F.substring(row_key, DIGEST_LENGTH + 1, 8)), 16, -10).cast("long"),
    )


def in_valid_range(ts_ms: Column) -> Column:
    """True when epoch milliseconds fall within years 1 to 9999 in UTC."""
    return ts_ms.between(F.lit(MIN_VALID_MS), F.lit(END_VALID_MS - 1))


def view_time(ts_ms: Column) -> Column:
    """``ts_ms`` when it is a valid instant, else -1 (NULL stays NULL)."""
    return F.when(in_valid_range(ts_ms), ts_ms).otherwise(F.when(ts_ms.isNotNull(), F.lit(BAD_TIME)))


def key_time(row_key: Column) -> Column:
    """Event time decoded from a row key, -1 when it cannot be decoded."""
    return F.coalesce(view_time(stored_time(row_key)), F.lit(BAD_TIME).cast("long"))


def key_ok(row_key: Column) -> Column:
    """True when the key holds 24 bytes or more and a valid instant."""
    return F.coalesce(in_valid_range(stored_time(row_key)), F.lit(False))


def key_fault(row_key: Column) -> Column:
    """Why a key cannot be decoded: ``short_key``, ``time_out_of_range`` or
    NULL for a good key."""
    return (
        F.when(key_length(row_key) < KEY_LENGTH, F.lit("short_key"))
        .when(~in_valid_range(stored_time(row_key)), F.lit("time_out_of_range"))
    )


def hour_of_day(ts_ms: Column, tz: str = "UTC") -> Column:
    """Hour (0-23) of an epoch-millisecond instant in zone ``tz``, as bigint.

    UTC is pure arithmetic. Other zones shift a zone-less UTC wall clock with
    ``convert_timezone``, which uses the time-zone database and ignores the
    session time zone. Invalid instants must be mapped (e.g. by ``view_time``)
    before calling this for a zone other than UTC.
    """
    if tz in UTC_NAMES:
        return F.floor(F.pmod(ts_ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("long")
    utc_wall_clock = F.timestamp_add("MILLISECOND", ts_ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock)
    return F.hour(local).cast("long")
