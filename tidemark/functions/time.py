"""Time expressions: minute buckets, ISO-8601 parsing and formatting.

All layers keep times as zoneless timestamps holding UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date and time joined by 'T' or a space, an optional fraction of
# a second and an optional 'Z' or +-HH:MM offset.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"

# Output form of times in published JSON: whole seconds and a 'Z'.
ISO_Z_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_of(ts: str | Column) -> Column:
    """Cut a zoneless timestamp to its minute (a one-minute tumbling bucket).

    ``date_trunc`` answers with a zoned timestamp, so the result is cast back
    to a zoneless one.
    """
    return F.date_trunc("minute", as_column(ts)).cast("timestamp_ntz")


def parse_iso_utc(text: str | Column) -> Column:
    """Read ISO-8601 text as a zoneless UTC timestamp cut to whole seconds.

    Text without an offset is UTC. Anything that is not a full date and time
    in the accepted form, or that names an impossible date, gives NULL. The
    conversion goes through epoch seconds, so it does not depend on the
    session time zone.
    """
    t = as_column(text)
    zoned = F.when(t.rlike(ZONE_SUFFIX_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))
    instant = zoned.try_cast("timestamp")
    seconds = F.unix_seconds(instant)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(t.rlike(ISO_TIME_PATTERN), F.timestamp_add("SECOND", seconds, epoch))


def format_iso_z(ts: str | Column) -> Column:
    """Format a zoneless UTC timestamp as ``YYYY-MM-DDTHH:MM:SSZ``."""
    return F.date_format(as_column(ts), ISO_Z_FORMAT)
