"""Date and time helpers that are independent of the session time zone.

Readings use local timestamps (``timestamp_ntz``). ``date_format`` and ``date_trunc`` would convert
them through the session time zone and shift any that fall into a DST gap.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lpad,
    make_dt_interval,
    minute,
    second,
    substring,
    unix_date,
)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def minute_label(local_time: Column) -> Column:
    """Format a local timestamp as ``yyyy-MM-dd HH:mm``."""
    return substring(local_time.cast("string"), 1, 16)


def two_digits(hour: Column) -> Column:
    return lpad(hour.cast("string"), 2, "0")


def hour_start(day: Column, hour: Column) -> Column:
    return day.cast("timestamp_ntz") + make_dt_interval(hours=hour)


def second_of_day(local_time: Column) -> Column:
    return F.hour(local_time) * 3600 + minute(local_time) * 60 + second(local_time)


def epoch_second(local_time: Column, utc_offset_hours: int = 0) -> Column:
    """Convert a local timestamp that is ``utc_offset_hours`` ahead of UTC to whole Unix epoch seconds."""
    epoch_days = unix_date(local_time.cast("date")).cast("bigint")
    return epoch_days * 86400 + second_of_day(local_time) - utc_offset_hours * 3600
