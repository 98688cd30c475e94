"""Times written as text, read without regard to the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WALL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def utc_seconds(time: Column) -> Column:
    """Seconds since 1970 of a text ``yyyy-MM-dd HH:mm:ss`` in UTC; NULL for any other text."""

    def part(start: int) -> Column:
        return F.substring(time, start, 2).cast("bigint")

    day = F.unix_date(F.substring(time, 1, 10).try_cast("date")).cast("bigint")
    return F.when(time.rlike(WALL_TIME), day * 86400 + part(12) * 3600 + part(15) * 60 + part(18))


def checked_utc_seconds(time: Column, what: str = "time") -> Column:
    """As ``utc_seconds``, but a text that is no such time fails the job with an error that shows it."""
    seconds = utc_seconds(time)
    return F.when(time.isNotNull() & seconds.isNull(), F.raise_error(F.concat(F.lit(f"invalid {what}: "), time))).otherwise(seconds)


def checked_date(day: Column, what: str = "date") -> Column:
    """The date of a text ``yyyy-MM-dd``; any other text fails the job with an error that shows it."""
    date = F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), day.try_cast("date"))
    return F.when(day.isNotNull() & date.isNull(), F.raise_error(F.concat(F.lit(f"invalid {what}: "), day))).otherwise(date)
