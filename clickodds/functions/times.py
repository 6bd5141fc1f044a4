"""Calendar fields and epoch seconds for timezone-naive click timestamps, interpreted as UTC.

Values are never converted to timezone-aware timestamps, so results do not depend on the session
time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def epoch_seconds(ts: Column) -> Column:
    """Return whole seconds since 1970-01-01 00:00:00, rounded down."""
    days = F.unix_date(ts.cast("date")).cast("bigint")
    return days * SECONDS_PER_DAY + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def time_parts(time_column: str = "click_time") -> dict[str, Column]:
    """Return the derived time columns by name, for ``withColumns``. ``wday`` is 0 for Monday."""
    ts = F.col(time_column)
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "month": F.month(ts),
        "year": F.year(ts),
        "wday": F.weekday(ts),
        "epoch_seconds": epoch_seconds(ts),
    }


def truncate_to_hour(ts: Column) -> Column:
    """Truncate the timestamp to the start of the hour."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), zero, zero
    )


def within_day(seconds: Column) -> Column:
    """Return a signed duration modulo one day: 97200 gives 10800 and -10 gives 86390."""
    return F.pmod(seconds, F.lit(SECONDS_PER_DAY))
