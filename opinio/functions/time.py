"""UTC calendar expressions that do not depend on the session time zone.

Spark renders timestamps in ``spark.sql.session.timeZone``.  Reports here
are defined on UTC days, hours and months, so these helpers shift through
the session zone explicitly (a no-op that Catalyst folds away when the
session already runs in UTC).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utc_wall(ts: Column | str) -> Column:
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def parse_utc(text: Column | str, fmt: str) -> Column:
    """Parse a UTC wall-clock string; null when it is not a valid time."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("+00:00")), F.lit(fmt + "xxx"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(_utc_wall(ts))


def utc_hour_of_day(ts: Column | str) -> Column:
    return F.hour(_utc_wall(ts))


def utc_truncate(unit: str, ts: Column | str) -> Column:
    """The instant that starts the UTC ``unit`` (hour, day, month) holding ``ts``."""
    return F.from_utc_timestamp(F.date_trunc(unit, _utc_wall(ts)), F.current_timezone())


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC month, as a date."""
    return F.trunc(utc_date(ts), "month")


def format_utc(ts: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    return F.date_format(_utc_wall(ts), fmt)
