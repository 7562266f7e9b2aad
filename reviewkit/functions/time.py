"""Calendar arithmetic on epoch seconds that ignores the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _local_datetime(epoch_s, tz: str) -> Column:
    col = F.col(epoch_s) if isinstance(epoch_s, str) else epoch_s
    utc = F.timestamp_add("SECOND", col, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if tz.upper() == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def epoch_to_year(epoch_s, tz: str = "UTC") -> Column:
    """Calendar year, in zone ``tz``, of the instant ``epoch_s`` seconds after 1970-01-01 UTC.

    The result does not depend on ``spark.sql.session.timeZone``.
    """
    return F.year(_local_datetime(epoch_s, tz)).cast("int")


def epoch_to_month(epoch_s) -> Column:
    """First day of the UTC calendar month of the instant ``epoch_s``."""
    return F.trunc(_local_datetime(epoch_s, "UTC").cast("date"), "month")


def utc_date(ts) -> Column:
    """Calendar date of a TIMESTAMP_NTZ column holding UTC wall-clock times.

    Zone-free timestamps make the date independent of the session time zone.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(col.cast("timestamp_ntz"))
