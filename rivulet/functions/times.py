"""Time text parsing.

Document times are zone-less ISO-8601 text: ``yyyy-MM-ddTHH:mm:ss`` with an
optional fraction of 1 to 6 digits.  Anything else -- empty, malformed, an
impossible calendar date, or text carrying a zone offset -- is not a valid time.
A cast alone would silently drop an offset, so the shape is checked first and the
cast only decides whether the calendar date is real.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a valid document time (the cast then rejects impossible dates).
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# Survey answer times: month, day and hour may lack leading zeros in the first form.
SURVEY_SLASH_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z"
SURVEY_SLASH_FORMAT = "M/d/yyyy H:mm"
SURVEY_DASH_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
SURVEY_DASH_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_time(c) -> Column:
    """Zone-less timestamp of valid ISO text, else null (never raises)."""
    c = _col(c)
    return F.when(c.rlike(ISO_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def invalid_time_text(c) -> Column:
    """True when the text is present and non-empty but not a valid ISO time."""
    c = _col(c)
    return F.coalesce(c.isNotNull() & (c != "") & iso_time(c).isNull(), F.lit(False))


def strict_iso_time(c, label: str = "time") -> Column:
    """Like :func:`iso_time`, but raise on non-empty text that is not valid."""
    c = _col(c)
    return F.when(invalid_time_text(c),
                  F.raise_error(F.concat(F.lit(f"invalid {label} text: "), c))
                  ).otherwise(iso_time(c))


def survey_time(c) -> Column:
    """Timestamp of a survey answer time in either accepted form, else null."""
    c = _col(c)
    return (F.when(c.rlike(SURVEY_SLASH_PATTERN), F.try_to_timestamp(c, F.lit(SURVEY_SLASH_FORMAT)))
            .when(c.rlike(SURVEY_DASH_PATTERN), F.try_to_timestamp(c, F.lit(SURVEY_DASH_FORMAT))))


def survey_date(c) -> Column:
    """Date part of a survey answer time, else null."""
    return F.to_date(survey_time(c))


def invalid_survey_time(c) -> Column:
    """True when the answer time text is present and non-empty but unreadable."""
    c = _col(c)
    return F.coalesce(c.isNotNull() & (c != "") & survey_time(c).isNull(), F.lit(False))


def ntz_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp.

    Computed without the session time zone, so differences stay exact across
    daylight-saving changes whatever the session zone is.
    """
    ts = _col(ts)
    # The difference of two zone-less times is exact; timestamp_diff would use the session zone.
    since = ts.cast("timestamp_ntz") - _epoch_ntz()
    days, hours, minutes, seconds = (F.extract(F.lit(part), since) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return (((days.cast("long") * 24 + hours) * 60 + minutes) * 60_000_000
            + (seconds * 1_000_000).cast("long"))


def ntz_from_micros(micros) -> Column:
    """The zone-less timestamp ``micros`` microseconds after 1970-01-01 00:00 (inverse of
    :func:`ntz_micros`)."""
    seconds = (_col(micros).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return _epoch_ntz() + F.make_dt_interval(secs=seconds)  # timestamp_add would use the session zone


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def minutes_between(start: Column, end: Column) -> Column:
    """(end - start) in minutes as a double, microsecond precision."""
    return (ntz_micros(end) - ntz_micros(start)) / 60_000_000.0


def hours_between(start: Column, end: Column) -> Column:
    """(end - start) in hours as a double, microsecond precision."""
    return (ntz_micros(end) - ntz_micros(start)) / 3_600_000_000.0


def add_interval(ts: Column, amount: Column, unit: str) -> Column:
    """Add a per-row number of units (MINUTE, HOUR, DAY, ...) to a timestamp."""
    return F.timestamp_add(unit, amount, ts)


def iso_text(ts) -> Column:
    """ISO-8601 text of a zone-less timestamp; the fraction appears only when non-zero."""
    return F.translate(_col(ts).cast("timestamp_ntz").cast("string"), " ", "T")


def ntz_hour(ts) -> Column:
    """A zone-less timestamp cut to the hour, whatever the session time zone."""
    micros = ntz_micros(ts)
    return ntz_from_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
