"""Date and timestamp helpers. All results are independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from solemart.functions.columns import ColumnOrName
from solemart.functions.text import SPACE_CLASS
from solemart.schemas import DATE, INSTANT

# The three date formats of the sales export. Two-digit years >= 69 map to 19xx.
_PADDING_PATTERN = f"[{SPACE_CLASS}]*+"
_ISO_PATTERN = rf"^{_PADDING_PATTERN}((?!0000)[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?){_PADDING_PATTERN}\z"
_US_LONG_PATTERN = rf"^{_PADDING_PATTERN}([0-9][0-9]?)/([0-9][0-9]?)/((?!0000)[0-9]{{4}}){_PADDING_PATTERN}\z"
_US_SHORT_PATTERN = (
    rf"^{_PADDING_PATTERN}([0-9][0-9]?)/([0-9][0-9]?)/([0-9][0-9]){_PADDING_PATTERN}\z"
)
_CENTURY_PIVOT = "69"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECOND_PATTERN = r":[0-5][0-9](?:\.[0-9]+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"

_SECONDS_PER_DAY = 86_400


def parse_export_date(text: str) -> Column:
    """Parse a date in yyyy-M-d, M/d/yyyy or M/d/yy format; return null if it is invalid."""
    century = f"IF(substring_index({text}, '/', -1) >= '{_CENTURY_PIVOT}', '19', '20')"
    return F.expr(f"""CASE WHEN {text} RLIKE r'{_US_LONG_PATTERN}'
                 THEN regexp_replace({text}, r'{_US_LONG_PATTERN}', '$3-$1-$2')
                 WHEN {text} RLIKE r'{_US_SHORT_PATTERN}'
                 THEN {century} || regexp_replace({text}, r'{_US_SHORT_PATTERN}', '$3-$1-$2')
                 WHEN {text} RLIKE r'{_ISO_PATTERN}'
                 THEN regexp_extract({text}, r'{_ISO_PATTERN}')
            END""").try_cast(DATE)


def export_date_format(text: str, date: str) -> Column:
    """Classify ``text``, given its parsed ``date``, as iso, us_long, us_short, blank or invalid."""
    return F.expr(
        rf"""CASE WHEN coalesce({text}, '') RLIKE r'^{_PADDING_PATTERN}\z' THEN 'blank'
                  WHEN {date} IS NULL THEN 'invalid'
                  WHEN contains({text}, '-') THEN 'iso'
                  WHEN {text} RLIKE r'{_US_LONG_PATTERN}' THEN 'us_long'
                  ELSE 'us_short'
             END"""
    )


def parse_iso_date(text: str) -> Column:
    """Parse the date part of an ISO 8601 string, ignoring any valid time and offset."""
    pattern = rf"^{_DATE_PATTERN}(?:{_HOUR_MINUTE_PATTERN}(?:{_SECOND_PATTERN})?{_UTC_OFFSET_PATTERN}?)?\z"
    return F.expr(f"try_cast(IF({text} RLIKE r'{pattern}', {text}, NULL) AS date)")


def parse_iso_instant(text: str) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    return F.expr(
        rf"""CASE WHEN {text} RLIKE r'^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECOND_PATTERN}{_UTC_OFFSET_PATTERN}\z' THEN {text}
                  WHEN {text} RLIKE r'^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECOND_PATTERN}\z' THEN {text} || 'Z'
                  WHEN {text} RLIKE r'^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_UTC_OFFSET_PATTERN}\z'
                  THEN regexp_replace({text}, '{_HOUR_MINUTE_PATTERN}', '$0:00')
                  WHEN {text} RLIKE r'^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}\z' THEN {text} || ':00Z'
                  WHEN {text} RLIKE r'^{_DATE_PATTERN}\z' THEN {text} || 'T00:00:00Z'
             END"""
    ).try_cast(INSTANT)


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"
    )


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def week_start(date: ColumnOrName) -> Column:
    """Truncate a date to the start of its week (Monday)."""
    return F.trunc(date, "week")


def utc_or_now(timestamp: datetime | None) -> datetime:
    """Convert ``timestamp`` to UTC, defaulting to now. Naive datetimes are assumed to be UTC."""
    if timestamp is None:
        return datetime.now(timezone.utc)
    return timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc).astimezone(
        timezone.utc
    )
