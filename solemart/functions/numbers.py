"""Parse numbers from strings. Unparseable values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from solemart.functions.text import WHITE_SPACE
from solemart.schemas import PRICE

_UNSIGNED_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = rf"^[+-]?{_UNSIGNED_PATTERN}(?:[eE][+-]?[0-9]+)?\z"
_NOT_DIGIT_OR_DOT = "[^0-9.]+"


def parse_money(text: str) -> Column:
    """Parse a price such as "$1,097.00". Only digits and dots are kept, so "-50" becomes 50."""
    return F.regexp_replace(F.expr(text), _NOT_DIGIT_OR_DOT, "").try_cast(PRICE)


def money_status(text: str, price: str) -> Column:
    """Classify ``text``, given its parsed ``price``, as ok, blank, malformed or overflow."""
    numeric_text = f"regexp_replace({text}, '{_NOT_DIGIT_OR_DOT}', '')"
    return F.expr(rf"""CASE WHEN {price} IS NOT NULL THEN 'ok'
                  WHEN {numeric_text} RLIKE r'^{_UNSIGNED_PATTERN}\z' THEN 'overflow'
                  WHEN {numeric_text} <> '' THEN 'malformed'
                  ELSE 'blank'
             END""")


def parse_decimal(text: str, kind: DecimalType) -> Column:
    """Parse a decimal with optional sign, exponent and padding, using HALF_UP rounding.

    Values that underflow a double, such as 1e-99999999, short-circuit to 0 because rescaling
    them as decimals would stall a task for minutes.
    """
    trimmed = f"btrim({text}, '{WHITE_SPACE}')"
    return F.expr(rf"""CASE WHEN {text} RLIKE r'^{_UNSIGNED_PATTERN}\z' THEN {text}
                  WHEN {trimmed} RLIKE r'{_NUMBER_PATTERN}'
                  THEN IF(try_cast({trimmed} AS double) = 0, '0', {trimmed})
             END""").try_cast(kind)


def parse_integer(text: str) -> Column:
    """Parse a 32-bit integer, accepting "3.0" and "1e3" but not "3.5"."""
    number = f"try_cast({text} AS double)"
    is_integer = (
        f"trim({text}) RLIKE r'{_NUMBER_PATTERN}' AND {number} = rint({number})"
    )
    return F.expr(f"try_cast(IF({is_integer}, {number}, NULL) AS int)")
