"""Strict parsers for the string formats in the raw inputs.

Each parser returns null for malformed input and never raises, even in ANSI mode. Spark's casts alone
are too lenient (they trim whitespace and accept exponents, zone suffixes and partial dates), so the
format is validated first and the cast then checks the range.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substring,
    when,
)
from pyspark.sql.types import DataType

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_CLOCK_TIME_PATTERN = r"\A(?:[01]\d|2[0-3]):[0-5]\d\z"
_US_DATE_PATTERN = r"(\d\d?)/(\d\d?)/(?!0000)(\d{4})"
_ZIP_CODE_PATTERN = r"\A *\d{1,9} *\z"
_DECIMAL_PATTERN = r"\A-?\d+(?:\.\d+)?\z"


def _reformat_with_regex(text: Column, pattern: str, replacement: str) -> Column:
    """Substitute the capture groups of `pattern` into `replacement`. Non-matching input leaves all groups empty."""
    return regexp_replace(text, rf"(?s)\A(?:{pattern}|.*)\z", replacement)


def byte_substring(text: Column, start: int, length: int) -> Column:
    """Extract a substring by byte offset, which avoids decoding every character before `start`."""
    return substring(text.cast("binary"), start, length).cast("string")


def _ends_in_digit(text: Column) -> Column:
    return byte_substring(text, -1, 1).between("0", "9")


def status_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss`, with dashes or slashes, as a local timestamp.

    This runs on every status reading, and a regex would cost more than the cast. Once the separator
    positions and the trailing digit are validated, the cast itself accepts only digits between them.
    """
    encoded = text.cast("binary")
    separators = concat(
        *[substring(encoded, position, 1) for position in (5, 8, 11, 14, 17)]
    ).cast("string")
    has_valid_format = (
        (octet_length(text) == 19)
        & separators.isin("-- ::", "// ::")
        & _ends_in_digit(text)
    )
    normalized = replace(text, lit("/"), lit("-"))
    return when(
        has_valid_format & ~text.startswith("0000"),
        normalized.try_cast("timestamp_ntz"),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse `yyyy-MM-dd` as a date."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def validate_clock_time(text: Column) -> Column:
    """Return the string if it is a valid `HH:mm` time, otherwise null."""
    return when(text.rlike(_CLOCK_TIME_PATTERN), text)


def us_date(text: Column) -> Column:
    """Parse `M/d/yyyy` as a date, ignoring anything after the first space."""
    return _reformat_with_regex(
        text, _US_DATE_PATTERN + "(?: .*)?", "$3-$1-$2"
    ).try_cast("date")


def us_time(text: Column) -> Column:
    """Parse `M/d/yyyy H:mm` as a local timestamp."""
    return _reformat_with_regex(
        text, _US_DATE_PATTERN + r" (\d\d?:\d\d)", "$3-$1-$2 $4"
    ).try_cast("timestamp_ntz")


def parse_batch_time(text: Column) -> Column:
    """Parse a forecast batch name (`yyyy-MM-dd-HH-mm`) as a local timestamp."""
    pattern = r"(?!0000)(\d{4}-\d\d-\d\d)-(\d\d)-(\d\d)"
    return _reformat_with_regex(text, pattern, "$1 $2:$3").try_cast("timestamp_ntz")


def zip_code(text: Column) -> Column:
    """Parse a ZIP code of one to nine digits as an integer, allowing surrounding spaces."""
    return when(text.rlike(_ZIP_CODE_PATTERN), text.try_cast("int"))


def integer(text: Column, data_type: DataType | str = "int") -> Column:
    """Parse digits with an optional minus sign as `data_type`, returning null on overflow."""
    begins_with_minus_or_digit = byte_substring(text, 1, 1).between("-", "9")
    return when(
        begins_with_minus_or_digit & _ends_in_digit(text), text.try_cast(data_type)
    )


def decimal(text: Column) -> Column:
    """Parse an integer with an optional fractional part as a double."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)
