"""Helpers for CSV lines stored in a column, such as lines extracted from an archive.

`from_csv` pads short lines, truncates long ones and requires one schema for all rows. The release
files vary in column count and a line can be rejected for its field count, so lines are parsed into arrays.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    greatest,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
    replace,
    rpad,
    split,
    substr,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, StructType

from dockcast.functions import parsing

# Matches a field and its leading comma.
_FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+"?)?[^,]*+)'

# Matches a quoted segment, starting at a field's opening quote or at the second quote of an escaped pair.
_QUOTED_TEXT_PATTERN = r'(?:(\n)"|\G("))([^"]*+)"?'


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields. Quotes are escaped by doubling; an unclosed quote extends to the end of the line.

    Lines never contain a newline, so it is used as the intermediate delimiter. Nearly all lines
    quote either no fields or every field, and take a fast path that skips regex parsing.
    """
    none_quoted = replace(line, lit(","), lit("\n"))
    all_quoted = replace(substring(line, 2, length(line) - 2), lit('","'), lit("\n"))
    delimited = regexp_replace(concat(lit(","), line), _FIELD_PATTERN, "\n$1")
    unescaped = (
        when(~line.contains('"'), none_quoted)
        .when(
            line.startswith('"') & line.endswith('"') & ~all_quoted.contains('"'),
            all_quoted,
        )
        .otherwise(
            substr(regexp_replace(delimited, _QUOTED_TEXT_PATTERN, "$1$2$3"), lit(2))
        )
    )
    return split(unescaped, "\n")


def get_field_by_name(fields: Column, header: Column, name: str) -> Column:
    """Return the field for the first header column matching `name`, or null if missing from the header or line."""
    return get(fields, (array_position(header, name) - 1).cast("int"))


def _cast_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return parsing.integer(text, data_type)
    if isinstance(data_type, DoubleType):
        return parsing.decimal(text)
    if isinstance(data_type, DateType):
        return parsing.parse_iso_date(text)
    return parsing.null_if_empty(text)


def cast_fields(fields: Column, schema: StructType) -> dict[str, Column]:
    """Cast fields to `schema` by position. Empty and malformed values become null."""
    return {
        column.name: _cast_field(get(fields, position), column.dataType)
        for position, column in enumerate(schema)
    }


def format_decimal(number: Column) -> Column:
    """Format a double at full precision without the scientific notation Spark uses below 0.001 and from 1e7 up."""
    text = number.cast("string")
    sign = when(number < 0, "-").otherwise("")
    digits = regexp_replace(text, r"\A-|\.|0*E.*", "")
    exponent = substring_index(text, "E", -1).try_cast("int")
    small_formatted = concat(sign, lit("0."), repeat(lit("0"), -exponent - 1), digits)
    padded_digits = rpad(digits, greatest(length(digits), exponent + 2), "0")
    large_formatted = concat(sign, overlay(padded_digits, lit("."), exponent + 2, 0))
    return (
        when(~text.contains("E"), text)
        .when(exponent < 0, small_formatted)
        .otherwise(large_formatted)
    )
