"""DuckDB SQL equivalents of the column parsers in `parsing`."""


def parse_status_time(column: str) -> str:
    """Return SQL that parses a status time as a timestamp."""
    return rf"""CASE WHEN regexp_full_match({column}, '\d{{4}}(-\d\d-|/\d\d/)\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND NOT starts_with({column}, '0000')
        THEN try_strptime(replace({column}, '/', '-'), '%Y-%m-%d %H:%M:%S') END"""


def parse_iso_date(column: str) -> str:
    """Return SQL that parses `yyyy-MM-dd` as a date."""
    return rf"""CASE WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\d') AND NOT starts_with({column}, '0000')
        THEN try_strptime({column}, '%Y-%m-%d')::DATE END"""


def parse_us_date(column: str) -> str:
    """Return SQL that parses `M/d/yyyy` as a date, ignoring anything after the first space."""
    date_part = f"split_part({column}, ' ', 1)"
    return rf"""CASE WHEN regexp_full_match({date_part}, '\d\d?/\d\d?/\d{{4}}') AND NOT ends_with({date_part}, '0000')
        THEN try_strptime({date_part}, '%m/%d/%Y')::DATE END"""


def parse_us_timestamp(column: str) -> str:
    """Return SQL that parses `M/d/yyyy H:mm` as a timestamp."""
    return rf"""CASE WHEN regexp_full_match({column}, '\d\d?/\d\d?/\d{{4}} ([01]?\d|2[0-3]):[0-5]\d')
        AND NOT contains({column}, '/0000') THEN try_strptime({column}, '%m/%d/%Y %H:%M') END"""


def parse_zip_code(column: str) -> str:
    """Return SQL that parses a ZIP code as an integer."""
    return rf"CASE WHEN regexp_full_match({column}, ' *\d{{1,9}} *') THEN trim({column})::INTEGER END"
