"""Column expressions for parsing CSV text into records and fields.

Spark's CSV reader assumes one dialect and one header for all files, and `from_csv` parses a single
record with a known number of fields. These expressions support files with differing headers.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from trainframe.functions.numbers import finite_or_null

_QUOTED_PATTERN = '"(?:[^"]++|"")*+"'

# Matches a decimal number in ASCII digits. Spark's cast would also accept 'NaN', 'inf' and '5.1f'.
_NUMBER_PATTERN = r" *+[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+ *+"


def _field_pattern(separator: str) -> str:
    return rf"(?:{_QUOTED_PATTERN})?+[^{re.escape(separator)}\r\n]*+"


def split_csv_records(text: Column, separator: str) -> Column:
    """Split CSV text into records, skipping empty lines. Quoted fields may contain line breaks."""
    field_regex = _field_pattern(separator)
    record_regex = rf"(?=[^\r\n]){field_regex}(?:{re.escape(separator)}{field_regex})*+"
    return F.regexp_extract_all(text, F.lit(record_regex), 0)


def fields(record: Column, separator: str) -> Column:
    """Split a record into fields, preserving their quotes."""
    prefixed_field_regex = F.lit(f"{re.escape(separator)}({_field_pattern(separator)})")
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(separator), record), prefixed_field_regex, 1
    )
    simple_split = F.split(record, re.escape(separator))
    return F.when(record.contains('"'), quote_aware_split).otherwise(simple_split)


def field_value(field: Column) -> Column:
    """Return the unquoted, unescaped value of a field, or null if it is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(~field.isin("", '""'), F.when(is_quoted, unquoted).otherwise(field))


def parse_float_field(field: Column) -> Column:
    """Parse a decimal field to the nearest 32-bit float, or null if non-numeric or on overflow."""
    is_number = field.rlike(rf'\A("?){_NUMBER_PATTERN}\1\z')
    return F.when(
        is_number, finite_or_null(F.replace(field, F.lit('"')).try_cast("float"))
    )
