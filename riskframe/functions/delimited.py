"""Column expressions for splitting and classifying the fields of a CSV line.

``from_csv`` pads short lines, trims numbers and does not report why a line is malformed, so incoming lines are
split with a regex instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value.
NULL_MARKERS = ("", "NA", "NaN", "null")

INTEGER = r"\A[+-]?[0-9]++\z"
DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# A quote is special only at the start of a field. Possessive quantifiers keep matching linear in the line length.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|(?!"))[^,]*+'


def _unquoted(field: Column) -> Column:
    quoted_text = F.regexp_extract(field, r'\A"((?:[^"]++|"")*+)"', 1)
    suffix = F.regexp_replace(field, rf"\A{_QUOTED}", "")
    content = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), content).otherwise(field)


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields. Return null if a quoted field is unterminated."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), F.transform(fields, _unquoted)
    )


def marker_to_null(field: Column) -> Column:
    return F.when(~field.isin(*NULL_MARKERS), field)
