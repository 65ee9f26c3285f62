"""CSV field parsing with RFC 4180 quoting.

A field that starts with a quote extends to the next unescaped quote; quotes inside it are escaped
by doubling. A quote in an unquoted field is a literal character, as in Python's ``csv``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.numeric import as_column

# All quantifiers are possessive, so long fields cannot overflow the regex engine's stack.
_OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_UNQUOTED_FIELD = r'(?!")[^,]*+'
_VALID_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"|{_UNQUOTED_FIELD})'
_TERMINATED_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"[^,]*+|{_UNQUOTED_FIELD})'


def strip_trailing_cr(line: Column | str) -> Column:
    """Remove a trailing carriage return from the line."""
    line = as_column(line)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def plain_cells(line: Column | str) -> Column:
    """Split a line on commas, treating quotes as literal characters."""
    return F.split(line, ",")


def quoted_cells(record: Column | str) -> Column:
    """Split a record into fields and unquote them; return an empty array if it is malformed."""
    record = as_column(record)

    def unquote(field: Column) -> Column:
        inner = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), inner).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_VALID_FIELD})")
    )
    return (
        F.when(~record.contains('"'), plain_cells(record))
        .when(
            record.rlike(rf"\A(?:{_VALID_FIELD},)*+{_VALID_FIELD}\z"),
            F.transform(fields, unquote),
        )
        .otherwise(F.array())
    )


def ends_in_quotes(line: Column | str, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field, so its record continues on the next line."""
    text = F.concat(F.lit('"'), line) if starts_in_quotes else as_column(line)
    has_quote = as_column(line).contains('"')
    is_open = text.rlike(rf"\A(?:{_TERMINATED_FIELD},)*+{_OPEN_QUOTED_FIELD}\z")
    return F.when(has_quote, is_open).otherwise(starts_in_quotes)
