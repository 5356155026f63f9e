"""Column expressions that parse CSV with any number of fields and preserve quoted content.

As in most CSV dialects, quoting begins only at the start of a field; embedded quotes are doubled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPEN_QUOTE = '"(?:[^"]++|"")*+'
_CELL = rf"(?:{_OPEN_QUOTE})?+[^,\n]*+"


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether a line ends inside a quoted field."""
    text = F.concat(F.lit('"'), line) if starts_in_quotes else line
    has_unclosed_quote = text.rlike(rf"^(?:{_CELL},)*+{_OPEN_QUOTE}\z")
    return F.when(line.contains('"'), has_unclosed_quote).otherwise(starts_in_quotes)


def csv_records(document: Column) -> Column:
    """Split a CSV document into records, skipping empty lines."""
    records = F.regexp_extract_all(document, F.lit(rf"\G({_CELL}(?:,{_CELL})*+)\n?"), 1)
    return F.filter(records, lambda record: ~is_empty_line(record))


def is_empty_line(line: Column) -> Column:
    """Return whether a line is empty or contains only a carriage return."""
    return line.isin("", "\r")


def csv_cells(record: Column) -> Column:
    """Split a CSV record into unquoted field values, ignoring a trailing carriage return."""
    text = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    cells = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(rf"\G,({_CELL})"), 1)

    def unquote(cell: Column) -> Column:
        inner = F.regexp_replace(cell, r'^"((?:[^"]++|"")*+)"?', "$1")
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(cell.startswith('"'), unescaped).otherwise(cell)

    return F.when(record.contains('"'), F.transform(cells, unquote)).otherwise(
        F.split(text, ",")
    )
