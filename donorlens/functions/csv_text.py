"""Parse CSV content stored in a string column, where each row can have a different header.

``from_csv`` requires a fixed column order and does not expose a line's field count, so lines are split into
arrays instead. Quoted fields are supported; multiline fields are not.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'


def lines(body: Column) -> Column:
    """Split a file into non-empty lines, header first, stripping any leading byte order mark."""
    text = F.when(
        body.startswith(_BYTE_ORDER_MARK), F.substr(body, F.lit(2))
    ).otherwise(body)
    return F.array_remove(
        F.split(
            F.replace(F.coalesce(text, F.lit("")), F.lit("\r\n"), F.lit("\n")), "\n"
        ),
        "",
    )


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. The slower regex runs only on lines containing a quote."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape doubled quotes. Unquoted fields are unchanged."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def header(file_lines: Column) -> Column:
    """Return the column names from the first line, or null if there are no lines."""
    return F.transform(split_raw_fields(F.get(file_lines, 0)), unquote)


def may_have_columns(body: Column, column_names: Iterable[str]) -> Column:
    """Check that each name is a substring of the header line, to prefilter files without splitting them."""
    escaped_names = [name.replace('"', '""') for name in column_names]
    lookaheads = "".join(rf"(?=[^\n]*?{re.escape(name)})" for name in escaped_names)
    return body.rlike(rf"\A[{_BYTE_ORDER_MARK}\r\n]*+{lookaheads}")
