"""Column expressions for parsing CSV text.

Spark's CSV reader applies one header to every file and ``from_csv`` needs a fixed schema, but
each price export has its own header. The patterns use possessive quantifiers throughout, so they
run in linear time and constant stack space on fields of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.times import fully_matches

_IN_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
# Quoting begins only at the start of a field. An unterminated quote runs to the end of the text.
_CELL = rf'(?:"{_IN_QUOTES}"?+)?+{_UNQUOTED}'
_RECORD = rf"\G(?:\A\uFEFF)?+(?:[ \t]*+\r?\n)*+(?![ \t]*+\z)({_CELL}(?:,{_CELL})*+)"
_DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_INTEGER = r"[+-]?(?:\d+(?:\.0*)?|\.0+)"


def records(text: Column) -> Column:
    """Split CSV text into records, keeping quotes and dropping the BOM and blank lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 1)


def parse_header(text: Column) -> Column:
    """Return the header record without parsing the rest, or an empty string if there is none."""
    return F.regexp_extract(text, _RECORD, 1)


def cells(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(cell: Column) -> Column:
    return F.when(
        cell.startswith('"'), F.regexp_replace(cell, r'\A"|"("?)', "$1")
    ).otherwise(cell)


def position_of(values: Column, value: str | bool) -> Column:
    """Return the 1-based position of the first ``value`` in an array, or null if it is absent."""
    position = F.array_position(values, value).cast("int")
    return F.when(position > 0, position)


def cell_at(row: Column | str, position: Column) -> Column:
    """Return the field at a 1-based position, or null if the position is null or out of bounds."""
    return F.try_element_at(row, position)


def empty_to_null(cell: Column) -> Column:
    return F.when(cell != "", cell)


def parse_decimal(cell: Column) -> Column:
    """Parse a plain decimal as a double; values like ``NaN``, ``N/A`` or ``1,200`` become null."""
    return F.when(fully_matches(cell, _DECIMAL), cell.try_cast("double"))


def parse_integer(cell: Column) -> Column:
    """Parse an integer, including forms like ``1200.0``, without casting through a double."""
    return F.when(
        fully_matches(cell, _INTEGER),
        cell.try_cast("decimal(19, 0)").try_cast("bigint"),
    )
