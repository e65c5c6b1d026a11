"""Parse CSV lines into arrays of cells, for files whose columns are only known from their header."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

NULL_VALUES = ("", "NA")
INTEGER_PATTERN = "-?[0-9]{1,18}"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Matches a quoted or unquoted cell and its trailing comma. Possessive quantifiers keep matching linear in cell length.
_CELL_PATTERN = r'\G( *+"[^"]*+(?:""[^"]*+)*+" *+|[^,]*+),'


def split_cells(line: Column) -> Column:
    """Split a line on commas outside double quotes, then unquote and trim each cell.

    Most lines contain neither quotes nor spaces and use a plain split as a fast path.
    """
    cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_PATTERN))
    cleaned_cells = transform(cells, lambda cell: _unquote(trim(cell)))
    return when(line.contains('"') | line.contains(" "), cleaned_cells).otherwise(
        split(line, ",")
    )


def is_missing(cell: Column) -> Column:
    return cell.isNull() | cell.isin(*NULL_VALUES)


def matches(cell: Column, pattern: str) -> Column:
    return cell.rlike(rf"\A(?:{pattern})\z")


def _unquote(cell: Column) -> Column:
    content = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), trim(content)).otherwise(cell)
