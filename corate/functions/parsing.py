"""Field splitting and typing for raw delimited lines.

The delimited dumps follow the classic split-on-a-delimiter convention in which
trailing empty fields do not count (``"17::"`` has one field, ``"1::2::::9"``
five).  Ids are 64-bit integers after trimming blanks; ratings are decimal
numbers or ``NaN``.  Everything here is a JVM-side column expression, so a
parse runs inside whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiters of the two file layouts, as regular expressions for ``split``.
COLON = "::"
TAB = "\t"
PIPE = "[|]"

# Characters removed by "trimming blanks": space, tab, carriage return, newline.
_BLANKS = "^[ \\t\\r\\n]+|[ \\t\\r\\n]+$"
_INTEGER = "^[+-]?[0-9]+$"
_NUMBER = "^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$"


def delimiter_for(file_name: Column, colon_suffix: str = ".dat") -> Column:
    """The split pattern of a rating file: ``::`` for ``*.dat``, tab otherwise."""
    return F.when(file_name.endswith(colon_suffix), F.lit(COLON)).otherwise(F.lit(TAB))


def split_fields(line: Column, pattern: str | Column) -> Column:
    """Split ``line`` on ``pattern`` and drop the trailing empty fields."""
    parts = F.split(line, pattern if isinstance(pattern, Column) else F.lit(pattern), -1)
    kept = F.array_max(F.transform(parts, lambda x, i: F.when(x != "", i + 1).otherwise(0)))
    return F.slice(parts, 1, F.coalesce(kept, F.lit(0)))


def trim_blanks(value: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line-break characters."""
    return F.regexp_replace(value, _BLANKS, "")


def field(fields: Column, position: int) -> Column:
    """The 1-based field, or null when the line is shorter."""
    return F.try_element_at(fields, F.lit(position))


def parse_long(text: Column) -> Column:
    """A 64-bit integer from trimmed text, or null (also on overflow)."""
    trimmed = trim_blanks(text)
    return F.when(trimmed.rlike(_INTEGER), trimmed.try_cast("bigint"))


def parse_rating(text: Column) -> Column:
    """A decimal number or NaN from trimmed text, or null when unusable."""
    trimmed = trim_blanks(text)
    return F.when(trimmed.rlike(_NUMBER), trimmed.try_cast("double"))


def decode_latin1(raw: Column) -> Column:
    """Decode ISO-8859-1 bytes: every byte is one character (0xE9 is 'é')."""
    return F.decode(raw, "ISO-8859-1")
