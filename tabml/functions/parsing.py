"""Text to number and CSV cell splitting, as JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A floating-point literal: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent; or NaN, inf or infinity in any case. Nothing else: no
# padding, no hex, no type suffixes.
FLOAT_PATTERN = r"^[+-]?(([0-9]+\.?[0-9]*)|(\.[0-9]+))([eE][+-]?[0-9]+)?$|^[+-]?(?i:nan|inf|infinity)$"

# A comma and the cell behind it: text without quotes or commas, and quoted parts. A quote that is
# never closed reaches to the end. Nothing is read twice, so long lines take linear time.
_CSV_CELL = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def is_float_literal(text: Column | str) -> Column:
    """True when the text, exactly as given, is a floating-point literal."""
    return _col(text).rlike(FLOAT_PATTERN)


def parse_double(text: Column | str, trim: bool = True) -> Column:
    """The number a text holds, or NULL when it is empty or not a floating-point literal."""
    t = _col(text)
    if trim:
        t = F.trim(t)
    special = F.lower(F.regexp_replace(t, r"^[+-]", ""))
    negative = t.startswith("-")
    value = (
        F.when(special == "nan", F.lit(float("nan")))
        .when(special.isin("inf", "infinity") & negative, F.lit(float("-inf")))
        .when(special.isin("inf", "infinity"), F.lit(float("inf")))
        .otherwise(F.expr("try_cast(NULL AS double)"))
    )
    return F.when(
        t.rlike(FLOAT_PATTERN),
        F.coalesce(F.when(special.isin("nan", "inf", "infinity"), value), t.try_cast("double")),
    )


def unquote_cell(cell: Column) -> Column:
    """Remove enclosing double quotes; a doubled quote inside them is one quote."""
    inner = F.substring(cell, F.lit(2), F.length(cell) - 2)
    return F.when(cell.rlike(r'(?s)^".*"\z'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def split_csv_line(line: Column | str) -> Column:
    """Cells of one CSV line: split on commas outside double quotes, then unquote each cell."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_CSV_CELL), F.lit(1))
    return F.transform(cells, unquote_cell)
