"""Column expressions shared by the operators; all run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex classes. `\w` is ASCII-only in Java, so word characters are spelled
# out as Unicode letters, digits and underscore.
WORD_CHARS = r"[\p{L}\p{N}_]"
WORD_RUN = WORD_CHARS + "+"
TERM_RUN = WORD_CHARS + "{2,}"
SIGNED_INT = r"^-?[0-9]+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Removes leading and trailing white space, line breaks and tabs included."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def is_blank(c: str | Column) -> Column:
    """TRUE when the value is empty or only white space (NULL stays NULL)."""
    return col(c).rlike(r"^\s*$")


def leading_year(c: str | Column) -> Column:
    """The signed integer before the first ``/`` of a date string, else NULL.

    ``-300`` gives -300, ``1945/05/08`` gives 1945; ``c. 1200``, ``1944?``,
    empty and NULL give NULL.
    """
    head = F.substring_index(col(c), "/", 1)
    return F.when(head.rlike(SIGNED_INT), head.try_cast("int"))


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Rounds half to even (2.25 to 2.2 at one digit), as NumPy does."""
    return F.bround(col(c), digits)


def null_safe_key(cols: list[str]) -> Column:
    """TRUE when every listed column is set."""
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNotNull()
    return out
