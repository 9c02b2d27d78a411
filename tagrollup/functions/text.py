"""Column expressions for the comma-separated text the feeds and exports use.

The text has no quoting and no escaping.  A line is split at every comma,
trailing empty fields are discarded, and each field is trimmed of the
control and space characters U+0000 to U+0020 at both ends.  Fields are then
picked by position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the set that is trimmed from both ends of a field.
TRIM_CHARACTERS = "".join(chr(code) for code in range(0x21))


def split_fields(line: Column) -> Column:
    """Split at every comma and drop trailing empty fields; fields stay untrimmed.

    Trailing commas go first, so the last field left is non-empty before it
    is trimmed (a lone space after the last comma stays a field).  An empty
    line, or one made only of commas, has no fields at all.  Pick fields with
    :func:`field`, which trims them; splitting at a single comma keeps
    Java's fast path, and only the fields a job reads are trimmed.
    """
    kept = F.rtrim(line, F.lit(","))
    return F.when(kept == "", F.array().cast("array<string>")).otherwise(F.split(kept, ",", -1))


def split_once(line: Column) -> Column:
    """The split fields as a generated column, computed once per line.

    Catalyst copies a projected expression into every filter that uses it,
    and filters share no subexpressions, so a split referenced by several
    checks would run once per check.  A one-element ``explode`` is a
    generator, which filters on its output cannot be pushed below.
    """
    return F.explode(F.array(split_fields(line)))


def trim(text: Column) -> Column:
    """Remove characters U+0000 to U+0020 from both ends."""
    return F.btrim(text, F.lit(TRIM_CHARACTERS))


def field(fields: Column, position: int) -> Column:
    """The trimmed field at a 1-based position, or null when the line is shorter."""
    return trim(F.get(fields, position - 1))


def strip_parentheses(text: Column) -> Column:
    """Remove every '(' and ')', as the tuple text reader does."""
    return F.translate(text, "()", "")


def java_text(value: Column) -> Column:
    """Render a value the way Java prints it: 1.0E7, NaN, null for a null."""
    return F.coalesce(value.cast("string"), F.lit("null"))


def format_tuple_row(*values: Column) -> Column:
    """Render values as '(a,b,...)' with nothing quoted or escaped."""
    return F.concat(F.lit("("), F.concat_ws(",", *[java_text(v) for v in values]), F.lit(")"))
