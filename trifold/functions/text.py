"""Expressions for the three line formats: edge lists, adjacency and counts.

Everything here is a built-in Spark expression, so parsing stays inside the
JVM and whole-stage code generation.  Failures use ``raise_error`` inside the
expression that produces the parsed value, so the optimizer cannot prune the
check away.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens are maximal runs of characters other than the tokenizer's default
# separators: space, tab, line feed, carriage return and form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Characters an adjacency id may hold: anything but whitespace, '/', ',', '[' and ']'.
ADJACENCY_ID = r"[^\s/,\[\]]+"

# Whole-line shape of adjacency text, ``id/[...]``.  The list itself is checked
# element by element, which stays linear on lists with many thousands of ids.
_ADJACENCY_SHAPE = r"(?s)^" + ADJACENCY_ID + r"/\[.*\]\z"
_ADJACENCY_LIST = r"(?s)^[^/]*/\[(.*)\]\z"
_FIRST_NEIGHBOR = "^" + ADJACENCY_ID + r"\z"
_LATER_NEIGHBOR = "^ *" + ADJACENCY_ID + r"\z"

# A count is a decimal integer with an optional sign, as an integer parser takes it.
_SIGNED_DECIMAL = r"^[+-]?[0-9]+\z"
_UNSIGNED_DECIMAL = r"^[0-9]+\z"


def tokens(value: Column) -> Column:
    """Array of the whitespace-separated tokens of a line, in order."""
    return F.regexp_extract_all(value, F.lit(TOKEN_PATTERN), 0)


def line_ref(file: Column, line_no: Column, value: Column) -> Column:
    """``file:line_no: value``, for error messages that name the bad line."""
    return F.concat(file, F.lit(":"), F.coalesce(line_no.cast("string"), F.lit("?")), F.lit(": "), value)


def token_pairs(toks: Column, what: str, where: Column) -> Column:
    """Array of ``struct(pair_no, first, second)`` from consecutive tokens.

    A line with an odd token count fails the job with ``what`` and ``where``
    in the message; a blank line gives an empty array.
    """
    pairs = F.transform(
        F.filter(toks, lambda _t, i: i % 2 == 0),
        lambda t, i: F.struct(
            i.alias("pair_no"), t.alias("first"), F.get(toks, 2 * i + 1).alias("second")
        ),
    )
    message = F.concat(F.lit(f"{what}: odd token count at "), where)
    return F.when(F.size(toks) % 2 == 1, F.raise_error(message)).otherwise(pairs)


def is_decimal_count(token: Column, signed: bool = True) -> Column:
    """True when ``token`` is a decimal integer that fits a BIGINT.

    ``signed`` accepts a leading ``+`` or ``-``; otherwise only digits pass,
    which limits counts to 0 .. 9223372036854775807.
    """
    pattern = _SIGNED_DECIMAL if signed else _UNSIGNED_DECIMAL
    return token.rlike(pattern) & token.try_cast("bigint").isNotNull()


def adjacency_is_valid(value: Column) -> Column:
    """True when ``value`` reads ``id/[n1, n2, ...]`` with at least one neighbour."""
    items = F.split(F.regexp_extract(value, _ADJACENCY_LIST, 1), ",", -1)
    later = F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0)))
    return (
        value.rlike(_ADJACENCY_SHAPE)
        & F.get(items, 0).rlike(_FIRST_NEIGHBOR)
        & F.forall(later, lambda x: x.rlike(_LATER_NEIGHBOR))
    )


def adjacency_id(value: Column) -> Column:
    """The vertex id of an adjacency line: the text before the first '/'."""
    return F.substring_index(value, "/", 1)


def adjacency_neighbors(value: Column, where: Column | None = None) -> Column:
    """The neighbour list of an adjacency line, in written order.

    With ``where`` given, a malformed line fails the job and is named in the
    message.
    """
    items = F.split(F.regexp_extract(value, _ADJACENCY_LIST, 1), ",", -1)
    neighbors = F.transform(items, lambda x: F.replace(x, F.lit(" "), F.lit("")))
    if where is None:
        return neighbors
    message = F.concat(F.lit("adjacency text: malformed line at "), where)
    return F.when(adjacency_is_valid(value), neighbors).otherwise(F.raise_error(message))
