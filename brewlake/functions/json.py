"""Column expressions for JSON text: lines, records and page bodies.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON's own white space: space, tab, line feed and carriage return.
_JSON_WS = "[ \\t\\r\\n]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# JSON strings stand in double quotes.
STRICT = {"allowSingleQuotes": "false"}


def _is_one_value(text: str | Column) -> Column:
    """True when the text is one complete JSON value.

    The parser ignores what follows the first value, so the text is read as an element
    of an array, alone and with another behind it: text that closes the array itself
    cannot give the right number of elements both times.
    """
    alone = F.json_array_length(F.concat(F.lit("["), _col(text), F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), _col(text), F.lit(",0]")))
    return (alone == 1) & (followed == 2)


def strip_json_space(text: str | Column) -> Column:
    """``text`` without leading and trailing JSON white space."""
    return F.regexp_replace(_col(text), f"^{_JSON_WS}+|{_JSON_WS}+$", "")


def is_blank(text: str | Column) -> Column:
    """True for an empty line or one of only white space; such a line holds no record."""
    return F.coalesce(_col(text).rlike(f"^{_JSON_WS}*$"), F.lit(True))


def record_map(text: str | Column) -> Column:
    """Parse a line into a map of its top-level fields, or NULL unless it is one JSON object.

    Strings come back unescaped; nested values come back as compact JSON text.
    A key written with ``null`` maps to NULL, while an absent key is missing
    from the map, so presence and nullness stay apart.
    """
    return F.from_json(_col(text), "map<string,string>", STRICT)


def is_one_object(text: str | Column) -> Column:
    """True when the text is one complete JSON object with nothing but white space around it."""
    opens = F.ltrim(_col(text), F.lit(" \t\r\n")).startswith("{")
    return F.coalesce(opens & _is_one_value(text), F.lit(False))


def object_map(text: str | Column) -> Column:
    """:func:`record_map` of a line that is one object, else NULL."""
    return F.when(is_one_object(text), record_map(text))


def is_record(text: str | Column) -> Column:
    """True when the line is one JSON object, outer white space aside."""
    return object_map(text).isNotNull() & ~is_blank(text)


def canonical_record(m: str | Column) -> Column:
    """A comparable form of a record map: its non-null entries sorted by key.

    Two lines give the same value exactly when they hold the same fields with
    the same values, whatever their key order, escapes or spacing, and whether a
    null field is written out or left away.
    """
    kept = F.map_filter(_col(m), lambda k, v: v.isNotNull())
    return F.array_sort(F.map_entries(kept))


def is_empty_listing(body: str | Column) -> Column:
    """True for a body that ends a paged listing: ``[]`` (any inner space), ``{}`` or ``null``."""
    stripped = strip_json_space(body)
    return F.coalesce(
        stripped.rlike(f"^(\\[{_JSON_WS}*\\]|\\{{{_JSON_WS}*\\}}|null)$"), F.lit(False)
    )


def array_elements(body: str | Column) -> Column:
    """The elements of a JSON array body as JSON texts, or NULL unless the body is one array."""
    return F.when(_is_one_value(body), F.from_json(_col(body), "array<string>", STRICT))


def array_size(body: str | Column) -> Column:
    """Number of elements of a JSON array body, or NULL unless it is a well-formed array.

    Counted by a streaming scan that skips over each element, without building it.
    """
    return F.when(_is_one_value(body), F.json_array_length(_col(body)))
