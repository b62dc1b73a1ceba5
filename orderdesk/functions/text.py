"""Text matching and normalising expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_ignore_case(c: Column | str, text: str) -> Column:
    """True when ``c`` holds ``text`` as a literal substring, both lower-cased.

    ``%``, ``_`` and ``\\`` are plain characters; the text is not trimmed;
    a null value never matches.
    """
    return F.coalesce(F.lower(_col(c)).contains(F.lit(text.lower())), F.lit(False))


def compat_like_pattern(text: str) -> str:
    """The pattern ``%text%`` as a pattern-matching engine reads it.

    ``%`` and ``_`` stay wildcards; a backslash keeps the next ``%``, ``_`` or
    backslash literal and is dropped before any other character.  A final
    lone backslash, which only arises for empty wrapping, is kept literal.
    The result is safe for Spark's ``LIKE`` with ``\\`` as escape.
    """
    raw = "%" + text + "%"
    out = []
    i = 0
    while i < len(raw):
        ch = raw[i]
        if ch == "\\":
            if i + 1 < len(raw):
                nxt = raw[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "".join(out)


def matches_compat_pattern(c: Column | str, text: str) -> Column:
    """Case-insensitive ``LIKE '%text%'`` with the search text used as a pattern."""
    return F.coalesce(_col(c).ilike(compat_like_pattern(text)), F.lit(False))


def trimmed_lower(c: Column | str) -> Column:
    """Lower-cased text without surrounding white space."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def spacing_key(c: Column | str) -> Column:
    """Lower-cased, trimmed, inner white-space runs made one space."""
    collapsed = F.regexp_replace(_col(c), r"\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


_JSON_STRING = r'"[^"\\\x00-\x1F]*+(?:\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4})[^"\\\x00-\x1F]*+)*+"'
_JSON_SPACE = r"[ \t\r\n]*+"
#: A whole text that is a JSON array of strings; possessive, so long text cannot backtrack.
JSON_STRING_ARRAY = (rf"\A{_JSON_SPACE}\[{_JSON_SPACE}(?:{_JSON_STRING}{_JSON_SPACE}"
                     rf"(?:,{_JSON_SPACE}{_JSON_STRING}{_JSON_SPACE})*+)?+\]{_JSON_SPACE}\z")


def json_string_array_size(c: Column | str) -> Column:
    """Length of a JSON array whose elements are all strings, else null.

    Null, empty and malformed text, text after the array, other JSON values, and arrays with a
    non-string element (numbers, nulls, nested values) all give null.
    """
    parsed = F.try_parse_json(_col(c))
    elements = F.try_variant_get(parsed, "$", "array<variant>")
    all_strings = F.forall(elements, lambda e: F.coalesce(F.schema_of_variant(e) == F.lit("STRING"), F.lit(False)))
    whole = _col(c).rlike(JSON_STRING_ARRAY)
    return F.when(whole & elements.isNotNull() & all_strings, F.size(elements))
