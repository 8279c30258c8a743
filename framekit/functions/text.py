"""Text column transforms built from Spark's JVM-side string functions.

All of these stay inside whole-stage code generation; none calls Python.
Lengths count Unicode code points unless the name says UTF-16.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters collapsed or trimmed by the cleaning jobs:
# space, tab, line feed, carriage return, vertical tab and form feed.
WHITESPACE_CLASS = "[ \\t\\n\\r\\x0B\\f]"

# E-mail address: local part, '@', domain labels, a dot and two or more letters.
EMAIL_PATTERN = "[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}"

# Phone number '(555) 867-5309', optional single space after ')', optional ' ext. 42'.
PHONE_PATTERN = "\\([0-9]{3}\\) ?[0-9]{3}-[0-9]{4}(?: ext\\. [0-9]+)?"

# A run of ASCII digits.
NUMBER_PATTERN = "[0-9]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_strict(*cols: Column | str) -> Column:
    """Join strings; any NULL part makes the result NULL."""
    return F.concat(*[_col(c) for c in cols])


def concat_skip_nulls(*cols: Column | str) -> Column:
    """Join values of any type as text, treating NULL as empty."""
    return F.concat_ws("", *[_col(c).cast("string") for c in cols])


def concat_separator(sep: str, *cols: Column | str) -> Column:
    """Join non-NULL values with a separator; empty strings keep their slot."""
    return F.concat_ws(sep, *[_col(c).cast("string") for c in cols])


def replace_null(c: Column | str, fallback) -> Column:
    """Substitute a value for NULL."""
    return F.coalesce(_col(c), fallback if isinstance(fallback, Column) else F.lit(fallback))


def trim_chars(c: Column | str, chars: str) -> Column:
    """Strip any of a set of characters from both ends."""
    return F.btrim(_col(c), F.lit(chars))


def utf16_bytes(c: Column | str) -> Column:
    """Size in bytes of the text in UTF-16 (two bytes per code unit)."""
    return F.octet_length(F.encode(_col(c), "UTF-16LE"))


def utf16_units(c: Column | str) -> Column:
    """Length in UTF-16 code units: characters beyond the basic plane count 2."""
    return (utf16_bytes(c) / 2).cast("int")


def length_ignoring_trailing_spaces(c: Column | str) -> Column:
    """Characters of the text, not counting trailing spaces."""
    return F.length(F.rtrim(_col(c)))


def substring_from(c: Column | str, start: int, length: int | None = None) -> Column:
    """Slice from a 1-based position, to the end when no length is given."""
    if start < 1:
        raise ValueError("start must be 1 or more")
    if length is None:
        return F.substr(_col(c), F.lit(start))
    return F.substr(_col(c), F.lit(start), F.lit(length))


def splice(c: Column | str, start: int, delete: int, insert: str) -> Column:
    """Delete up to ``delete`` characters from 1-based ``start`` and insert text there.

    NULL when ``start`` lies beyond the text, since nothing can be spliced there.
    """
    x = _col(c)
    return F.when(F.length(x) >= start, F.overlay(x, F.lit(insert), F.lit(start), F.lit(delete)))


def replace_literal(c: Column | str, old: str, new: str) -> Column:
    """Replace every occurrence of a literal, left to right, without pattern meaning."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def collapse_whitespace(c: Column | str) -> Column:
    """Replace every run of whitespace with one space; nothing is trimmed."""
    return F.regexp_replace(_col(c), WHITESPACE_CLASS + "+", " ")


def normalize_key(c: Column | str) -> Column:
    """Trim whitespace at both ends, collapse inner runs to one space, lower-case."""
    x = F.regexp_replace(_col(c), "^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$", "")
    return F.lower(F.regexp_replace(x, WHITESPACE_CLASS + "+", " "))


def first_match(c: Column | str, pattern: str) -> Column:
    """Leftmost match of a Java regular expression, NULL when there is none."""
    return F.regexp_substr(_col(c), F.lit(pattern))


def match_count(c: Column | str, pattern: str) -> Column:
    """Number of non-overlapping matches."""
    return F.regexp_count(_col(c), F.lit(pattern))


def first_position(c: Column | str, char_class: str) -> Column:
    """1-based code-point position of the first character in ``char_class``, 0 if none.

    Computed from the length of the prefix before the match, so characters
    outside the basic plane count once.
    """
    x = _col(c)
    prefix = F.regexp_extract(x, "^[^" + char_class + "]*", 0)
    return F.when(x.isNull(), F.lit(None).cast("int")).when(
        F.length(prefix) == F.length(x), F.lit(0)
    ).otherwise(F.length(prefix) + 1)


def digits_only(c: Column | str) -> Column:
    """Keep only the ASCII digits."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def replace_pattern(c: Column | str, pattern: str, literal_replacement: str) -> Column:
    """Replace every match of ``pattern`` by a literal text ($ and \\ carry no meaning)."""
    safe = literal_replacement.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(_col(c), pattern, safe)


def like_to_regex(pattern: str) -> str:
    """Rewrite a wildcard pattern with ``%``, ``_``, ``[set]`` and ``[^set]`` as a
    whole-string, case-insensitive Java regular expression."""
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch == "[":
            j = pattern.find("]", i + 1)
            if j < 0:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1 : j]
                neg = body.startswith("^")
                if neg:
                    body = body[1:]
                parts = []
                k = 0
                while k < len(body):
                    if k + 2 < len(body) and body[k + 1] == "-":
                        parts.append(_class_char(body[k]) + "-" + _class_char(body[k + 2]))
                        k += 3
                    else:
                        parts.append(_class_char(body[k]))
                        k += 1
                out.append("[" + ("^" if neg else "") + "".join(parts) + "]")
                i = j
        else:
            out.append(re.escape(ch))
        i += 1
    return "(?s)\\A" + "".join(out) + "\\z"


def _class_char(ch: str) -> str:
    return "\\" + ch if ch in "\\^-[]&" else ch


#: Stands for the dotted capital I while letters are folded: its lower case would be an i and a dot, and so match an i.
DOTTED_I, ITS_PLACE = "\u0130", "\ue130"


def folded(c: Column | str) -> Column:
    """Text in lower case, where only letters that differ by case become equal."""
    return F.lower(F.translate(_col(c), DOTTED_I, ITS_PLACE))


def like_match(c: Column | str, pattern: str) -> Column:
    """Case-insensitive whole-string wildcard match with bracket classes."""
    return F.regexp_like(folded(c), F.lit(like_to_regex(pattern.replace(DOTTED_I, ITS_PLACE).lower())))


def regex_match(c: Column | str, pattern: str, flags: str = "") -> Column:
    """Regular-expression match; flag ``i`` folds case for all letters."""
    if "i" in flags:
        # Lower case on both sides; Java's own folding takes the dotless i for an i.
        pattern = pattern.replace(DOTTED_I, ITS_PLACE)
        lowered = re.sub(r"\\(?:[pP]\{[^}]*\}|.)|[^\\]+", lambda m: m[0] if m[0][0] == "\\" else m[0].lower(), pattern)
        return F.regexp_like(folded(c), F.lit(lowered))
    return F.regexp_like(_col(c), F.lit(pattern))


def format_message(template: str, *cols: Column | str) -> Column:
    """Fill ``%i``/``%d`` and ``%s`` place holders from columns; NULL prints as ``(null)``."""
    spark_template = template.replace("%i", "%d")
    args = [F.coalesce(_col(c).cast("string"), F.lit("(null)")) for c in cols]
    return F.format_string(spark_template.replace("%d", "%s"), *args)
