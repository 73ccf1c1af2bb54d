"""Text and JSON helpers shared by the snapshot and migration operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the bastion's JSON encoder writes as escapes, with their escape
# text: less-than, greater-than, ampersand, line separator, paragraph
# separator.
JSON_HTML_ESCAPES = [
    ("<", "\\u003c"),
    (">", "\\u003e"),
    ("&", "\\u0026"),
    ("\u2028", "\\u2028"),
    ("\u2029", "\\u2029"),
]


def bastion_json(c: Column) -> Column:
    """Compact JSON text (from ``to_json``) with the bastion's HTML-safe
    escapes applied. The escaped characters can only occur inside JSON
    strings, so replacing them in the whole text is exact."""
    for raw, escaped in JSON_HTML_ESCAPES:
        c = F.replace(c, F.lit(raw), F.lit(escaped))
    return c


def blank_if_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(""))


# Up to a number outside of strings, then the number. Matches follow each
# other without a gap, so none can start inside a string.
JSON_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is one JSON object with nothing behind it. The parser
    stops after a complete value, so the text is read as an array's only element."""
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>",
                         {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(parsed) == 1) & text.rlike(r"^\s*\{"), F.lit(False))


def json_text(attrs: Column | str, key: str) -> Column:
    """Top-level ``key`` of a JSON object as text: strings unquoted and
    unescaped, numbers exactly as written, booleans as their JSON text,
    objects as compact JSON; '' when the key is missing or JSON null or the
    text is not a JSON object."""
    attrs = F.col(attrs) if isinstance(attrs, str) else attrs
    value = F.get_json_object(attrs, f"$.{key}")
    # The parser rewrites numbers, but not strings: quote numbers first.
    exact = F.get_json_object(F.regexp_replace(attrs, JSON_NUMBER, '$1"$2"'), f"$.{key}")
    text = F.when(value.rlike(r"^[0-9-]"), exact).otherwise(value)
    return F.coalesce(F.when(is_json_object(attrs), text), F.lit(""))
