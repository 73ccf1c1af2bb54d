"""Id expressions: the two text forms of entity ids and content-derived keys.

Entity tables store ids as 32 lower-case hex digits; the session log writes
the same ids in the dashed 8-4-4-4-12 form. Content-derived keys are
version-5 UUIDs in the all-zero namespace, written as 32 hex digits. All of
these are built-in column expressions, so they stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dashed form: 8-4-4-4-12 hex digits (either case).
DASHED_ID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$"

# The all-zero namespace of version-5 UUIDs: 16 zero bytes.
_NIL_NAMESPACE_HEX = "0" * 32


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def undash_id(c: Column | str) -> Column:
    """Dashed 36-character ids lose their dashes; any other value passes."""
    c = _col(c)
    return F.when(c.rlike(DASHED_ID_PATTERN), F.replace(c, F.lit("-"), F.lit(""))).otherwise(c)


def dash_id(c: Column | str) -> Column:
    """32-character ids gain dashes after digits 8, 12, 16 and 20; any other
    value passes."""
    c = _col(c)
    return F.when(
        F.length(c) == 32,
        F.concat_ws("-", F.substring(c, 1, 8), F.substring(c, 9, 4), F.substring(c, 13, 4),
                    F.substring(c, 17, 4), F.substring(c, 21, 12)),
    ).otherwise(c)


def uuid5_hex(text: Column | str) -> Column:
    """Version-5 UUID of the UTF-8 text in the all-zero namespace, as 32
    lower-case hex digits without dashes.

    SHA-1 over namespace bytes + text; the first 16 bytes are kept, the
    version digit (13th) is set to 5 and the variant digit (17th) gets its
    two top bits set to 10.
    """
    digest = F.sha1(F.concat(F.unhex(F.lit(_NIL_NAMESPACE_HEX)), F.encode(_col(text), "UTF-8")))
    return F.concat(
        F.substring(digest, 1, 12),
        F.lit("5"),
        F.substring(digest, 14, 3),
        F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab"),
        F.substring(digest, 18, 15),
    )


def joined_text(*parts: Column | str, sep: str = ":") -> Column:
    """Parts joined by ``sep`` with NULL written as ''. ``concat_ws`` alone
    would skip NULL parts and shift the fields of a hashed key."""
    return F.concat_ws(sep, *[F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts])


def content_id(*parts: Column | str) -> Column:
    """uuid5 of the parts joined by ':' (NULL as '')."""
    return uuid5_hex(joined_text(*parts))


def random_uuid_hex() -> Column:
    """A random version-4 UUID without dashes (not repeatable)."""
    return F.replace(F.expr("uuid()"), F.lit("-"), F.lit(""))
