"""Identifier expressions: UUID parsing, canonical ids and seeded hash draws.

Everything here builds Spark ``Column`` expressions, so the work runs inside
the JVM (whole-stage code generation) instead of a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.settings import ID_NAMESPACE

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uuid_hex(c: Column | str) -> Column:
    """The 32 hex digits of a UUID spelling, or null when it is not one.

    Accepted spellings follow the usual UUID parser: every ``urn:`` and
    ``uuid:`` is removed, then leading and trailing braces, then all hyphens;
    what is left must be exactly 32 hex digits of either case.
    """
    x = F.replace(F.replace(_col(c), F.lit("urn:"), F.lit("")), F.lit("uuid:"), F.lit(""))
    x = F.replace(F.regexp_replace(x, r"^[{}]+|[{}]+$", ""), F.lit("-"), F.lit(""))
    return F.regexp_extract(x, r"^([0-9a-fA-F]{32})\z", 1)


def is_uuid(c: Column | str) -> Column:
    """True when the text parses as a UUID (see :func:`uuid_hex`)."""
    return F.coalesce(uuid_hex(c) != "", F.lit(False))


def hyphenate(hex32: Column) -> Column:
    """32 hex digits in lower-case 8-4-4-4-12 form (null stays null)."""
    return F.regexp_replace(
        F.lower(hex32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"
    )


def normalize_uuid(c: Column | str) -> Column:
    """Lower-case hyphenated form of a UUID spelling; null when not a UUID."""
    h = uuid_hex(c)
    return F.when(h != "", hyphenate(h))


def one_spelling(c: Column | str) -> Column:
    """UUIDs in lower-case hyphenated form, other ids unchanged.

    Applied before canonical ids, it makes all spellings of a UUID one id.
    """
    return F.coalesce(normalize_uuid(c), _col(c))


def uuid5(name: Column | str, namespace: str = ID_NAMESPACE) -> Column:
    """Name-based UUID (version 5, SHA-1) of the UTF-8 bytes of ``name``.

    SHA-1 of namespace bytes followed by the name; the first 32 hex digits are
    kept, digit 13 becomes the version ``5`` and digit 17 gets the RFC 4122
    variant bits, which maps 0-f onto 8, 9, a, b by value mod 4.
    """
    ns = F.unhex(F.lit(namespace.replace("-", "")))
    digest = F.sha1(F.concat(ns, F.encode(_col(name), "UTF-8")))
    head = F.regexp_replace(digest, "^(.{8})(.{4}).(.{3}).*$", "$1-$2-5$3-")
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    tail = F.regexp_replace(digest, "^.{17}(.{3})(.{12}).*$", "$1-$2")
    return F.concat(head, variant, tail)


def canonical_id(c: Column | str) -> Column:
    """Canonical id text used for joins and grouping.

    A value that parses as a UUID is returned exactly as written (case and
    punctuation kept); anything else, including the empty string, becomes the
    version-5 UUID of its text. Null stays null. Applying it twice changes
    nothing, because a version-5 UUID parses as a UUID.
    """
    col = _col(c)
    return F.when(is_uuid(col), col).otherwise(uuid5(col))


def merged_id(c: Column | str) -> Column:
    """Canonical id with all spellings of a UUID merged into one."""
    return canonical_id(one_spelling(c))


def hash_unit(*cols: Column | str, seed: int) -> Column:
    """A repeatable draw in [0, 1) from the values of ``cols`` and ``seed``.

    Depends only on the values, never on row order or partitioning, so a rerun
    or a recomputed partition draws the same number.
    """
    h = F.xxhash64(F.lit(seed), *[_col(c) for c in cols])
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)


def hash_int(*cols: Column | str, seed: int, low: int, high: int) -> Column:
    """A repeatable integer draw in ``low..high`` (both included)."""
    span = high - low + 1
    h = F.xxhash64(F.lit(seed), *[_col(c) for c in cols])
    return (F.pmod(h, F.lit(span)) + F.lit(low)).cast("long")


def md5_bucket(*parts: Column | str, modulus: int) -> Column:
    """First 8 hex digits of the MD5 of ``parts`` joined by ``|``, mod ``modulus``.

    Read as an unsigned 32-bit integer, so DuckDB and other engines can
    reproduce the value exactly.
    """
    text = F.concat_ws("|", *[_col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") % F.lit(modulus)
