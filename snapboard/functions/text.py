"""Text normalisation as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# a private-use character, which has no case
ASIDE = "\uf131"
# Cherokee is the one script whose small letters fold to capitals
CHEROKEE = {small: small - 0xAB70 + 0x13A0 for small in range(0xAB70, 0xABC0)} | {small: small - 8 for small in range(0x13F8, 0x13FE)}
# Unicode white space plus the four ASCII separators that Python's
# str.strip also removes; (?U) makes \s match Unicode white space.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip(c: Column | str) -> Column:
    """Remove Unicode white space (tabs, no-break spaces, ...) at both ends."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _EDGE_SPACE, "")


def casefold(c: Column | str) -> Column:
    """Full Unicode case folding, close to Python's ``str.casefold``.

    ``upper`` expands ß to SS; the capital sharp s and final sigma are folded
    explicitly, and the dotless i, which ``upper`` would turn into a plain I, is set
    aside. The ``replace`` between ``upper`` and ``lower`` also stops
    the optimizer from collapsing ``lower(upper(c))`` to ``lower(c)``.
    """
    c = F.col(c) if isinstance(c, str) else c
    upper = F.upper(F.translate(c, "ı", ASIDE))
    small, folded = ("".join(map(chr, letters)) for letters in (CHEROKEE, CHEROKEE.values()))
    return F.translate(F.lower(F.replace(upper, F.lit("ẞ"), F.lit("SS"))), "ς" + ASIDE + small, "σı" + folded)


def guild_key(c: Column | str) -> Column:
    """Normalised team key: stripped, case-folded; null becomes ''."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(casefold(strip(c)), F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == "", F.lit(None)).otherwise(c)
