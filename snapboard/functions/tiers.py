"""Order-of-magnitude strength tiers of earnings bonus."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Major tier names, ladder order, one per three orders of magnitude.
MAJOR_TIERS = [
    "Farmer", "Kilo", "Mega", "Giga", "Tera", "Peta",
    "Exa", "Zetta", "Yotta", "Xenna", "Wecca", "Venda",
]
# Sub-tier names within a major tier.
SUB_TIERS = ["I", "II", "III"]


def tier_index(eb: Column | str) -> Column:
    """max(0, floor(log10(eb))), or 0 for null or non-positive values."""
    eb = F.col(eb) if isinstance(eb, str) else eb
    return (
        F.when(eb > 0, F.greatest(F.lit(0), F.floor(F.log10(eb)).cast("int")))
        .otherwise(F.lit(0))
        .cast("int")
    )


def major_name(idx: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in MAJOR_TIERS]),
                        F.least(F.floor(idx / 3).cast("int"), F.lit(11)) + 1)


def major_order(idx: Column) -> Column:
    return F.least(F.floor(idx / 3).cast("int"), F.lit(11))


def tier_label(idx: Column) -> Column:
    """'Major Sub', the sub-tier cycling past the top major tier."""
    sub = F.element_at(F.array(*[F.lit(n) for n in SUB_TIERS]), F.pmod(idx, F.lit(3)) + 1)
    return F.concat_ws(" ", major_name(idx), sub)
