"""Positions, ranks, running sums and exact quantiles that scale out.

A window with no ``partitionBy`` runs in one task, and a window partitioned
by a hot key (one poll, one big guild) puts that whole group in one task.
The helpers here avoid both, with one plan for every size of input:

1. Sort the rows with Spark's distributed sort. A hash of the whole row
   breaks ties, so a value that many rows share is spread over several sort
   partitions. Write the rows with their partition and their place in it;
   a recomputed task later reads the same numbers.
2. Count the rows of each (partition, group): a table with at most one row
   per group and one more per partition border that the group crosses.
3. A row's position is its place in its partition plus the rows of its
   group in earlier partitions.

Rows that are equal in every column are the only ones that stay together.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapboard.session import stored


@dataclass(frozen=True)
class SortKey:
    """One sort column: a column name or expression, its direction and null order."""

    expr: Column | str
    descending: bool = False
    nulls_last: bool | None = None

    @property
    def column(self) -> Column:
        return F.col(self.expr) if isinstance(self.expr, str) else self.expr

    @property
    def last(self) -> bool:
        # Spark's defaults: nulls first ascending, nulls last descending
        return self.descending if self.nulls_last is None else self.nulls_last

    def sort(self, c: Column) -> Column:
        if self.descending:
            return c.desc_nulls_last() if self.last else c.desc_nulls_first()
        return c.asc_nulls_last() if self.last else c.asc_nulls_first()


def asc(expr: Column | str, nulls_last: bool = False) -> SortKey:
    return SortKey(expr, False, nulls_last)


def desc(expr: Column | str, nulls_last: bool = True) -> SortKey:
    return SortKey(expr, True, nulls_last)


def _keys(order: Iterable[SortKey | str]) -> list[SortKey]:
    return [k if isinstance(k, SortKey) else SortKey(k) for k in order]


def _value_names(keys: Sequence[SortKey]) -> list[str]:
    """The column of sorted rows that holds each key's value: the named one, or ``__k0``, ``__k1``, ... for expressions."""
    return [k.expr if isinstance(k.expr, str) else f"__k{i}" for i, k in enumerate(keys)]


def _same(left: DataFrame, right: DataFrame, pairs: Iterable[tuple[str, str]]) -> Column:
    """Null-safe equality of the named columns of two frames."""
    return reduce(lambda a, b: a & b, [left[x].eqNullSafe(right[y]) for x, y in pairs])


def sorted_rows(df: DataFrame, order: Sequence[SortKey | str], by: Sequence[str] = ()) -> DataFrame:
    """``df`` sorted by ``by`` and ``order`` and written, with its place.

    ``__part`` is the row's sort partition and ``__at`` its place in there. The values of
    ``order`` that aren't columns of ``df`` are kept as well, see ``_value_names``.
    """
    keys = _keys(order)
    names = _value_names(keys)
    staged = df.select("*", *[k.column.alias(name) for k, name in zip(keys, names) if name != k.expr])
    sorting = [F.col(b).asc() for b in by] + [k.sort(F.col(name)) for k, name in zip(keys, names)]
    # the upper bits of the id are the partition, the lower 33 the place in it
    numbered = staged.orderBy(*sorting, F.xxhash64(*df.columns)).withColumn("__id", F.monotonically_increasing_id())
    return stored(
        numbered.select(
            *staged.columns,
            F.shiftright("__id", 33).cast("int").alias("__part"),
            F.col("__id").bitwiseAND(F.lit((1 << 33) - 1)).alias("__at"),
        ),
        "sorted-rows",
    )


def _positioned(rows: DataFrame, by: Sequence[str], name: str, weight: str | None = None) -> DataFrame:
    """``sorted_rows`` with ``name`` = position, or running sum of ``weight``, within ``by``."""
    step = F.lit(1) if weight is None else F.col(weight)
    sizes = rows.groupBy("__part", *by).agg(F.sum(step).alias("__n"), F.min("__at").alias("__first"))
    earlier = Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(
        F.col("__part").alias("__p"), *[F.col(b).alias(f"__b{i}") for i, b in enumerate(by)], "__first",
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"),
    )
    # written, so that Spark knows how few these rows are and leaves the others where they are
    before = stored(before, "positions") if by else F.broadcast(before)
    if weight is None:
        local = F.col("__at") - F.col("__first") + 1
    else:
        upto = Window.partitionBy("__part", *by).orderBy("__at").rowsBetween(Window.unboundedPreceding, 0)
        rows = rows.withColumn("__sum", F.sum(step).over(upto))
        local = F.col("__sum")
    pairs = [("__part", "__p"), *[(b, f"__b{i}") for i, b in enumerate(by)]]
    placed = rows.join(before, _same(rows, before, pairs))
    kept = [c for c in rows.columns if c not in (name, "__sum")]
    return placed.select(*kept, (F.col("__before") + local).alias(name))


def with_position(
    df: DataFrame,
    order: Sequence[SortKey | str],
    by: Sequence[str] = (),
    name: str = "pos",
    running_sum: tuple[str, str] | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` within ``by`` groups.

    ``running_sum=(column, new name)`` also adds the running sum of a column
    in the same order, current row included. Ties in ``order`` get distinct
    positions, which are arbitrary unless ``order`` ends in a unique key.
    """
    rows = sorted_rows(df, order, by)
    out = _positioned(rows, by, name)
    columns = [c for c in df.columns if c != name] + [name]
    if running_sum is not None:
        weight, total = running_sum
        out = _positioned(out, by, total, weight)
        columns.append(total)
    return out.select(*columns)


def with_rank(df: DataFrame, order: Sequence[SortKey | str], by: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """SQL ``RANK``: 1 + rows of the group strictly before; ties share the lowest.

    Tied rows take the least position among them. It is found from one row
    per value and sort partition, and joined back by value and partition, so
    a value shared by a third of the rows never meets in one task. Values of
    a single row need no such join: its rank is its position.
    """
    order = _keys(order)
    placed = _positioned(sorted_rows(df, order, by), by, "__pos")
    value = [*by, *_value_names(order)]
    runs = placed.groupBy("__part", *value).agg(F.min("__pos").alias("__least"), F.count(F.lit(1)).alias("__n"))
    tied = Window.partitionBy(*value)
    ranks = runs.select(
        F.col("__part").alias("__p"), *[F.col(c).alias(f"__v{i}") for i, c in enumerate(value)],
        F.min("__least").over(tied).alias("__rank"), F.sum("__n").over(tied).alias("__rows"),
    )
    ranks = stored(ranks.where("__rows > 1").drop("__rows"), "tied-ranks")
    pairs = [("__part", "__p"), *[(c, f"__v{i}") for i, c in enumerate(value)]]
    joined = placed.join(ranks, _same(placed, ranks, pairs), "left")
    return joined.select(*[c for c in df.columns if c != name], F.coalesce("__rank", "__pos").alias(name))


#: ``percentile_approx`` is off by at most one in so many places.
ACCURACY = 10_000


def order_statistics(
    df: DataFrame,
    value: str,
    wanted: Sequence[tuple[float, Callable[[Column], Sequence[Column]]]],
    by: Sequence[str] = (),
) -> DataFrame:
    """The values at given places in ascending order, without sorting the rows.

    ``wanted`` holds, for each selection, the share of rows below it, and a function from the
    number of rows to the exact places, from 1, which lie within a row or so of that share. All selections
    have equally many places. Columns: ``by``, ``n`` (rows of the group), ``i`` (which selection), ``found`` (an
    array of its values). Nulls are ignored, and an empty group has no row.

    A sketch gives a narrow range around each share. Values below a range are only counted, and those in it are
    counted by value, so a value that many rows share is one row. The places are then read off these few counts.
    """
    data = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("__v"))
    reach = 10 / ACCURACY
    borders = [min(1.0, max(0.0, share + side)) for share, _ in wanted for side in (-reach, reach)]
    ranges = data.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("__v", borders, ACCURACY).alias("__borders"))
    if by:
        ranged = data.join(ranges, [*by])
    else:
        ranged = data.select("__v", ranges.select(F.struct("*")).scalar().alias("__range")).select("__v", "__range.*")
    v, border = F.col("__v"), F.col("__borders")
    side = [F.when(v < border[2 * i], -1).when(v > border[2 * i + 1], 1).otherwise(0) for i in range(len(wanted))]
    counts = (
        ranged.select(*by, "n", "__v", F.posexplode(F.array(*side)).alias("i", "__side"))
        .groupBy(*by, "n", "i", "__side", F.when(F.col("__side") == 0, v).alias("__value"))
        .agg(F.count(F.lit(1)).alias("__rows"), F.min("__v").alias("__least"), F.max("__v").alias("__most"))
    )
    upto = F.sum("__rows").over(Window.partitionBy(*by, "i").orderBy("__side", "__value"))
    running = counts.withColumn("__upto", upto)
    # next to a range, the last value below it and the first above it are known as well
    known = F.when(F.col("__side") < 0, F.col("__most")).otherwise(F.col("__least"))
    places = [[place.cast("bigint") for place in exact(F.col("n"))] for _, exact in wanted]
    found = []
    for at in range(len(places[0])):
        place = F.get(F.array(*[own[at] for own in places]), F.col("i"))
        sure = (
            (F.col("__side") == 0) | ((F.col("__side") < 0) & (place == F.col("__upto")))
            | ((F.col("__side") > 0) & (place == F.col("__upto") - F.col("__rows") + 1))
        )
        here = (F.col("__upto") >= place) & (F.col("__upto") - F.col("__rows") < place)
        checked = F.when(sure, known).otherwise(F.raise_error(F.lit("a place lies outside its range")).cast("double"))
        found.append(F.max(F.when(here, checked)))
    return running.groupBy(*by, "n", "i").agg(F.array(*found).alias("found"))


def quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Exact quantiles with linear interpolation, one row per group and prob.

    Columns: ``by``, ``p`` (double), ``n`` (bigint), ``q`` (double). Nulls are ignored. See ``order_statistics``.
    """
    around = lambda p: lambda n: (F.floor((n - 1) * p) + 1, F.ceil((n - 1) * p) + 1)
    found = order_statistics(df, value, [(p, around(p)) for p in probs], by)
    p = F.get(F.array(*[F.lit(float(p)) for p in probs]), F.col("i"))
    a, b = F.col("found")[0], F.col("found")[1]
    t = (F.col("n") - 1) * F.col("p") - F.floor((F.col("n") - 1) * F.col("p"))
    # the interpolation used by NumPy's "linear" method, and the mean of the
    # two middle values for a median
    lerp = F.when(F.col("p") == 0.5, (a + b) / 2).when(t >= 0.5, b - (b - a) * (1 - t)).otherwise(
        a + (b - a) * t
    )
    return found.withColumn("p", p).select(*by, "p", "n", F.when(a == b, a).otherwise(lerp).alias("q"))
