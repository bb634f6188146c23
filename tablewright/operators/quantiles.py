"""Exact order statistics without holding a column in one place.

Exact quartiles interpolate between the values at given ranks of the
sorted column.  Instead of sorting a column or counting every distinct
value in one task, each needed rank is located by narrowing a band of
values around it:

1. a fixed-size quantile sketch (KLL) over the current band proposes two of
   its values, a little below and above the rank; ranks in one band, at first
   all those of a column, share the sketch;
2. exact counts around both settle the rank if it falls on either of them;
   otherwise the band shrinks to the open interval on the rank's side, which
   loses at least one value each time, so the search always ends;
3. after at least one round, once a band holds at most ``band_limit`` values,
   the rank is read off with a row number over that band alone; ranks that
   share a band are read in the same pass.

Every pass is one aggregation over the column for all targets together, so
memory per task stays bounded by the sketch size and the band limit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import new_run_dir
from tablewright.sources.tables import write_table


class _Target:
    def __init__(self, column: str, rank: int, size: int):
        self.column, self.rank = column, rank
        self.lo = self.hi = None           # the band lies strictly between; None is no bound
        self.below = 0                     # values below the band
        self.size = size                   # values inside the band
        self.value = None

    def in_band(self, v):
        cond = v.isNotNull()
        if self.lo is not None:
            cond = cond & (v > F.lit(self.lo))
        if self.hi is not None:
            cond = cond & (v < F.lit(self.hi))
        return cond

    def narrow(self, a, b, below_a, to_a, below_b, to_b):
        """Use the exact counts of band values below and up to ``a`` and ``b``."""
        local = self.rank - self.below
        if below_a <= local < to_a:
            self.value = a
        elif below_b <= local < to_b:
            self.value = b
        elif local < below_a:
            self.hi, self.size = a, below_a
        elif local < below_b:
            self.lo, self.hi, self.below, self.size = a, b, self.below + to_a, below_b - to_a
        else:
            self.lo, self.below, self.size = b, self.below + to_b, self.size - to_b


def _by_band(targets: Sequence[_Target]) -> list[list[_Target]]:
    """The targets, grouped by column and band."""
    bands: dict[tuple, list[_Target]] = {}
    for t in targets:
        bands.setdefault((t.column, t.lo, t.hi), []).append(t)
    return list(bands.values())


def _near_ranks(df: DataFrame, cols: dict[str, Column], targets: Sequence[_Target], sketch_size: int) -> list[tuple]:
    """Two values around each target's rank, from one sketch per band."""
    margin = 2.3 / sketch_size ** 0.9
    sketches, found, order = [], [], []
    for i, members in enumerate(_by_band(targets)):
        v = cols[members[0].column]
        numbers = F.when(members[0].in_band(v) & ~F.isnan(v), v)
        sketches += [F.kll_sketch_agg_double(numbers, F.lit(sketch_size)).alias(f"s{i}"), F.count(numbers).alias(f"n{i}")]
        shares = [(t.rank - t.below) / max(t.size - 1, 1) for t in members]
        points = [min(max(q + side, 0.0), 1.0) for q in shares for side in (-margin, margin)]
        # A band of NaN values alone has no quantiles; NaN is then the answer.
        found.append(F.when(F.col(f"n{i}") > 0, F.kll_sketch_get_quantile_double(f"s{i}", F.array(*map(F.lit, points))))
                     .otherwise(F.array_repeat(F.lit(math.nan), len(points))).alias(f"q{i}"))
        order += members
    values = [v for q in df.agg(*sketches).select(*found).first() for v in q]
    near = {id(t): (values[2 * i], values[2 * i + 1]) for i, t in enumerate(order)}
    return [near[id(t)] for t in targets]


def order_statistics(df: DataFrame, ranks: dict[str, Sequence[int]], counts: dict[str, int],
                     sketch_size: int = 8192, band_limit: int = 1_000_000) -> dict[tuple[str, int], float]:
    """Values at 0-based ``ranks`` of each column's sorted non-NULL values.

    ``counts`` gives each column's number of non-NULL values.  Returns a map
    from (column, rank) to the value.
    """
    cols = {c: F.col(f"`{c}`").cast("double") for c in ranks}
    targets = [_Target(c, r, counts[c]) for c, rs in ranks.items() for r in sorted(set(rs))]
    open_targets = targets
    while open_targets:
        bounds = _near_ranks(df, cols, open_targets, sketch_size)
        checks = []
        for i, t in enumerate(open_targets):
            v = cols[t.column]
            band = t.in_band(v)
            for name, at in zip("ab", bounds[i]):
                checks += [F.count_if(band & (v < F.lit(at))).alias(f"lt_{name}{i}"),
                           F.count_if(band & (v <= F.lit(at))).alias(f"le_{name}{i}")]
        counted = df.agg(*checks).first()
        for i, t in enumerate(open_targets):
            t.narrow(*bounds[i], *(counted[f"{c}{i}"] for c in ("lt_a", "le_a", "lt_b", "le_b")))
        open_targets = [t for t in open_targets if t.value is None and t.size > band_limit]
    pending = [t for t in targets if t.value is None]
    if pending:
        parts, wanted = [], []
        for band_id, members in enumerate(_by_band(pending)):
            v = cols[members[0].column]
            parts.append(df.where(members[0].in_band(v)).select(
                F.lit(band_id).alias("_band"), v.alias("_v")))
            wanted += [(band_id, t.rank - t.below + 1, i) for i, t in enumerate(pending)
                       if t in members]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        numbered = rows.withColumn(
            "_rn", F.row_number().over(Window.partitionBy("_band").orderBy("_v")))
        picks = df.sparkSession.createDataFrame(wanted, "_band int, _rn int, _target int")
        for row in numbered.join(F.broadcast(picks), ["_band", "_rn"]).collect():
            pending[row["_target"]].value = row["_v"]
    return {(t.column, t.rank): t.value for t in targets}


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    counts: dict[str, int], **kwargs) -> dict[tuple[str, float], float | None]:
    """Linearly interpolated quantiles: position q*(count-1) of the sorted values."""
    ranks = {}
    for c in columns:
        n = counts[c]
        if n:
            ranks[c] = sorted({math.floor(q * (n - 1)) for q in probs}
                              | {math.ceil(q * (n - 1)) for q in probs})
    values = order_statistics(df, ranks, counts, **kwargs) if ranks else {}
    out = {}
    for c in columns:
        n = counts[c]
        for q in probs:
            if not n:
                out[(c, q)] = None
                continue
            pos = q * (n - 1)
            lo, hi = values[(c, math.floor(pos))], values[(c, math.ceil(pos))]
            out[(c, q)] = lo + (hi - lo) * (pos - math.floor(pos))
    return out


def group_medians(df: DataFrame, keys: Sequence[str], value: str, sketch_size: int = 4096) -> DataFrame:
    """The exact ``median`` of ``value`` per group: the middle value, or the mean of the middle two.

    A sketch per group proposes a band around its middle and exact counts check
    it.  The values of the band are then counted, so equal ones take one row,
    and the middle is read off.  Bands widen until all hold their middle.  The
    groups themselves must be few, as each has a sketch.  NULL keys, and values
    that are NULL or NaN, are left out.
    """
    rows = df.where(" AND ".join(f"`{c}` IS NOT NULL" for c in [*keys, value])).select(
        *keys, F.col(value).cast("double").alias("v")).where("NOT isnan(v)")
    sketches = rows.groupBy(*keys).agg(F.count("v").alias("n"), F.min("v").alias("least"), F.max("v").alias("most"),
                                       F.kll_sketch_agg_double("v", F.lit(sketch_size)).alias("sketch"))
    sketches = write_table(sketches, new_run_dir(df.sparkSession, "group-sketches"))
    low_rank, high_rank = F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)
    margin = 2.3 / sketch_size ** 0.9
    while True:
        whole = margin >= 0.5

        def bound(share: float, end: str, whole: bool = whole) -> Column:
            return F.col(end) if whole else F.kll_sketch_get_quantile_double("sketch", F.lit(share))

        bands = sketches.select(*keys, "n", bound(0.5 - margin, "least").alias("a"), bound(0.5 + margin, "most").alias("b"))
        counted = write_table(
            rows.join(bands, list(keys)).groupBy(*keys, "n", "a", "b").agg(
                F.count_if(F.col("v") < F.col("a")).alias("below"), F.count_if(F.col("v") <= F.col("b")).alias("up_to")),
            new_run_dir(df.sparkSession, "group-bands"))
        if not counted.where((F.col("below") > low_rank) | (F.col("up_to") <= high_rank)).head(1):
            break
        margin *= 4
    inside = (rows.join(counted, list(keys)).where(F.col("v").between(F.col("a"), F.col("b")))
              .groupBy(*keys, "n", "below", "v").agg(F.count(F.lit(1)).alias("times")))
    ends = F.col("below") + F.sum("times").over(Window.partitionBy(*keys).orderBy("v"))
    placed = inside.withColumn("end", ends).withColumn("start", F.col("end") - F.col("times"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("start") <= rank) & (rank < F.col("end")), F.col("v")))

    return placed.groupBy(*keys).agg(((at(low_rank) + at(high_rank)) / 2).alias("median"))
