"""Repairs: filling values from peer rows, de-duplication, key enforcement.

All of these are written so that a single key holding a large share of the
rows cannot pin the work to one task:

* choices of "the lowest-id row" are ``min(struct(id, ...))`` aggregates,
  which Spark reduces map-side before the shuffle;
* lookups join only the rows that need a value against one row per key,
  a shape adaptive execution can split when a key is skewed;
* numbering rows inside a group (``rank_in_groups``) splits every group into
  cells of bounded id range, numbers rows inside each cell and adds the
  counts of the earlier cells level by level, so no task ever holds a whole
  group, nor all its cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import compared_by


def group_key(cols: Sequence[str], ignore_case: Sequence[str] = ()) -> Column:
    """One struct column holding the comparison form of ``cols``.

    Struct equality treats NULL fields as equal, which is the "NULLs compare
    equal" rule of de-duplication.  Columns in ``ignore_case`` compare in
    lower case.
    """
    lowered = set(ignore_case)
    return F.struct(*[(F.lower(F.col(c)) if c in lowered else F.col(c)).alias(c)
                      for c in cols])


def peer_donors(df: DataFrame, key: Column, order_col: str, value: str) -> DataFrame:
    """One row per key: the lowest-``order_col`` row's non-NULL ``value``.

    Returns columns ``_key``, ``donor_<order_col>`` and ``donor_value``.
    """
    best = F.min(F.struct(F.col(order_col).alias("id"), F.col(value).alias("v")))
    return (df.where(F.col(value).isNotNull() & key.isNotNull() & F.col(order_col).isNotNull())
            .groupBy(key.alias("_key")).agg(best.alias("_best"))
            .select("_key", F.col("_best.id").alias(f"donor_{order_col}"),
                    F.col("_best.v").alias("donor_value")))


def fill_from_peers(df: DataFrame, key: str, order_col: str, value: str,
                    ignore_case: bool = False, donor_name: str | None = None,
                    collation: str | None = None) -> DataFrame:
    """Fill NULL ``value`` from the lowest-``order_col`` peer row that has one.

    Peers share ``key`` (compared in lower case when ``ignore_case``, and under
    ``collation`` if one is given); a NULL key has no peers.  Rows that already have a value are not joined at all:
    only the rows that need a value meet the one-row-per-key donor table, and
    the two parts are put back together with a union, so the row count is
    unchanged.  When ``donor_name`` is given, the donor's id is added under
    that name (NULL for rows that kept their own value or found no donor).
    """
    key_expr = compared_by(F.lower(F.col(key)) if ignore_case else F.col(key), collation)
    donors = peer_donors(df, key_expr, order_col, value)
    have = df.where(F.col(value).isNotNull())
    need = df.where(F.col(value).isNull()).withColumn("_key", key_expr)
    filled = (need.join(donors, "_key", "left")
              .withColumn(value, F.col("donor_value")))
    cols = df.columns
    if donor_name:
        have = have.withColumn(donor_name, F.lit(None).cast(df.schema[order_col].dataType))
        filled = filled.withColumn(donor_name, F.col(f"donor_{order_col}"))
        cols = cols + [donor_name]
    return have.select(*cols).unionByName(filled.select(*cols))


def fill_candidates(df: DataFrame, key: str, id_col: str, value: str) -> DataFrame:
    """Every ordered pair (a, b) of different rows of one key where a lacks ``value``.

    The output is quadratic in a key's row count by definition; the join is
    an equi-join on the key with a residual id inequality.
    """
    a = df.where(F.col(value).isNull() & F.col(key).isNotNull()).select(
        F.col(id_col).alias(f"a_{id_col}"), F.col(key).alias(f"a_{key}"),
        F.col(value).alias(f"a_{value}"))
    b = df.where(F.col(key).isNotNull()).select(
        F.col(id_col).alias(f"b_{id_col}"), F.col(key).alias("_bkey"),
        F.col(value).alias(f"b_{value}"))
    pairs = a.join(b, (F.col(f"a_{key}") == F.col("_bkey"))
                   & (F.col(f"a_{id_col}") != F.col(f"b_{id_col}")), "inner")
    return pairs.select(f"a_{id_col}", f"a_{key}", f"a_{value}", f"b_{id_col}",
                        f"b_{value}", F.col(f"b_{value}").alias("proposed"))


def peer_value_pairs(df: DataFrame, key: str, value: str) -> DataFrame:
    """Distinct (key, a_value, b_value) over ordered pairs of different rows.

    Rows are first reduced to (key, value, count), so the self-join pairs
    distinct values rather than rows.  A value pairs with itself only when
    at least two rows carry it.  NULL values take part and compare equal.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key, value).count()
    a = counts.select(F.col(key), F.col(value).alias(f"a_{value}"), F.col("count").alias("_na"))
    b = counts.select(F.col(key).alias("_bkey"), F.col(value).alias(f"b_{value}"))
    pairs = a.join(b, F.col(key) == F.col("_bkey"), "inner")
    same = F.col(f"a_{value}").eqNullSafe(F.col(f"b_{value}"))
    return (pairs.where(~same | (F.col("_na") > 1))
            .select(key, f"a_{value}", f"b_{value}"))


def keep_first(df: DataFrame, key: Column, order_by: str | Sequence[str]) -> DataFrame:
    """One row per ``key`` value: the row that sorts first by ``order_by``
    (ascending, NULLs last).

    ``min`` over a struct that starts with the ordering columns picks the
    whole row; the aggregate is reduced map-side, so heavily repeated keys
    cost no more than others.  The ordering columns should be unique for the
    choice to be deterministic.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    rest = [c for c in df.columns if c not in order]
    # each ordering column is preceded by its NULL flag, so NULLs sort last
    fields = []
    for i, c in enumerate(order):
        fields += [F.col(f"`{c}`").isNull().alias(f"_null{i}"), F.col(f"`{c}`")]
    best = F.min(F.struct(*fields, *[F.col(f"`{c}`") for c in rest])).alias("_row")
    return (df.groupBy(key.alias("_key")).agg(best)
            .select(*[F.col(f"_row.`{c}`").alias(c) for c in df.columns]))


def keep_first_non_null_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """``keep_first`` on ``key``, keeping every row whose key is NULL."""
    keyed = keep_first(df.where(F.col(key).isNotNull()), F.col(key), order_col)
    return keyed.unionByName(df.where(F.col(key).isNull()))


def rank_in_groups(df: DataFrame, group: str, order_col: str | None = None, name: str = "rn",
                   cell_width: int = 1 << 16, order_by: Sequence[str] | None = None,
                   cells: Sequence[Column] | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each ``group`` value in ascending order.

    By default the order is a unique integer ``order_col`` and each group is
    cut into cells of ``cell_width`` consecutive ids, so a cell never holds
    more than ``cell_width`` rows however large its group is.  For other
    orders give ``order_by`` (the sort columns) and ``cells``: integer
    expressions from coarse to fine, such as the hour and the millisecond of a
    timestamp, which together never decrease along that order.

    Rows are numbered inside their finest cell.  Each level then adds the rows
    of the earlier cells within the same coarser cell, so no window spans all
    cells of a large group.  Rows whose group or cell is NULL are left out.
    """
    order = list(order_by) if order_by else [order_col]
    if cells is None:
        width = F.lit(cell_width)
        cells = [F.floor(F.col(order_col) / width / width), F.floor(F.col(order_col) / width)]
    levels = [f"_cell{i}" for i in range(len(cells))]
    placed = df.select("*", *[c.cast("bigint").alias(level) for c, level in zip(cells, levels)])
    inner = Window.partitionBy(group, *levels).orderBy(*order)
    numbered = placed.withColumn("_rank", F.row_number().over(inner).cast("bigint"))
    offsets = rows_before_cells(placed, group, levels)
    return (numbered.join(offsets, [group, *levels], "inner")
            .select(*df.columns, (F.col("_before") + F.col("_rank")).cast("int").alias(name)))


def rows_before_cells(placed: DataFrame, group: str, levels: Sequence[str]) -> DataFrame:
    """For each finest cell, how many rows of its group lie in earlier cells (``_before``)."""
    counts = placed.groupBy(group, *levels).agg(F.count(F.lit(1)).alias("_n"))
    before = None
    for depth in range(1, len(levels) + 1):
        keys = [group, *levels[:depth]]
        sizes = counts if depth == len(levels) else counts.groupBy(*keys).agg(F.sum("_n").alias("_n"))
        earlier = Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
        own = sizes.select(*keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_own"))
        if before is not None:
            own = own.join(before, keys[:-1]).withColumn("_own", F.col("_own") + F.col("_before")).drop("_before")
        before = own.withColumnRenamed("_own", "_before")
    return before
