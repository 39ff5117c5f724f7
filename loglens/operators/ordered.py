"""Exact running totals per key without one partition per key.

A window ``partitionBy(key).orderBy(x)`` moves every row of a key to one
task, which fails when one run holds a large share of the data.  Here rows
are first split into ordered buckets per key; per-bucket totals (a small
table: keys x buckets) give each bucket's offset, and the running sum inside
a bucket is a window over ``(key, bucket)`` only.  Offset plus in-bucket sum
is exactly the global running sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
# A key with more rows than this per bucket gets more buckets, so one
# (key, bucket) window never grows with the key.
ROWS_PER_BUCKET = 1 << 20


def _monotone(c: Column) -> Column:
    """An order-preserving squash, so heavy-tailed values still fill many buckets."""
    return F.signum(c) * F.log1p(F.abs(c))


def _with_bands(df: DataFrame, keys: list[str], order_col: str, buckets: int) -> DataFrame:
    """Add ``_bucket``: equal-width bands of the squashed ``order_col`` between the key's extremes.

    A key gets at least ``buckets`` bands and one more per ``ROWS_PER_BUCKET``
    rows.  The band is non-decreasing in the order and deterministic on
    re-execution.
    """
    value = F.col(order_col).cast("double")
    infinite = F.abs(value) == F.lit(float("inf"))
    finite = F.when(F.isnan(value) | infinite, F.lit(None)).otherwise(value)
    bounds = df.groupBy(*keys).agg(
        F.min(_monotone(finite)).alias("_lo"),
        F.max(_monotone(finite)).alias("_hi"),
        F.greatest(
            F.lit(buckets), F.ceil(F.count(F.lit(1)) / F.lit(ROWS_PER_BUCKET))
        ).cast("long").alias("_nb"),
    )
    # Spark orders nulls first and -inf < finite < +inf < NaN; the end bands
    # take the values the band range cannot place.
    band = (
        F.when(value.isNull() | (value == F.lit(float("-inf"))), F.lit(0))
        .when(F.isnan(value) | infinite, F.col("_nb") - 1)
        .when(
            F.col("_hi") > F.col("_lo"),
            F.floor((_monotone(value) - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * F.col("_nb")),
        )
        .otherwise(F.lit(0))
    )
    bucket = F.least(band, F.col("_nb") - 1).cast("long")
    return df.join(bounds, keys).withColumn("_bucket", bucket).drop("_lo", "_hi", "_nb")


def _spread(df: DataFrame, keys: list[str], part: str) -> DataFrame:
    """Distribute rows by (keys, part) explicitly.

    An aggregate or window over (keys, part) also accepts rows partitioned by
    the keys alone, as a join on the keys leaves them, and would then run a
    whole key in one task.
    """
    return df.repartition(*keys, part)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = False,
    buckets: int = DEFAULT_BUCKETS,
    bucket_col: Column | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` (inclusive running sum of each ``c``) and ``position`` (1-based).

    ``order_col`` must be unique within each key.  Buckets come from
    ``bucket_col`` when given (any expression non-decreasing in the order),
    else from equal-width bands of a squashed ``order_col`` between the key's
    minimum and maximum, which is deterministic on re-execution.  A key gets
    at least ``buckets`` bands and one more per ``ROWS_PER_BUCKET`` rows.
    """
    keys = list(keys)
    if bucket_col is None:
        staged = _with_bands(df, keys, order_col, buckets)
    else:
        staged = df.withColumn("_bucket", bucket_col.cast("long"))
    if descending:
        staged = staged.withColumn("_bucket", -F.col("_bucket"))
        order = F.col(order_col).desc()
    else:
        order = F.col(order_col).asc()
    staged = _spread(staged, keys, "_bucket")

    per_bucket = staged.groupBy(*keys, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_s_{c}") for c in sum_cols]
    )
    before = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = per_bucket.select(
        *keys,
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = staged.join(offsets, [*keys, "_bucket"]).withColumns(
        {
            "position": F.col("_off_n") + F.row_number().over(
                Window.partitionBy(*keys, "_bucket").orderBy(order)
            ),
            **{f"cum_{c}": F.col(f"_off_{c}") + F.sum(c).over(inside) for c in sum_cols},
        }
    )
    return out.drop("_bucket", "_off_n", *[f"_off_{c}" for c in sum_cols])


def running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    block_size: int = 1 << 16,
) -> DataFrame:
    """Add ``prev_max``: the largest ``value_col`` over earlier rows of the key (null for the first).

    ``order_col`` is a unique integer sequence per key (such as a line
    number); blocks of ``block_size`` consecutive orders are the buckets.
    """
    keys = list(keys)
    block = F.floor(F.col(order_col) / F.lit(block_size)).cast("long")
    staged = _spread(df.withColumn("_block", block), keys, "_block")
    block_max = staged.groupBy(*keys, "_block").agg(F.max(value_col).alias("_bmax"))
    earlier_blocks = block_max.select(
        *keys,
        "_block",
        F.max("_bmax")
        .over(
            Window.partitionBy(*keys)
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        .alias("_carry"),
    )
    inside = (
        Window.partitionBy(*keys, "_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    out = staged.join(earlier_blocks, [*keys, "_block"]).withColumn(
        "prev_max", F.greatest(F.col("_carry"), F.max(value_col).over(inside))
    )
    return out.drop("_block", "_carry")


def weighted_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    q: float,
    out_col: str = "quantile",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Per key, the ``q`` quantile of ``value_col`` with integer row counts ``weight_col``.

    Same definition as Spark's ``percentile(value, q, weight)``: each value
    counts ``weight`` times, the position is ``q * (n - 1)`` over the sorted
    rows, and a position between two rows interpolates linearly.  Spark's
    aggregate keeps every distinct value of a key in one buffer.  Here rows
    are cut into bands of the value; band totals locate the
    one or two bands holding the rows around the position, and only those
    bands are ranked by a window, so no task holds a whole key.  Null values
    and non-positive weights are ignored.
    """
    keys = list(keys)
    rows = df.where(F.col(value_col).isNotNull() & (F.col(weight_col) > 0)).select(
        *keys, F.col(value_col).cast("double").alias("_v"), F.col(weight_col).cast("long").alias("_w")
    )
    # Equal values need no merging first: however ties are ordered, the row
    # holding a given rank carries the same value.
    staged = _spread(_with_bands(rows, keys, "_v", buckets), keys, "_bucket")
    bands = staged.groupBy(*keys, "_bucket").agg(F.sum("_w").alias("_bw"))
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    pos = F.lit(float(q)) * (F.sum("_bw").over(whole) - 1).cast("double")
    located = bands.select(
        *keys,
        "_bucket",
        "_bw",
        F.coalesce(F.sum("_bw").over(before), F.lit(0)).alias("_off"),
        pos.alias("_pos"),
    ).select(
        "*", F.floor("_pos").alias("_lo"), F.ceil("_pos").alias("_hi")
    )

    # Row r (0-based) of the expanded order lies in the band or value whose
    # running count first exceeds r.
    def holds(r: str, end: str, size: str) -> Column:
        return (F.col(end) - F.col(size) <= F.col(r)) & (F.col(r) < F.col(end))

    band_end = F.col("_off") + F.col("_bw")
    targets = located.withColumn("_end", band_end).where(
        holds("_lo", "_end", "_bw") | holds("_hi", "_end", "_bw")
    ).drop("_end", "_bw")
    inside = Window.partitionBy(*keys, "_bucket").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = staged.join(targets, [*keys, "_bucket"]).withColumn(
        "_cum", F.col("_off") + F.sum("_w").over(inside)
    )
    picked = ranked.where(holds("_lo", "_cum", "_w") | holds("_hi", "_cum", "_w"))
    ends = picked.groupBy(*keys, "_pos", "_lo", "_hi").agg(
        F.max(F.when(holds("_lo", "_cum", "_w"), F.col("_v"))).alias("_vlo"),
        F.max(F.when(holds("_hi", "_cum", "_w"), F.col("_v"))).alias("_vhi"),
    )
    value = F.when(F.col("_lo") == F.col("_hi"), F.col("_vlo")).otherwise(
        (F.col("_hi") - F.col("_pos")) * F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * F.col("_vhi")
    )
    return ends.select(*keys, value.alias(out_col))


def next_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    cols: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
    bucket_col: Column | None = None,
) -> DataFrame:
    """Add ``next_<c>`` for ``order_col`` and each of ``cols`` (the following row of the key, null
    for the last) and ``is_first`` (the key's first row).

    Same as ``lead`` and ``row_number() == 1`` over ``partitionBy(keys).orderBy(order_col)``,
    but windows run per (key, band) only; a band's last row takes the first
    row of the next non-empty band, found over the small table of band heads.
    ``order_col`` must be unique within each key.  ``bucket_col``, when
    given, is any expression non-decreasing in the order (for values of a
    known range), which saves measuring each key's range.
    """
    keys = list(keys)
    carried = [order_col, *cols]
    if bucket_col is None:
        staged = _with_bands(df, keys, order_col, buckets)
    else:
        staged = df.withColumn("_bucket", bucket_col.cast("long"))
    staged = _spread(staged, keys, "_bucket")
    heads = staged.groupBy(*keys, "_bucket").agg(F.min(F.struct(*carried)).alias("_head"))
    by_band = Window.partitionBy(*keys).orderBy("_bucket")
    links = heads.select(
        *keys,
        "_bucket",
        F.lead("_head").over(by_band).alias("_next_head"),
        (F.row_number().over(by_band) == 1).alias("_first_band"),
    )
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    out = staged.join(links, [*keys, "_bucket"]).withColumns(
        {
            "_in_next": F.lead(F.struct(*carried)).over(inside),
            "is_first": F.col("_first_band") & (F.row_number().over(inside) == 1),
        }
    )
    nxt = F.coalesce(F.col("_in_next"), F.col("_next_head"))
    out = out.withColumns({f"next_{c}": nxt[c] for c in carried})
    return out.drop("_bucket", "_next_head", "_first_band", "_in_next")
