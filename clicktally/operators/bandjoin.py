"""Band self-join on whole-second times: pairs of rows less than ``within_s`` seconds apart.

Written literally, ``abs(a.s - b.s) < w`` has no equality key, and Spark can only plan it as a
nested-loop or Cartesian join. Here it becomes an equi-join:

1. every row gets ``bucket = floor(s / w)``; rows less than ``w`` apart lie in the same or in
   adjacent buckets;
2. the *left* side is exploded to ``bucket - 1``, ``bucket`` and ``bucket + 1``; the right side
   keeps its one bucket, so each matching pair meets exactly once and nothing is deduplicated;
3. the join is on the bucket, with the exact band test and the caller's predicate as residual
   conditions.

The shuffle carries four rows per input row and comparisons depend on local density, not on n².

**Hot buckets.** A burst or a crawler can put a large share of all rows into one bucket. When
``hot_bucket_rows`` is set, buckets whose right side holds more rows are split: right rows take
a salt ``hash(row) mod n_salts`` and left rows for that bucket are replicated once per salt, so the
bucket's work is spread over ``n_salts`` tasks. The list of hot buckets has at most
``right_rows / hot_bucket_rows`` entries; Spark broadcasts it when it is small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _check_width(within_s) -> int:
    if isinstance(within_s, bool) or not isinstance(within_s, int) or within_s < 1:
        raise ValueError("within_s must be a positive integer number of seconds")
    return within_s


def _bucket(col: str, width: int) -> Column:
    return F.floor(F.col(col) / F.lit(width)).cast("long")


def band_join(
    left: DataFrame,
    right: DataFrame,
    within_s: int,
    residual: Callable[[], Column] | None = None,
    *,
    left_time: str = "s_a",
    right_time: str = "s_b",
    hot_bucket_rows: int | None = None,
) -> DataFrame:
    """Inner join of ``left`` and ``right`` rows whose times differ by less than ``within_s``.

    Column names of the two sides must be disjoint. ``residual`` returns an extra join predicate
    over those columns. The result has the columns of both sides.
    """
    w = _check_width(within_s)
    lb = left.withColumn("_bucket", F.explode(F.array(*[_bucket(left_time, w) + d for d in (-1, 0, 1)])))
    rb = right.withColumn("_bucket", _bucket(right_time, w))

    if hot_bucket_rows is not None:
        if hot_bucket_rows < 1:
            raise ValueError("hot_bucket_rows must be positive")
        hot = (
            rb.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > hot_bucket_rows)
            .select("_bucket", F.ceil(F.col("_n") / F.lit(hot_bucket_rows)).cast("int").alias("_salts"))
        )
        rb = rb.join(hot, "_bucket", "left").withColumn(
            "_salt", F.coalesce(F.pmod(F.xxhash64(*right.columns), F.col("_salts")), F.lit(0)).cast("int")
        ).drop("_salts")
        lb = lb.join(hot, "_bucket", "left").withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1))
        ).drop("_salts")
        keys = ["_bucket", "_salt"]
    else:
        keys = ["_bucket"]

    lb, rb = lb.alias("_l"), rb.alias("_r")
    cond = [F.col(f"_l.{k}") == F.col(f"_r.{k}") for k in keys]
    band = F.abs(F.col(f"_l.{left_time}") - F.col(f"_r.{right_time}")) < F.lit(w)
    joined = lb.join(rb, cond, "inner").where(band)
    if residual is not None:
        joined = joined.where(residual())
    return joined.select(*[F.col(f"_l.{c}") for c in left.columns], *[F.col(f"_r.{c}") for c in right.columns])
