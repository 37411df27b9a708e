"""Close-click pairs: clicks by different users less than ``within_s`` whole seconds apart.

Two pair relations are computed:

* **one-way** (:func:`close_pairs`): ordered pairs ``(a, b)`` with ``id(a) < id(b)`` as unbounded
  integers, so each pair of users appears once with the smaller id first and ``007`` equals ``7``;
* **directed** (:func:`close_pairs_directed`): ordered pairs whose id *texts* differ, so every
  match appears from both sides and ``007`` and ``7`` do pair.

Both keep bag semantics: m and n copies of two clicks give m * n rows. Clicks are first collapsed
into distinct ``(second, ts, id)`` groups with a multiplicity ``c``, the groups are band-joined
(:mod:`clicktally.operators.bandjoin`), and each matching group pair is expanded back into
``c_a * c_b`` rows at the end. Repeated rows and a crawler's many clicks in one second therefore
cost one join row, not c² comparisons.

The counting jobs never materialise pairs where a closed form exists: with ``N_s`` the clicks in
second ``s``, the ordered pairs within the band are ``sum_s N_s * sum_{|d| < w} N_{s+d}``, and the
pairs with equal ids are the same sum taken per id. Those are grouped sums of per-second counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.ids import canonical_integer, integer_order_key
from clicktally.operators.bandjoin import band_join, _check_width

# Group rows per time bucket above which a bucket is split across tasks (see bandjoin).
HOT_BUCKET_ROWS = 10_000


def _groups(clicks: DataFrame, *keys: str) -> DataFrame:
    return clicks.groupBy("epoch_s", *keys).agg(F.count(F.lit(1)).alias("c"))


def _expand(df: DataFrame, times_a: str, times_b: str, *out) -> DataFrame:
    """Each row ``times_a * times_b`` times, without an array of that length."""
    once = df.withColumn("_a", F.explode(F.sequence(F.lit(1), F.col(times_a))))
    return once.withColumn("_b", F.explode(F.sequence(F.lit(1), F.col(times_b)))).select(*out)


def close_pairs(clicks: DataFrame, within_s: int = 2, hot_bucket_rows: int | None = HOT_BUCKET_ROWS) -> DataFrame:
    """One-way close pairs ``(ts_a, id_a, id_b)``: ``id_a < id_b`` numerically, texts verbatim.

    ``clicks`` holds click rows with ``ts``, ``id`` (integer text) and ``epoch_s``.
    """
    g = _groups(clicks, "ts", "id").withColumn("key", integer_order_key(F.col("id")))
    a = g.select(F.col("epoch_s").alias("s_a"), F.col("ts").alias("ts_a"), F.col("id").alias("id_a"),
                 F.col("key").alias("key_a"), F.col("c").alias("c_a"))
    b = g.groupBy("epoch_s", "id", "key").agg(F.sum("c").alias("c")).select(
        F.col("epoch_s").alias("s_b"), F.col("id").alias("id_b"), F.col("key").alias("key_b"),
        F.col("c").alias("c_b"))
    j = band_join(a, b, within_s, lambda: F.col("key_a") < F.col("key_b"), hot_bucket_rows=hot_bucket_rows)
    return _expand(j, "c_a", "c_b", "ts_a", "id_a", "id_b")


def close_pairs_directed(clicks: DataFrame, within_s: int = 2, hot_bucket_rows: int | None = HOT_BUCKET_ROWS) -> DataFrame:
    """Directed close pairs ``(ts_a, id_a, id_b)`` with different id texts, both directions.

    Each unordered pair of groups is joined once (``id_x < id_y`` as text) and emitted in both
    directions, which halves the join's residual comparisons.
    """
    g = _groups(clicks, "ts", "id")
    x = g.select(F.col("epoch_s").alias("s_x"), F.col("ts").alias("ts_x"), F.col("id").alias("id_x"),
                 F.col("c").alias("c_x"))
    y = g.select(F.col("epoch_s").alias("s_y"), F.col("ts").alias("ts_y"), F.col("id").alias("id_y"),
                 F.col("c").alias("c_y"))
    j = band_join(x, y, within_s, lambda: F.col("id_x") < F.col("id_y"),
                  left_time="s_x", right_time="s_y", hot_bucket_rows=hot_bucket_rows)
    both = j.select(
        "c_x", "c_y",
        F.explode(F.array(
            F.struct(F.col("ts_x").alias("ts_a"), F.col("id_x").alias("id_a"), F.col("id_y").alias("id_b")),
            F.struct(F.col("ts_y").alias("ts_a"), F.col("id_y").alias("id_a"), F.col("id_x").alias("id_b")),
        )).alias("p"),
    )
    return _expand(both, "c_x", "c_y", "p.ts_a", "p.id_a", "p.id_b")


def co_click_pair_counts(clicks: DataFrame, within_s: int = 2, hot_bucket_rows: int | None = HOT_BUCKET_ROWS) -> DataFrame:
    """Per pair of canonical integer ids, the one-way close pairs between them.

    ``clicks`` holds integer-id click rows with ``epoch_s`` and ``id_value`` (canonical text).
    """
    g = _groups(clicks, "id_value").withColumn("key", integer_order_key(F.col("id_value")))
    a = g.select(F.col("epoch_s").alias("s_a"), F.col("id_value").alias("v_a"), F.col("key").alias("key_a"),
                 F.col("c").alias("c_a"))
    b = g.select(F.col("epoch_s").alias("s_b"), F.col("id_value").alias("v_b"), F.col("key").alias("key_b"),
                 F.col("c").alias("c_b"))
    j = band_join(a, b, within_s, lambda: F.col("key_a") < F.col("key_b"), hot_bucket_rows=hot_bucket_rows)
    return j.groupBy(F.col("v_a").alias("id_low"), F.col("v_b").alias("id_high")).agg(
        F.sum(F.col("c_a") * F.col("c_b")).alias("n_pairs")
    )


def _near_sums(counts: DataFrame, within_s: int, *keys: str) -> DataFrame:
    """Per ``(epoch_s, *keys)``: ``c``, the sum in that second, and ``near``, over ``|d| < within_s``.

    Every row goes to the seconds near it and is summed there: no join. Seconds that only have
    neighbours are included, with a ``c`` of 0.
    """
    w = _check_width(within_s)
    sent = counts.select(*keys, "c", "epoch_s", F.explode(F.sequence(F.lit(1 - w), F.lit(w - 1))).alias("_d"))
    own = F.when(F.col("_d") == 0, F.col("c")).otherwise(0)
    return sent.groupBy((F.col("epoch_s") + F.col("_d")).alias("epoch_s"), *keys).agg(
        F.sum(own).alias("c"), F.sum("c").alias("near")
    )


def close_pair_total(clicks: DataFrame, within_s: int = 2) -> DataFrame:
    """One row: ``n_pairs`` (one-way rows) and ``n_directed`` (directed rows), without pairing.

    ``clicks`` holds click rows with a valid time, whatever their id. One-way: of the ordered pairs
    of integer ids in the band, those with different values split evenly between the two orders.
    Directed: all ordered pairs but those with equal texts. One pass over the clicks counts all four.
    """
    def kind(name: str, same: Column) -> Column:
        return F.struct(F.lit(name).alias("kind"), same.alias("same"))

    groups = _groups(clicks, "id").withColumn("id_value", canonical_integer(F.col("id")))
    integer = F.col("id_value").isNotNull()
    kinds = F.array(
        kind("any text", F.lit("")), kind("same text", F.col("id")),
        F.when(integer, kind("any integer", F.lit(""))), F.when(integer, kind("same integer", F.col("id_value"))),
    )
    counted = groups.select("epoch_s", "c", F.explode(F.array_compact(kinds)).alias("k")).select("epoch_s", "c", "k.*")
    near = _near_sums(counted, within_s, "kind", "same")

    def ordered_pairs(name: str) -> Column:
        # Each row pairs with every row near it, itself excluded: c * near - c.
        return F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("c") * (F.col("near") - 1))), F.lit(0))

    return near.agg(
        F.shiftright(ordered_pairs("any integer") - ordered_pairs("same integer"), 1).alias("n_pairs"),
        (ordered_pairs("any text") - ordered_pairs("same text")).alias("n_directed"),
    )


def close_pair_counts_per_id(clicks: DataFrame, within_s: int = 2) -> DataFrame:
    """Per id text: directed close pairs it starts (= pairs it ends), without pairing rows.

    For the clicks of id x in second s (count c): ``c * (all clicks near s - clicks of x near s)``.
    """
    per_second = _near_sums(_groups(clicks), within_s).select(
        "epoch_s", F.col("near").alias("near_all"))
    per_id = _near_sums(_groups(clicks, "id"), within_s, "id").where(F.col("c") > 0).select(
        "epoch_s", "id", "c", F.col("near").alias("near_same"))
    out = per_id.join(per_second, "epoch_s").groupBy("id").agg(
        F.sum(F.col("c") * (F.col("near_all") - F.col("near_same"))).alias("n_pairs")
    )
    return out.where(F.col("n_pairs") > 0)


def pairs_per_second(clicks: DataFrame, within_s: int = 2) -> DataFrame:
    """Per whole second of the a side, the one-way close pairs it starts: ``epoch_s, n_pairs``.

    Counted, not paired: an id pairs with all clicks near its second whose id is larger, which is a
    running sum from the largest id down. The ids of a second are split by size and leading digits,
    so that a burst of very many ids is sorted in parts, by several tasks.
    """
    near = _near_sums(_groups(clicks, "id_value"), within_s, "id_value").withColumn("key", integer_order_key(F.col("id_value")))
    part = F.struct("key.sign", "key.size", F.substring("key.digits", 1, 2).alias("leading"))
    before = (Window.unboundedPreceding, -1)
    larger = F.sum("near").over(Window.partitionBy("epoch_s", "part").orderBy(F.desc("key")).rowsBetween(*before))
    parts = near.withColumn("part", part).withColumn("larger", F.coalesce(larger, F.lit(0))).groupBy("epoch_s", "part").agg(
        F.sum(F.col("c") * F.col("larger")).alias("inside"), F.sum("c").alias("c"), F.sum("near").alias("near")
    )
    above = F.sum("near").over(Window.partitionBy("epoch_s").orderBy(F.desc("part")).rowsBetween(*before))
    counted = parts.withColumn("above", F.coalesce(above, F.lit(0))).groupBy("epoch_s").agg(
        F.sum(F.col("inside") + F.col("c") * F.col("above")).alias("n_pairs")
    )
    return counted.where(F.col("n_pairs") > 0)


def close_pairs_between(a_clicks: DataFrame, b_clicks: DataFrame, within_s: int = 2,
                        hot_bucket_rows: int | None = HOT_BUCKET_ROWS) -> DataFrame:
    """One-way close pairs with ``a`` drawn from ``a_clicks`` and ``b`` from ``b_clicks``.

    Used by incremental pairing: the pairs a new batch completes are those between the batch and
    itself or earlier clicks, and between earlier clicks and the batch.
    """
    ga = _groups(a_clicks, "ts", "id")
    gb = b_clicks.groupBy("epoch_s", "id").agg(F.count(F.lit(1)).alias("c"))
    a = ga.select(F.col("epoch_s").alias("s_a"), F.col("ts").alias("ts_a"), F.col("id").alias("id_a"),
                  integer_order_key(F.col("id")).alias("key_a"), F.col("c").alias("c_a"))
    b = gb.select(F.col("epoch_s").alias("s_b"), F.col("id").alias("id_b"),
                  integer_order_key(F.col("id")).alias("key_b"), F.col("c").alias("c_b"))
    j = band_join(a, b, within_s, lambda: F.col("key_a") < F.col("key_b"), hot_bucket_rows=hot_bucket_rows)
    return _expand(j, "c_a", "c_b", "ts_a", "id_a", "id_b")


def landed_pairs(a: DataFrame, b: DataFrame, within_s: int = 2, hot_bucket_rows: int | None = HOT_BUCKET_ROWS) -> DataFrame:
    """One-way close pairs of clicks in ``a`` with clicks in ``b``, and when the later one landed.

    Both hold counted clicks: ``epoch_s, ts, id, landed`` and their number ``c``.
    """
    key = integer_order_key(F.col("id"))
    left = a.select(F.col("epoch_s").alias("s_a"), F.col("ts").alias("ts_a"), F.col("id").alias("id_a"),
                    key.alias("key_a"), F.col("landed").alias("landed_a"), F.col("c").alias("c_a"))
    right = b.groupBy("epoch_s", "id", "landed").agg(F.sum("c").alias("c_b")).select(
        F.col("epoch_s").alias("s_b"), F.col("id").alias("id_b"), key.alias("key_b"), F.col("landed").alias("landed_b"), "c_b")
    near = band_join(left, right, within_s, lambda: F.col("key_a") < F.col("key_b"), hot_bucket_rows=hot_bucket_rows)
    near = near.withColumn("found_at", F.greatest("landed_a", "landed_b"))
    return _expand(near, "c_a", "c_b", "ts_a", "id_a", "id_b", "found_at")


def close_pair_width_profile(clicks: DataFrame, widths: tuple[int, ...] = (1, 2, 5, 10)) -> DataFrame:
    """``within_s, n_pairs``: the one-way close pairs for each of several widths, counted without pairing.

    ``clicks`` holds integer-id clicks with ``epoch_s`` and ``id_value``. Every second's count goes to
    the seconds within the widest width, with its distance, and is summed for each width that reaches it.
    """
    widths = tuple(sorted({_check_width(w) for w in widths}))
    counted = _groups(clicks, "id_value").select("epoch_s", "c", F.explode(F.array(F.lit(""), F.concat(F.lit("="), "id_value"))).alias("who"))
    counted = counted.groupBy("epoch_s", "who").agg(F.sum("c").alias("c"))
    reach = widths[-1] - 1
    sent = counted.select("who", "c", "epoch_s", F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("d"))
    own = F.sum(F.when(F.col("d") == 0, F.col("c")).otherwise(0)).alias("own")
    near = [F.sum(F.when(F.abs("d") < w, F.col("c")).otherwise(0)).alias(f"near_{w}") for w in widths]
    seconds = sent.groupBy("who", (F.col("epoch_s") + F.col("d")).alias("second")).agg(own, *near)
    # Ordered pairs of all clicks, less those of the same id; half of the rest has the smaller id first.
    sign = F.when(F.col("who") == "", 1).otherwise(-1)
    totals = seconds.agg(*[F.coalesce(F.sum(sign * F.col("own") * (F.col(f"near_{w}") - 1)), F.lit(0)).alias(f"p_{w}") for w in widths])
    rows = F.array(*[F.struct(F.lit(w).alias("within_s"), F.shiftright(f"p_{w}", 1).alias("n_pairs")) for w in widths])
    return totals.select(F.inline(rows))
