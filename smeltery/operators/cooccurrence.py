"""Bitmap-based item co-occurrence counts that avoid enumerating the pairs in each basket.

A basket is one owner's items in one integer slot, such as a day. The slots for each owner and item
are packed into bitmaps of 63 slots (pages), so one bitwise AND counts a pair across a whole page of
baskets. Pages with many items are split into bounded-size tiles distributed across the cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup_join
from smeltery.storage.scratch import materialize

_SLOTS_PER_PAGE = 63
_PAGE_KEY = ["owner", "page"]


def pair_lift(df: DataFrame, items_per_tile: int = 64) -> DataFrame:
    """Compute the basket count and lift for every pair of items that co-occur in a basket.

    Args:
        df: non-null ``owner``, integer ``slot`` and ``item`` columns. Duplicate rows are ignored.

    Returns:
        ``item_a`` (the smaller item), ``item_b``, ``num_baskets`` and ``lift``: the ratio of
        observed co-occurrences to the number expected if the items were independent.
    """
    slot_mask = F.expr(f"shiftleft(1L, pmod(slot, {_SLOTS_PER_PAGE}))")
    bitmaps = materialize(
        df.groupBy(
            "owner", F.floor(df.slot / _SLOTS_PER_PAGE).alias("page"), "item"
        ).agg(F.bit_or(slot_mask).alias("slots"))
    )
    pages = bitmaps.groupBy(*_PAGE_KEY).agg(
        F.ceil(F.count("*") / items_per_tile).alias("stripes"),
        F.bit_or("slots").alias("slots"),
    )
    basket_count = F.sum(F.bit_count("slots"))
    item_counts = bitmaps.groupBy("item").agg(basket_count)

    pairs = materialize(
        _count_shared_baskets(bitmaps, pages.select(*_PAGE_KEY, "stripes"))
    )
    with_count_a = lookup_join(
        pairs, item_counts.toDF("item_a", "baskets_a"), ["item_a"]
    )
    with_counts = lookup_join(
        with_count_a,
        item_counts.toDF("item_b", "baskets_b"),
        ["item_b"],
        skewed_like=pairs,
    )
    expected = (
        F.col("baskets_a").cast("double")
        * F.col("baskets_b")
        / pages.agg(basket_count).scalar()
    )
    return with_counts.select(
        *pairs.columns, (F.col("num_baskets") / expected).alias("lift")
    )


def _count_shared_baskets(bitmaps: DataFrame, pages: DataFrame) -> DataFrame:
    """Count the baskets shared by each item pair using a tiled self-join.

    Each item is hashed to one stripe of its page, and each stripe is joined exactly once with
    itself and with every later stripe.
    """
    stripe_count = F.coalesce("stripes", F.lit(1))
    stripe = F.pmod(F.xxhash64("item"), stripe_count)
    later_stripes = F.explode(F.sequence(stripe, stripe_count - 1))
    earlier_stripes = F.explode(F.sequence(F.lit(0), stripe))
    striped_df = lookup_join(bitmaps, pages.filter("stripes > 1"), _PAGE_KEY)
    left = striped_df.select(*_PAGE_KEY, stripe, later_stripes, "item", "slots").toDF(
        *_PAGE_KEY, "stripe_a", "stripe_b", "one", "slots_a"
    )
    right = striped_df.select(
        *_PAGE_KEY, earlier_stripes, stripe, "item", "slots"
    ).toDF(*_PAGE_KEY, "stripe_a", "stripe_b", "other", "slots_b")
    shared_count = F.bit_count(F.col("slots_a").bitwiseAND(F.col("slots_b")))
    pair_cols = F.least("one", "other").alias("item_a"), F.greatest(
        "one", "other"
    ).alias("item_b")
    return (
        left.join(right.hint("merge"), [*_PAGE_KEY, "stripe_a", "stripe_b"])
        .filter((shared_count > 0) & F.expr("stripe_a < stripe_b OR one < other"))
        .groupBy(*pair_cols)
        .agg(F.sum(shared_count).alias("num_baskets"))
    )
