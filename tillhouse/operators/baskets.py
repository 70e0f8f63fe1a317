"""Exact co-occurrence metrics for baskets of any size.

Self-joining a basket of k items produces k^2 rows in one task, and a point-of-sale error can put an entire
catalog on one receipt. This module avoids that skew without truncating or dropping large baskets: each
metric has a simple path for regular baskets and a more involved, equally exact path for large ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    signum,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.joins import HotKeys, lookup_join
from tillhouse.operators.keys import assign_sequential_ids, assign_increasing_ids
from tillhouse.operators.ordered import top_k
from tillhouse.session import (
    cached,
    run_concurrently,
    materialize,
    materialize_for_join,
    repartition_by_key,
)

# Baskets with more items than this are treated as large. Also the block size of the tiled self-join.
LARGE_BASKET = 128

# Number of largest baskets per item whose bitmap union is computed once and reused by items with the same set.
_SHARED_BASKETS = 3

# Maximum iterations between score checkpoints. Keeps plans short and bounds recomputation after executor loss.
_CHECKPOINT_INTERVAL = 4


class Baskets:
    """Distinct (``basket``, ``code``) pairs, encoded with compact ids and materialized once.

    Attributes:
        items: the ``item`` id (0-based, by descending frequency), its ``code`` and its number of ``baskets``.
        members: ``basket``, ``item`` and the basket's ``size``.
        count: the number of baskets.
    """

    def __init__(self, basket_items: DataFrame, large: int = LARGE_BASKET):
        self._spark = basket_items.sparkSession
        self._large = large
        pairs = materialize(
            basket_items.select(col("basket").alias("label"), "code").distinct()
        )
        item_frequencies = pairs.groupBy("code").agg(count("*").alias("baskets"))
        basket_sizes = pairs.groupBy("label").agg(count("*").alias("size"))
        self.items, baskets = run_concurrently(
            self._spark,
            lambda: assign_sequential_ids(
                item_frequencies, "item", [desc("baskets"), "code"], start=0
            ),
            lambda: materialize(assign_increasing_ids(basket_sizes, "basket")),
        )
        encoded = lookup_join(pairs, self.items.select("code", "item"), ["code"]).drop(
            "code"
        )
        encoded = lookup_join(
            encoded, baskets, ["label"], hot=HotKeys(pairs, ["label"])
        )
        self.members, (self.count, self._has_large) = run_concurrently(
            self._spark,
            lambda: materialize(encoded.select("basket", "item", "size")),
            baskets.agg(count("*"), bool_or(self._is_large())).first,
        )
        self._hot_items = HotKeys(self.members, ["item"])
        self._hot_baskets = HotKeys(self.members, ["basket"])

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return item pairs ``a`` < ``b`` in at least ``min_baskets`` baskets, with the count in ``together``.

        Uses an overlap join with a prefix filter (Chaudhuri et al., 2006). If two items share m baskets, at
        least one is outside the m - 1 largest of both items. Those largest baskets can therefore be deferred
        during candidate generation and later probed only for the candidate's other item.
        """
        frequent_item_count = self.items.filter(col("baskets") >= min_baskets).count()
        members = self.members.filter(
            (col("item") < frequent_item_count) & (col("size") > 1)
        )
        if self._has_large:
            deferred, remaining = self._set_aside_largest(members, min_baskets - 1)
            counts = self._add_baskets_set_aside(
                self._tiled_pair_counts(remaining), deferred, min_baskets
            )
        else:
            counts = self._tiled_pair_counts(members)
        return counts.filter(col("together") >= min_baskets)

    def neighbor_counts(self) -> DataFrame:
        """Count the other items that share a basket with each ``item``, as ``neighbors``.

        Baskets are encoded as bitmaps of 64-bit words. An item's neighborhood is the bitwise OR of its baskets.
        """
        bit_mask = expr("shiftleft(1L, CAST(item & 63 AS INT))")
        by_word = self.members.groupBy("basket", shiftright("item", 6).alias("word"))
        bitmaps = by_word.agg(bit_or(bit_mask).alias("bits"))
        if self._has_large:
            bit_counts = self._reach_sharing_large_baskets(materialize(bitmaps))
        else:
            bit_counts = self._united(self.members, bitmaps, ["item"]).withColumn(
                "reach", bit_count("bits")
            )
        return bit_counts.groupBy("item").agg((F.sum("reach") - 1).alias("neighbors"))

    def page_rank(self, iterations: int, damping: float) -> DataFrame:
        """Compute each ``item``'s PageRank ``score``, with edges weighted by co-occurrence count.

        The edge list is never built. An item's ``rate`` is its score divided by its weighted degree, a basket's
        ``pot`` is the sum of its items' rates, and each item receives ``pot - rate`` from each of its baskets.
        Isolated items are dangling nodes: they distribute their score over all items and all score the same.
        """
        connected = self.members.filter(col("size") > 1)
        degree = F.sum(col("size") - 1).alias("places")
        item_count = max(self.items.count(), 1)
        dangling_score = 1 / item_count
        scores = materialize(
            connected.groupBy("item").agg(degree, lit(dangling_score).alias("score"))
        )
        dangling_fraction = 1 - scores.count() / item_count

        # Partition by basket once, so iterations do not shuffle the members as long as the scores can be broadcast.
        partitioned = repartition_by_key(
            connected.filter(~self._is_large()), "basket"
        ).sortWithinPartitions("basket")
        with cached(partitioned) as regular_members:
            for iteration in range(1, iterations + 1):
                dangling_score = (
                    1 - damping
                ) / item_count + damping * dangling_fraction * dangling_score
                score = dangling_score + damping * expr("sum(pot - rate)")
                scores = (
                    self._with_pots(regular_members, scores)
                    .groupBy("item")
                    .agg(degree, score.alias("score"))
                )
                should_checkpoint = (
                    iteration == iterations or iteration % _CHECKPOINT_INTERVAL == 0
                )
                scores = (
                    materialize(scores)
                    if should_checkpoint or self._has_large
                    else materialize_for_join(scores)
                )
        return (
            self.items.select("item")
            .join(scores.drop("places"), "item", "left")
            .fillna(dangling_score, ["score"])
        )

    def by_item(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        item_column: str = "item",
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df`` to ``lookup_df`` on an item id column, salting hot items when needed."""
        return lookup_join(df, lookup_df, [item_column], how, hot=self._hot_items)

    def _by_basket(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return lookup_join(df, lookup_df, ["basket"], hot=self._hot_baskets)

    def _is_large(self) -> Column:
        return col("size") > self._large

    def _set_aside_largest(
        self, members: DataFrame, limit: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return each ``item``'s top ``limit`` large baskets by size (array ``aside``) and the remaining members."""
        largest = top_k(
            members.filter(self._is_large()), ["item"], [desc("size"), "basket"], limit
        )
        deferred = materialize(
            largest.groupBy("item").agg(
                sort_array(collect_list("basket")).alias("aside")
            )
        )
        joined = self.by_item(members, deferred, how="left")
        return deferred, joined.filter(
            ~array_contains(_coalesce_to_empty_array("aside"), col("basket"))
        )

    def _tiled_pair_counts(self, members: DataFrame) -> DataFrame:
        """Count co-occurrences with a tiled self-join that limits each join key to a few hundred items.

        Each basket is hashed into blocks of about ``large`` items, and each pair of blocks forms one tile.
        A regular basket has a single block and therefore a single tile.
        """
        num_blocks = ceil(col("size") / self._large)
        blocks = members.withColumn("strip", pmod(xxhash64("item"), num_blocks))
        blocks = blocks.withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        tile = (
            least("strip", "other") * num_blocks + greatest("strip", "other")
        ).alias("tile")
        # Pair only items on opposite sides of a tile. A diagonal tile (a block with itself) has only side 0.
        side = signum(col("strip") - col("other")).cast("int").alias("side")
        join_key = ["basket", "tile"]
        tiles = repartition_by_key(
            blocks.select("basket", tile, "item", side), *join_key
        )
        pairs = tiles.toDF(*join_key, "a", "side_a").join(
            tiles.toDF(*join_key, "b", "side_b").hint("merge"), join_key
        )
        pairs = pairs.filter(
            (col("a") < col("b")) & (col("side_a") + col("side_b") == 0)
        )
        return pairs.groupBy("a", "b").agg(count("*").alias("together"))

    def _add_baskets_set_aside(
        self, candidates: DataFrame, deferred: DataFrame, min_baskets: int
    ) -> DataFrame:
        """Add co-occurrences from deferred baskets to the candidate pairs that can still reach ``min_baskets``."""
        for side in "ab":
            candidates = self.by_item(
                candidates, deferred.toDF(side, f"aside_{side}"), side, "left"
            )
        deferred_a = _coalesce_to_empty_array("aside_a")
        deferred_b = _coalesce_to_empty_array("aside_b")
        probes = concat(
            _build_membership_probes(array_except(deferred_a, deferred_b), "b"),
            _build_membership_probes(array_except(deferred_b, deferred_a), "a"),
        )
        lower_bound = col("together") + size(array_intersect(deferred_a, deferred_b))
        # Filter on a cheap upper bound first to prune most pairs before comparing any arrays.
        viable = candidates.filter(
            col("together") + size(deferred_a) + size(deferred_b) >= min_baskets
        )
        viable = viable.select(
            "a", "b", lower_bound.alias("together"), probes.alias("questions")
        )
        viable = materialize(
            viable.filter(col("together") + size("questions") >= min_baskets)
        )

        large_members = self.members.filter(self._is_large()).select("basket", "item")
        matches = lookup_join(
            viable.select("a", "b", inline("questions")),
            large_members,
            ["basket", "item"],
        )
        counts = viable.drop("questions").unionByName(
            matches.select("a", "b", lit(1).alias("together"))
        )
        return counts.groupBy("a", "b").agg(F.sum("together").alias("together"))

    def _united(
        self, df: DataFrame, bitmaps: DataFrame, group_by: list[str]
    ) -> DataFrame:
        """Return the bitwise OR of each group's basket bitmaps as ``word`` and ``bits``."""
        joined = self._by_basket(df.select("basket", *group_by), bitmaps)
        return joined.groupBy(*group_by, "word").agg(bit_or("bits").alias("bits"))

    def _reach_sharing_large_baskets(self, bitmaps: DataFrame) -> DataFrame:
        """Return partial counts (``reach``) that sum to the size of each ``item``'s neighborhood.

        The bitmap union of an item's largest baskets is computed once per distinct set of baskets. The item's
        remaining baskets contribute only the bits missing from that union.
        """
        deferred, remaining = self._set_aside_largest(self.members, _SHARED_BASKETS)
        basket_sets = (
            deferred.select("aside").distinct().withColumn("basket", explode("aside"))
        )
        shared = materialize(
            self._united(basket_sets, bitmaps, ["aside"]).withColumnRenamed(
                "bits", "shared_bits"
            )
        )
        shared_counts = shared.groupBy("aside").agg(
            F.sum(bit_count("shared_bits")).alias("reach")
        )

        per_item = materialize(self._united(remaining, bitmaps, ["item", "aside"]))
        extra_bits = col("bits").bitwiseAND(bitwise_not(zeroifnull("shared_bits")))
        extra_counts = lookup_join(per_item, shared, ["aside", "word"], "left").select(
            "item", bit_count(extra_bits).alias("reach")
        )
        return (
            lookup_join(deferred, shared_counts, ["aside"])
            .select("item", "reach")
            .unionByName(extra_counts)
        )

    def _with_pots(self, regular_members: DataFrame, scores: DataFrame) -> DataFrame:
        """Return the members of multi-item baskets with the item's ``rate`` and the basket's total rate, ``pot``."""
        rates = scores.selectExpr("item", "score / places AS rate")
        members = self.by_item(regular_members, rates).withColumn(
            "pot", F.sum("rate").over(Window.partitionBy("basket"))
        )
        if not self._has_large:
            return members
        # A window would send an entire large basket to one task, so aggregate these totals and join them back.
        large_members = self.by_item(self.members.filter(self._is_large()), rates)
        basket_totals = large_members.groupBy("basket").agg(F.sum("rate").alias("pot"))
        return members.unionByName(self._by_basket(large_members, basket_totals))


def _coalesce_to_empty_array(name: str) -> Column:
    return coalesce(name, array().cast("array<bigint>"))


def _build_membership_probes(baskets: Column, item_column: str) -> Column:
    """Build an array of (``basket``, ``item``) lookup keys to test whether each basket contains the item."""
    return transform(
        baskets,
        lambda basket: struct(basket.alias("basket"), col(item_column).alias("item")),
    )
