"""Co-purchase analysis. A basket is the set of distinct products in one order.

Generating all pairs in a basket is quadratic in its size, so one bulk order could dominate the cost. Each job here
uses its own strategy to avoid pairing bulk orders, without dropping or truncating any order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallymart.operators.joins import lookup_join
from tallymart.operators.keys import first_per_key
from tallymart.session import materialize

# A basket larger than BULK_SIZE is a bulk order. Its join is salted into tiles of that size, up to MAX_TILES tasks.
BULK_SIZE = 100
MAX_TILES = 500

# Bulk orders in the same tier differ in size by less than this factor.
TIER_FACTOR = 3


def get_basket_members(items: DataFrame) -> DataFrame:
    """Return one row per basket and product, with ``order_id``, ``product_key`` and the basket's ``size``."""
    members = (
        items.select("order_id", col("product_id").alias("product_key"))
        .dropna()
        .distinct()
    )
    sizes = members.groupBy("order_id").agg(count("*").alias("size"))
    return materialize(lookup_join(members, sizes, "order_id"))


def _join_basket_members(probe_rows: DataFrame, members: DataFrame) -> DataFrame:
    """Join rows to the members of their basket on a salted key, returning the structs ``one`` and ``other``."""
    num_tiles = least(ceil(col("size") / BULK_SIZE), lit(MAX_TILES)).cast("int")
    all_salts = explode(sequence(lit(0), num_tiles - 1))
    member_salt = pmod(F.hash("product_key"), num_tiles)
    left = probe_rows.select(
        "order_id", all_salts.alias("tile"), struct("*").alias("one")
    )
    right = members.select(
        "order_id", member_salt.alias("tile"), struct("*").alias("other")
    )
    return left.join(right, ["order_id", "tile"]).select("one", "other")


def find_frequent_pairs(items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return the product pairs that share at least ``min_orders`` baskets, with their lift.

    Candidates come from a prefix filter that excludes each product's largest basket from the self-join. Of the
    baskets that two products share, only the smaller of their two largest can be excluded. A pair that shares two
    baskets is therefore always a candidate, and one lookup completes its count. Within a bulk order, only products
    that also appear in a larger order are paired.
    """
    if min_orders < 2:
        raise ValueError("min_orders must be at least 2.")
    members = get_basket_members(items)
    pairable = members.where(col("size") > 1)
    products = members.groupBy("product_key").agg(
        count("*").alias("orders"), F.max(struct("size", "order_id")).alias("largest")
    )
    prefix = lookup_join(pairable, products, "product_key", "inner").where(
        col("order_id") != col("largest.order_id")
    )
    prefix = materialize(prefix)
    candidates = (
        _join_basket_members(prefix, prefix)
        .where(col("one.product_key") < col("other.product_key"))
        .groupBy(
            col("one.product_key").alias("product_a"),
            col("other.product_key").alias("product_b"),
            col("one.orders").alias("orders_a"),
            col("other.orders").alias("orders_b"),
            least("one.largest", "other.largest")["order_id"].alias("order_id"),
            (col("one.largest") <= col("other.largest")).alias("look_for_b"),
        )
        .count()
        .withColumn(
            "product_key",
            when(col("look_for_b"), col("product_b")).otherwise(col("product_a")),
        )
    )
    basket_count = members.agg(count_distinct("order_id")).scalar()
    lift = (
        col("orders_both").cast("double")
        * basket_count
        / (col("orders_a").cast("double") * col("orders_b"))
    )
    return (
        candidates.join(pairable, ["order_id", "product_key"], "left")
        .withColumn("orders_both", col("count") + col("size").isNotNull().cast("int"))
        .where(col("orders_both") >= min_orders)
        .select("product_a", "product_b", "orders_both", "orders_a", "orders_b")
        .withColumn("lift", lift)
    )


def count_neighbours(members: DataFrame) -> DataFrame:
    """Count the distinct co-purchased products for each product in the output of :func:`get_basket_members`.

    Baskets are bucketed into tiers by size, and a product's neighbours are counted from its highest tier down. The
    neighbours a tier adds depend only on the product's baskets in that tier and above, so they are enumerated once
    per such basket set, keyed by a 128-bit fingerprint. A bulk order is thus expanded once, regardless of which
    smaller baskets contain its products.
    """
    tier = greatest(ceil(log(float(TIER_FACTOR), col("size") / BULK_SIZE)), lit(0))
    members = members.withColumn("tier", tier)
    hashes = {
        name: bit_xor(xxhash64(lit(name), "order_id")).alias(name)
        for name in ("low", "high")
    }
    window = Window.partitionBy("product_key").orderBy(desc("tier"))
    basket_sets = materialize(
        members.groupBy("product_key", "tier")
        .agg(*hashes.values())
        .select(
            "product_key",
            "tier",
            struct(*[bit_xor(name).over(window) for name in hashes]).alias("baskets"),
        )
        .withColumn(
            "above",
            collect_list("baskets").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    representatives = members.join(
        first_per_key(basket_sets, "baskets", ["product_key"]), ["product_key", "tier"]
    )
    neighbours = materialize(
        _join_basket_members(representatives, members)
        .select("one.baskets", "one.above", "other.product_key")
        .distinct()
    )
    already_counted = (
        neighbours.select(
            col("baskets").alias("own"),
            "product_key",
            explode("above").alias("baskets"),
        )
        .join(neighbours, ["baskets", "product_key"], "left_semi")
        .select("own", "product_key")
        .distinct()
    )
    deltas = neighbours.select("baskets", lit(1).alias("gain")).union(
        already_counted.select("own", lit(-1))
    )
    gains = lookup_join(
        basket_sets,
        deltas.groupBy("baskets").agg(F.sum("gain").alias("gain")),
        "baskets",
        "inner",
    )
    # Subtract the product itself, which is counted exactly once across its tiers.
    return gains.groupBy("product_key").agg((F.sum("gain") - 1).alias("neighbours"))


def compute_copurchase_pagerank(
    items: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over products, weighting each edge by the number of baskets the two products share.

    The edge list is never materialized. Each product contributes its score divided by its co-purchase count to each
    of its baskets, then receives the totals of those baskets minus its own contributions.
    """
    pairable = get_basket_members(items).where(col("size") > 1)
    products = pairable.groupBy("product_key").agg(
        count("*").alias("orders"), F.sum(col("size") - 1).alias("copurchases")
    )
    # Shuffle numeric ids instead of strings. Generating them from a checkpoint keeps them stable across iterations.
    nodes = materialize(products).withColumn("node", monotonically_increasing_id())
    baskets = materialize(pairable.select("order_id").distinct()).withColumn(
        "basket", monotonically_increasing_id()
    )
    members = materialize(
        lookup_join(
            lookup_join(pairable, baskets, "order_id"), nodes, "product_key"
        ).select("basket", "node")
    )

    uniform_score = 1 / max(nodes.count(), 1)
    ranks = nodes.select(
        "node", "orders", "copurchases", lit(uniform_score).alias("score")
    )
    contribution = col("score") / col("copurchases")
    score = (1 - damping) * uniform_score + damping * (
        col("taken") - col("orders") * contribution
    )
    for _ in range(iterations):
        basket_sums = (
            lookup_join(members, ranks, "node", "inner")
            .groupBy("basket")
            .agg(F.sum(contribution).alias("pot"))
        )
        node_sums = (
            lookup_join(members, basket_sums, "basket", "inner")
            .groupBy("node")
            .agg(F.sum("pot").alias("taken"))
        )
        ranks = materialize(
            ranks.join(node_sums, "node").withColumn("score", score).drop("taken")
        )
    return count_neighbours(pairable).join(
        nodes.join(ranks, "node").select("product_key", "score"), "product_key"
    )
