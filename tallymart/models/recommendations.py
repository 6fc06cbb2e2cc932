"""Product recommendations using MinHash collaborative filtering (Das et al., 2007).

Each of several hash functions selects one of a buyer's products, which identifies a cohort (the ``circle`` column)
that the buyer is assigned to. Buyers with similar purchases thus share cohorts. Each cohort recommends the products
most purchased by its members. An additional global cohort contains all buyers and recommends the best sellers.

Every purchase is used, yet the cost is linear even in a reseller's history: no product pairs are generated, and no
buyer is scored against the whole catalogue. Products are shuffled as pages of numeric ids (keyed by the ``shelf``
column) and are exploded into weighted votes only in the task that ranks the buyer's candidates.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    inline,
    lit,
    min_by,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallymart.defaults import AS_OF
from tallymart.functions.calendar import Period
from tallymart.operators.joins import (
    broadcast_if_small,
    lookup_join,
    lookup_join_with_hot_keys,
)
from tallymart.operators.keys import top_n_per_key
from tallymart.operators.ordered import OrderedGroups
from tallymart.reports.buyers import BUYER_KEY, with_buyer_id
from tallymart.session import stash
from tallymart.warehouse.star import Star

# Pseudocount added to each cohort's size to down-weight very small cohorts.
PRIOR_BUYERS = 2

_GLOBAL_COHORT = 0
# Number of votes that one task aggregates and ranks in memory.
_VOTES_PER_TASK = 500_000


def get_distinct_purchases(star: Star, as_of: date) -> DataFrame:
    """Return the distinct products that each buyer bought before ``as_of``."""
    sales = with_buyer_id(star.sales(Period(last=as_of - timedelta(1))), star)
    return sales.select(BUYER_KEY, "product_key").dropna().distinct()


def _index_products(purchases: DataFrame) -> DataFrame:
    """Assign each ``product_key`` a numeric id (``product``) in key order, so that both break ties the same way."""
    keys = OrderedGroups.of(
        purchases.select("product_key").distinct(), [], ["product_key"]
    )
    return keys.with_running_total("product", lit(1)).rows()


def assign_buyer_cohorts(purchases: DataFrame, num_hashes: int) -> DataFrame:
    """Return each buyer's product count (``bought``) and cohorts (``circles``), weighted by their share of hashes."""
    product_hash = xxhash64("product_key")
    signature = array(
        *[
            min_by(product_hash, xxhash64(product_hash, lit(seed)))
            for seed in range(num_hashes)
        ]
    )
    buyers = purchases.groupBy(BUYER_KEY).agg(
        count("*").alias("bought"), signature.alias("picks")
    )

    def build_membership(cohort: Column) -> Column:
        share = size(F.filter("picks", lambda minhash: minhash == cohort)) / num_hashes
        return struct(
            cohort.alias("circle"),
            when(cohort == _GLOBAL_COHORT, 1.0).otherwise(share).alias("weight"),
        )

    cohorts = transform(
        array_union("picks", array(lit(_GLOBAL_COHORT).cast("long"))), build_membership
    )
    return buyers.select(BUYER_KEY, "bought", cohorts.alias("circles"))


def rank_cohort_products(
    purchases: DataFrame, buyers: DataFrame, page_size: int
) -> DataFrame:
    """Rank each cohort's products by the ``share`` of its members who bought them, and paginate the ranking."""
    cohort_sizes = (
        buyers.select(inline("circles"))
        .groupBy("circle")
        .agg(F.sum("weight").alias("members"))
    )
    weighted = lookup_join(purchases, buyers, BUYER_KEY, "inner").select(
        "product", inline("circles")
    )
    counts = lookup_join(
        weighted.groupBy("circle", "product").agg(F.sum("weight").alias("buyers")),
        cohort_sizes,
        "circle",
    )
    # Casting to float rounds away differences from summation order, so that ties break the same way in every run.
    share = (col("buyers") / (col("members") + PRIOR_BUYERS)).cast("float")
    shares = counts.select(
        "circle", "product", share.alias("share"), (-share).alias("best_first")
    )
    ranked = OrderedGroups.of(
        shares, ["circle"], ["best_first", "product"]
    ).with_running_total("rank", lit(1))
    pages = ranked.rows().groupBy(_page_key(ceil(col("rank") / page_size)))
    pages = pages.agg(collect_list(struct("product", "share")).alias("offers"))
    return pages.select("shelf", "offers.product", "offers.share")


def _page_key(page_number: Column) -> Column:
    return concat_ws(
        "/", col("circle").cast("string"), page_number.cast("string")
    ).alias("shelf")


def recommend_products(
    star: Star, as_of: date = AS_OF, n: int = 10, num_hashes: int = 16
) -> DataFrame:
    """Return the top ``n`` products for each buyer, excluding those they bought before ``as_of``.

    Every buyer gets ``n`` if that many exist: for a buyer with k products, at least each cohort's top n + k are scored.
    """
    purchases = stash(get_distinct_purchases(star, as_of), "purchases")
    buyers = stash(assign_buyer_cohorts(purchases, num_hashes), "buyers")
    page_size = 2 * n
    products = stash(_index_products(purchases), "products")
    purchases = stash(
        lookup_join(purchases, products, "product_key", "inner").select(
            BUYER_KEY, "product"
        ),
        "purchases",
    )
    pages = stash(rank_cohort_products(purchases, buyers, page_size), "shelves")

    num_pages = ceil((col("bought") + n) / page_size)
    page_numbers = explode(sequence(lit(1), num_pages))
    lookups = buyers.select(BUYER_KEY, "bought", inline("circles")).withColumn(
        "number", page_numbers
    )
    # Every buyer joins to the first page of best sellers, so that hot key is broadcast regardless of catalogue size.
    buyer_pages = lookup_join_with_hot_keys(
        lookups.select(BUYER_KEY, "weight", _page_key(col("number"))), pages, "shelf"
    )
    # Exclude products already purchased by giving them a score of negative infinity.
    exclusions = purchases.select(
        BUYER_KEY, lit(1.0), array("product"), array(lit(float("-inf")).cast("float"))
    )
    vote_batches = buyer_pages.select(BUYER_KEY, "weight", "product", "share").union(
        exclusions
    )

    vote_counts = buyers.select(
        BUYER_KEY,
        (size("circles") * num_pages * page_size + col("bought")).alias("votes"),
    )
    num_partitions = (
        vote_counts.agg(F.sum("votes")).first()[0] or 0
    ) // _VOTES_PER_TASK + 1
    num_partitions = max(
        num_partitions, buyers.sparkSession.sparkContext.defaultParallelism
    )
    # Skewed buyers such as resellers have too many votes for one task, so theirs are also partitioned by product.
    hot_buyers = broadcast_if_small(
        vote_counts.where(col("votes") > _VOTES_PER_TASK).select(BUYER_KEY)
    )
    top_n = _select_top_products(
        vote_batches.join(hot_buyers, BUYER_KEY, "left_anti").repartition(
            num_partitions, BUYER_KEY
        ),
        n,
    )
    if not hot_buyers.isEmpty():
        top_n = top_n.union(
            _select_top_products(
                vote_batches.join(hot_buyers, BUYER_KEY, "left_semi"), n
            )
        )
    return lookup_join(top_n, products, "product", "inner").select(
        BUYER_KEY, "position", "product_key"
    )


def _select_top_products(vote_batches: DataFrame, n: int) -> DataFrame:
    """Return each buyer's ``n`` highest-scoring products. Input already partitioned by buyer needs no shuffle."""
    votes = vote_batches.select(
        BUYER_KEY, "weight", inline(arrays_zip("product", "share"))
    )
    score = F.sum(col("weight") * col("share")).cast("float")
    candidates = votes.groupBy(BUYER_KEY, "product").agg(score.alias("score"))
    return top_n_per_key(
        candidates.where(col("score") >= 0), [BUYER_KEY], [desc("score"), "product"], n
    )
