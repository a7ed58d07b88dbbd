"""Market basket analysis. A basket is the set of distinct products one user bought on one day.

Baskets of all sizes are included. Each analysis has its own optimization for bulk (very large)
baskets that keeps the results exact.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    count,
    desc,
    element_at,
    greatest,
    inline,
    lit,
    size,
    struct,
    to_date,
)

from tillroll.functions.keys import all_not_null
from tillroll.operators.cooccurrence import (
    ORDINARY_SIZE,
    PAIR,
    Baskets,
    BulkBaskets,
    count_shared,
    with_both_products,
)
from tillroll.operators.graph import connected_components
from tillroll.operators.ranking import top_k_per_group
from tillroll.operators.skew import join_lookup, materialize_sized
from tillroll.sources.tables import Shop
from tillroll.storage.scratch import materialize, release

_INITIAL_CANDIDATE_LIMIT = 32
_CANDIDATE_GROWTH_FACTOR = 4


def build_daily_baskets(
    transactions: DataFrame, bulk_threshold: int = ORDINARY_SIZE
) -> Baskets:
    """Group transactions into baskets. ``bulk_threshold`` affects performance only, not results."""
    items = transactions.filter(
        all_not_null("user_id", "product_id", "transaction_ts")
    ).select(
        struct("user_id", to_date("transaction_ts").alias("day")).alias("basket"),
        "product_id",
    )
    return Baskets.of(items, bulk_threshold)


def find_bought_together(baskets: Baskets, k: int = 3) -> DataFrame:
    """Return each product's top ``k`` co-purchased products, with confidence and lift."""
    product, other_product = (col(name) for name in PAIR)
    symmetric_pairs = array(
        struct(product, other_product),
        struct(other_product.alias(PAIR[0]), product.alias(PAIR[1])),
    )
    top_pairs = _get_top_pairs(
        baskets.everyday_pairs().select(inline(symmetric_pairs), "baskets"), k
    )
    if baskets.bulk:
        candidates = (
            df.select(*PAIR, "baskets")
            for df in [top_pairs, *_generate_bulk_candidates(baskets.bulk, k)]
        )
        grouped_candidates = reduce(DataFrame.union, candidates).groupBy(*PAIR)
        top_pairs = _get_top_pairs(
            grouped_candidates.agg(F.max("baskets").alias("baskets")), k
        )
    confidence = col("baskets") / col("held_by")
    return with_both_products(top_pairs, baskets.per_product()).select(
        "product_id",
        "rank",
        "other_product_id",
        "baskets",
        confidence.alias("confidence"),
        (confidence * baskets.count / col("other_held_by")).alias("lift"),
    )


def _get_top_pairs(pairs: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        pairs, ["product_id"], [desc("baskets"), "other_product_id"], k
    )


def _generate_bulk_candidates(bulk: BulkBaskets, k: int) -> Iterator[DataFrame]:
    """Yield a superset of each product's top ``k`` pairs, ranked by bulk baskets alone.

    Ties are broken by lowest id, so a product that co-occurs once can only qualify if it is among
    the basket's lowest ids. Products in multiple bulk baskets are searched in ascending id order,
    with a larger candidate limit on each pass. A product is resolved once ``k`` candidates appear
    in all of its bulk baskets, because no higher id can outrank them.
    """

    def rank_candidates(
        candidate_limit: int, items: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        lowest_id_candidates = top_k_per_group(
            candidates, ["basket"], ["product_id"], candidate_limit
        )
        return _get_top_pairs(count_shared(items, lowest_id_candidates), k)

    yield rank_candidates(k + 1, bulk.items, bulk.items)
    unresolved = recurring_items = bulk.items.filter(col("bulk_baskets") > 1)
    (max_candidates,) = (
        recurring_items.groupBy("basket").count().agg(F.max("count")).first()
    )
    candidate_limit, has_unresolved = (
        _INITIAL_CANDIDATE_LIMIT,
        max_candidates is not None,
    )
    while has_unresolved:
        top_pairs = materialize(
            rank_candidates(candidate_limit, unresolved, recurring_items)
        )
        yield top_pairs
        if candidate_limit >= max_candidates:
            return
        resolved = top_pairs.filter(
            (col("rank") == k) & (col("baskets") == col("bulk_baskets"))
        )
        unresolved, has_unresolved = materialize_sized(
            join_lookup(
                unresolved, resolved.select(PAIR[0]), [PAIR[0]], "left_anti", bulk.size
            )
        )
        candidate_limit *= _CANDIDATE_GROWTH_FACTOR


def find_product_families(
    baskets: Baskets, min_baskets: int = 2, min_percent: int = 5
) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph.

    Two products have an edge if they co-occur in at least ``min_baskets`` baskets and in at least
    ``min_percent`` percent of each product's baskets, which prevents best sellers from connecting
    everything. The ``family_id`` is the lowest product id in the family.
    """
    support_threshold = greatest(
        ceil(col("held_by") * min_percent / 100), lit(min_baskets)
    )
    thresholds, size_bytes = materialize_sized(
        baskets.per_product().select(PAIR[0], support_threshold.alias("needed"))
    )

    def build_edges(pairs: DataFrame) -> DataFrame:
        pairs_with_thresholds = with_both_products(
            pairs.filter(col("baskets") >= min_baskets), thresholds, size_bytes
        )
        meets_thresholds = col("baskets") >= greatest("needed", "other_needed")
        return (
            pairs_with_thresholds.filter(meets_thresholds)
            .select(*PAIR)
            .toDF("source", "target")
        )

    def with_family(products: DataFrame, components: DataFrame) -> DataFrame:
        families = components.toDF("product_id", "family_id")
        joined = join_lookup(products, families, ["product_id"], "left", size_bytes)
        return joined.withColumn("family_id", coalesce("family_id", "product_id"))

    edges = build_edges(baskets.everyday_pairs())
    if baskets.bulk:
        # A few low-threshold hub products usually connect most of a bulk basket. Only products
        # outside a basket's largest family can have an edge that merges two families.
        eligible_items = join_lookup(
            baskets.bulk.items, thresholds, ["product_id"], size=size_bytes
        )
        eligible_items = materialize(
            eligible_items.filter(col("bulk_baskets") >= col("needed"))
        )
        hub_order = ["needed", desc("bulk_baskets"), "product_id"]
        hubs = top_k_per_group(
            eligible_items, ["basket"], hub_order, _INITIAL_CANDIDATE_LIMIT
        )
        initial_components = connected_components(
            edges.union(build_edges(count_shared(eligible_items, hubs)))
        )
        unresolved_products = _get_products_outside_main_family(
            with_family(eligible_items, initial_components)
        )
        unresolved_items = join_lookup(
            eligible_items, unresolved_products, ["product_id"], "left_semi", size_bytes
        )
        edges = build_edges(count_shared(unresolved_items, eligible_items)).union(
            initial_components
        )
    members = with_family(thresholds.select("product_id"), connected_components(edges))
    family_sizes = members.groupBy("family_id").agg(count("*").alias("family_size"))
    return join_lookup(members, family_sizes, ["family_id"], size=size_bytes).select(
        "product_id", "family_id", "family_size"
    )


def _get_products_outside_main_family(items: DataFrame) -> DataFrame:
    family_counts = items.groupBy("basket", "family_id").count()
    main_families = top_k_per_group(
        family_counts, ["basket"], [desc("count"), "family_id"], 1
    )
    unmatched_items = join_lookup(
        items, main_families, ["basket", "family_id"], "left_anti"
    )
    return unmatched_items.select("product_id").distinct()


def find_frequent_itemsets(baskets: Baskets, min_baskets: int = 5) -> DataFrame:
    """Return all itemsets of two or more products that occur in at least ``min_baskets`` baskets.

    Each pass extends an itemset by one product from the same basket that forms a frequent pair
    with its last product. Unlike FP-growth, this does not collect the product list to the driver
    or build a tree in a single task.
    """
    pairs = baskets.everyday_pairs()
    if baskets.bulk:
        frequent_items = baskets.bulk.items.filter(col("bulk_baskets") >= min_baskets)
        bulk_pairs = count_shared(frequent_items, frequent_items).filter(
            col(PAIR[0]) < col(PAIR[1])
        )
        pairs = pairs.union(bulk_pairs.select(*PAIR, "baskets"))
    is_frequent = col("baskets") >= min_baskets
    pairs = materialize(
        pairs.filter(is_frequent).groupBy(*PAIR).agg(F.max("baskets").alias("baskets"))
    )
    basket_pairs = materialize(baskets.holding(pairs))

    results = [pairs.select(array(*PAIR).alias("products"), "baskets")]
    basket_itemsets = basket_pairs.select("basket", array(*PAIR).alias("products"))
    to_release = []
    while True:
        candidates = materialize(
            basket_itemsets.withColumn("product_id", element_at("products", -1))
            .join(basket_pairs, ["basket", "product_id"])
            .select("basket", array_append("products", col(PAIR[1])).alias("products"))
        )
        release(*to_release)
        to_release = [candidates]
        frequent_itemsets, size_bytes = materialize_sized(
            candidates.groupBy("products")
            .agg(count("*").alias("baskets"))
            .filter(is_frequent)
        )
        if not size_bytes:
            release(basket_pairs, candidates, frequent_itemsets)
            break
        results.append(frequent_itemsets)
        basket_itemsets = join_lookup(
            candidates, frequent_itemsets, ["products"], "left_semi", size_bytes
        )
    return reduce(DataFrame.union, results).select(
        array_join(col("products").cast("array<string>"), ",").alias("product_ids"),
        size("products").alias("set_size"),
        "baskets",
        (col("baskets") / baskets.count).alias("support"),
    )


def bought_together_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three products most often bought with each product."""
    return find_bought_together(build_daily_baskets(Shop(spark, data_dir).transactions))


def product_families_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return families of products connected by co-purchases."""
    return find_product_families(
        build_daily_baskets(Shop(spark, data_dir).transactions)
    )


def frequent_baskets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets in users' daily baskets."""
    return find_frequent_itemsets(
        build_daily_baskets(Shop(spark, data_dir).transactions)
    )
