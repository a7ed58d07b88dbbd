"""Top-k product recommendations per user.

A best seller has an affinity to much of the catalog and most users interact with it, so joining on
all affinities would approach a user-product cross join. Instead, strong affinities and popular
products provide candidates and an upper bound on the score of all other products (Fagin et al.,
"Optimal Aggregation Algorithms for Middleware", 2003). The search expands only for users whose
bound is still too high.

Candidates far outnumber the activity rows. They are shuffled by user as arrays, one batch of users
at a time, and each task emits only those that can still reach the top k.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log1p,
    nth_value,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.analytics.paths import co_views
from tillroll.functions.clock import timestamp_ntz_literal
from tillroll.functions.keys import all_not_null
from tillroll.functions.measures import total
from tillroll.operators.graph import add_transition_probabilities
from tillroll.operators.portions import freeing_shuffles, portions
from tillroll.operators.ranking import running_totals, top_k_per_group
from tillroll.operators.skew import (
    explode_range,
    join_lookup,
    materialize_sized,
    repartition_for_compute,
)
from tillroll.session import run_concurrently
from tillroll.sources.tables import Shop
from tillroll.storage.scratch import materialize, materialize_sequentially, release

# Pseudo-count of co-views that shrinks the affinities of rarely viewed products toward zero.
_AFFINITY_SHRINKAGE = 10
_POPULARITY_WEIGHT = 2.0
# Scores are summed as fixed-point integers, so sums are order-independent and ties are preserved.
_FIXED_POINT_SCALE = 1e15

_FIRST_STRONG_AFFINITY = 1 / 256
_INITIAL_POPULAR_PER_RANK = 3
_FIRST_MOST_CONTENDERS_PER_PLACE = 25
_SEARCH_EXPANSION_FACTOR = 8

_POPULAR_PAGE_SIZE = 10
_LANE_OFFERS = 100_000
_PORTION_OFFERS = 48_000_000
_PORTION_PROBES = 30_000_000
# Sentinel popularity that excludes a product the user has already interacted with.
_SEEN_SENTINEL = -1

SizedDataFrame = tuple[DataFrame, int]


def recommend_products(activity: DataFrame, cutoff: date, k: int = 10) -> DataFrame:
    """Return the top ``k`` unseen products for each user active before ``cutoff``.

    A product's ``score`` is the sum of its affinities to the products in the user's history, each
    weighted by its share of the user's interest, plus twice its share of all distinct user-product
    pairs. Affinity is learned from consecutive views, and even the weakest affinities contribute.
    The result is the exact top ``k`` over the whole catalog, with ties broken by lowest product ID.
    """
    is_before_cutoff = col("activity_ts") < timestamp_ntz_literal(cutoff)
    history = activity.filter(all_not_null("user_id", "product_id") & is_before_cutoff)
    interests = history.groupBy("user_id", "product_id").agg(
        log1p(count("*")).alias("interest")
    )
    with freeing_shuffles(activity.sparkSession):
        user_products, affinities = run_concurrently(
            activity.sparkSession,
            lambda: materialize(interests),
            lambda: materialize_sized(_product_affinities(history)),
        )
        preferences, popularity = run_concurrently(
            activity.sparkSession,
            lambda: _user_preferences(user_products),
            lambda: materialize_sized(_popularity_scores(user_products)),
        )
        scores, search_width, has_unresolved = [], 1, True
        while has_unresolved:
            resolved, (preferences, has_unresolved) = _run_search_pass(
                preferences, affinities, popularity, k, search_width
            )
            scores.append(resolved)
            search_width *= _SEARCH_EXPANSION_FACTOR
    score = (col("points") / _FIXED_POINT_SCALE).alias("score")
    return reduce(DataFrame.union, scores).select(
        "user_id", "rank", "product_id", score
    )


def _to_fixed_point(score: Column) -> Column:
    return (score * _FIXED_POINT_SCALE).cast("long")


def _affinity_contribution() -> Column:
    return _to_fixed_point(col("taste") * col("affinity"))


def _top_k_per_user(scores: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(scores, ["user_id"], [desc("points"), "product_id"], k)


def _run_search_pass(
    preferences: DataFrame,
    sized_affinities: SizedDataFrame,
    sized_popularity: SizedDataFrame,
    k: int,
    search_width: int,
) -> tuple[DataFrame, SizedDataFrame]:
    """Return the exact top ``k`` for users resolved in this pass, and the other users' preferences.

    A source's ``slack`` is an upper bound on what any of its weak affinities can add to a score.
    Each shortlisted candidate is looked up in the weak affinities of every source with slack, so
    users with too many candidates are deferred to a pass with less slack.
    """
    (affinities, affinities_size), (popularity, popularity_size) = (
        sized_affinities,
        sized_popularity,
    )
    is_strong = col("affinity") >= _FIRST_STRONG_AFFINITY / search_width
    source_bounds = affinities.groupBy("source").agg(
        F.max(when(~is_strong, col("affinity"))).alias("affinity"),
        count_if(is_strong).alias("strong_ties"),
    )
    sources, sources_size = materialize_sized(
        join_lookup(
            preferences, source_bounds, ["source"], "left", affinities_size
        ).select(
            "user_id",
            "source",
            "taste",
            "strong_ties",
            zeroifnull(_affinity_contribution()).alias("slack"),
        )
    )
    num_pages = ceil(
        (count("*") + k * _INITIAL_POPULAR_PER_RANK * search_width) / _POPULAR_PAGE_SIZE
    )
    users, users_size = materialize_sized(
        sources.groupBy("user_id").agg(
            (num_pages * _POPULAR_PAGE_SIZE).alias("place"),
            (num_pages * _POPULAR_PAGE_SIZE + count("*") + total("strong_ties")).alias(
                "offered"
            ),
            F.sum("slack").alias("all_slack"),
            count_if(col("slack") > 0).alias("loose_sources"),
        )
    )
    strong_affinities = affinities.filter(is_strong)
    candidates = _generate_candidates(
        sources,
        (users, users_size),
        strong_affinities,
        sized_popularity,
        k,
        search_width,
    )

    thresholds = (
        _top_k_per_user(candidates, k)
        .groupBy("user_id")
        .agg(F.min("points").alias("bar"))
    )
    shortlist = materialize(
        join_lookup(candidates, thresholds, ["user_id"], size=users_size).filter(
            "ceiling >= bar"
        )
    )
    shortlist_counts = shortlist.groupBy("user_id", "bar").count()
    covers_top_k = coalesce(
        col("popularity") + col("all_slack") < col("bar"), lit(True)
    )
    is_within_limit = (
        col("count") <= k * _FIRST_MOST_CONTENDERS_PER_PLACE * search_width
    )
    user_status, user_status_size = materialize_sized(
        join_lookup(users, popularity, ["place"], "left", popularity_size)
        .join(shortlist_counts.hint("merge"), "user_id")
        .select(
            "user_id",
            (col("count") * col("loose_sources")).alias("probes"),
            ((covers_top_k & is_within_limit) | (col("all_slack") == 0)).alias(
                "settled"
            ),
        )
    )

    def filter_by_user_status(df: DataFrame, condition: str) -> DataFrame:
        return join_lookup(
            df,
            user_status.filter(condition),
            ["user_id"],
            "left_semi",
            user_status_size,
        )

    def rank_batch(batch_filter: Column) -> DataFrame:
        resolved = filter_by_user_status(
            shortlist.filter(batch_filter).drop("ceiling", "bar"), "settled"
        )
        slack_sources = sources.filter(batch_filter & (col("slack") > 0))
        probes = join_lookup(resolved, slack_sources, ["user_id"], size=sources_size)
        weak_matches = join_lookup(
            probes,
            affinities.filter(~is_strong),
            ["source", "product_id"],
            size=affinities_size,
        )
        contributions = resolved.union(
            weak_matches.select("user_id", "product_id", _affinity_contribution())
        )
        return _top_k_per_user(
            contributions.groupBy("user_id", "product_id").agg(
                F.sum("points").alias("points")
            ),
            k,
        )

    def compute_exact_top_k() -> DataFrame:
        num_probes = user_status.filter("settled").agg(total("probes")).first()[0]
        batch_filters = portions(num_probes, _PORTION_PROBES, "user_id")
        return materialize_sequentially(
            [rank_batch(batch_filter) for batch_filter in batch_filters]
        )

    def get_unresolved_preferences() -> SizedDataFrame:
        return materialize_sized(
            filter_by_user_status(sources.select(*preferences.columns), "NOT settled")
        )

    top_products, unresolved = run_concurrently(
        preferences.sparkSession, compute_exact_top_k, get_unresolved_preferences
    )
    release(sources, users, candidates, shortlist, user_status)
    return top_products, unresolved


def _generate_candidates(
    sources: DataFrame,
    sized_users: SizedDataFrame,
    strong_affinities: DataFrame,
    sized_popularity: SizedDataFrame,
    k: int,
    search_width: int,
) -> DataFrame:
    """Generate candidates from strong affinities and pages of popular products, then prune them."""
    (users, users_size), (popularity, popularity_size) = sized_users, sized_popularity
    candidate_list = collect_list(struct("product_id", "affinity", "popularity")).alias(
        "offers"
    )
    popularity_only = popularity.withColumn("affinity", lit(0.0))
    seen_markers = popularity_only.withColumns(
        {"source": col("product_id"), "popularity": lit(_SEEN_SENTINEL)}
    )
    (affinity_lists, affinity_lists_size), (popular_pages, popular_pages_size) = (
        run_concurrently(
            sources.sparkSession,
            lambda: materialize_sized(
                join_lookup(
                    strong_affinities, popularity, ["product_id"], size=popularity_size
                )
                .unionByName(seen_markers)
                .groupBy(
                    "source",
                    pmod(xxhash64("product_id"), lit(search_width)).alias("page"),
                )
                .agg(candidate_list)
                .drop("page")
            ),
            lambda: materialize_sized(
                popularity_only.groupBy(
                    ceil(col("place") / _POPULAR_PAGE_SIZE).alias("page")
                ).agg(candidate_list)
            ),
        )
    )
    num_candidates = users.agg(total("offered")).first()[0]
    batch_filters = portions(num_candidates, _PORTION_OFFERS, "user_id")

    def generate_batch(batch_filter: Column) -> DataFrame:
        batch_users = users.filter(batch_filter)
        batch_sources = sources.filter(batch_filter)
        user_sources = join_lookup(
            batch_sources, batch_users, ["user_id"], size=users_size
        )
        by_affinity = join_lookup(
            user_sources,
            affinity_lists,
            ["source"],
            size=affinity_lists_size,
            keyed_like=batch_sources,
        )
        user_pages = explode_range(
            batch_users, ceil(col("place") / _POPULAR_PAGE_SIZE), "page"
        )
        by_popularity = join_lookup(
            user_pages, popular_pages, ["page"], size=popular_pages_size
        )
        batch_candidates = by_affinity.unionByName(
            by_popularity, allowMissingColumns=True
        )
        return _prune_candidates(
            batch_candidates, num_candidates // len(batch_filters), k
        )

    candidates = materialize_sequentially(
        [generate_batch(batch_filter) for batch_filter in batch_filters]
    )
    release(affinity_lists, popular_pages)
    return candidates


def _prune_candidates(candidates: DataFrame, num_candidates: int, k: int) -> DataFrame:
    """Aggregate candidate lists into score bounds and drop products that cannot reach the top ``k``.

    ``points`` is the partial score and ``ceiling`` its upper bound including weak affinities. A
    product is dropped if ``k`` others have more points than its ceiling. Users with very many
    candidates, such as crawlers, have them hashed into buckets that are pruned independently.
    """
    num_buckets = ceil(col("offered") / _LANE_OFFERS)
    singletons = when(
        num_buckets > 1, transform("offers", lambda candidate: array(candidate))
    )
    bucketed = (
        candidates.withColumn("offers", explode(singletons.otherwise(array("offers"))))
        .withColumn("lane", pmod(xxhash64(col("offers")[0]["product_id"]), num_buckets))
        .select("user_id", "lane", "all_slack", "taste", "slack", "offers")
    )
    partial_score = total(_affinity_contribution()) + F.min("popularity")
    upper_bound = partial_score + F.max("all_slack") - total("slack")
    score_window = Window.partitionBy("user_id", "lane").orderBy(desc("points"))
    threshold = nth_value("points", k).over(
        score_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        repartition_for_compute(bucketed, "user_id", "lane", work=num_candidates)
        .select("*", inline("offers"))
        .groupBy("user_id", "lane", "product_id")
        .agg(
            partial_score.alias("points"),
            upper_bound.alias("ceiling"),
            F.min("popularity").alias("least"),
        )
        .filter(col("least") != _SEEN_SENTINEL)
        .withColumn("bar", threshold)
        .filter("bar IS NULL OR ceiling >= bar")
        .select("user_id", "product_id", "points", "ceiling")
    )


def _user_preferences(user_products: DataFrame) -> DataFrame:
    """Return each ``source`` product's share of its user's total interest."""
    user_totals = user_products.groupBy("user_id").agg(
        F.sum("interest").alias("all_interest")
    )
    preference = (col("interest") / col("all_interest")).alias("taste")
    source = col("product_id").alias("source")
    return join_lookup(user_products, user_totals, ["user_id"]).select(
        "user_id", source, preference
    )


def _popularity_scores(user_products: DataFrame) -> DataFrame:
    """Score each product by its share of all user-product pairs, with its rank as ``place``."""
    ranked, grand_totals = running_totals(
        user_products.groupBy("product_id").count(),
        [desc("count"), "product_id"],
        {"place": lit(1), "touches": col("count")},
    )
    score = _to_fixed_point(_POPULARITY_WEIGHT * col("count") / grand_totals["touches"])
    return ranked.select("product_id", "place", score.alias("popularity"))


def _product_affinities(activity: DataFrame) -> DataFrame:
    """Return each pair's smoothed share of its source's co-views, discounting one as noise."""
    affinity = (col("weight") - 1) / (col("out_weight") + _AFFINITY_SHRINKAGE)
    return (
        add_transition_probabilities(materialize(co_views(activity)))
        .filter(col("weight") > 1)
        .select("source", col("target").alias("product_id"), affinity.alias("affinity"))
    )


def recommend_products_query(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 6, 3)
) -> DataFrame:
    """Recommend ten unseen products per user, based on activity before the cutoff."""
    return recommend_products(Shop(spark, data_dir).activity, cutoff)
