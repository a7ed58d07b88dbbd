"""Iterative graph algorithms as joins and aggregates, truncating lineage via shared scratch space."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tillroll.operators.skew import join_lookup, make_lookup_joiner, materialize_sized
from tillroll.storage.scratch import materialize, materialize_with_metrics, release

_BYTES_PER_NODE = 24
_ITERATIONS_PER_JOB = 5


def add_transition_probabilities(edges: DataFrame) -> DataFrame:
    """Add the source's total ``out_weight`` and the transition probability ``share`` to each edge."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    probability = coalesce(try_divide("weight", "out_weight"), lit(0.0))
    return join_lookup(edges, out_weights, ["source"]).withColumn("share", probability)


def _materialize_edges_by_node(edges: DataFrame, node_col: str) -> DataFrame:
    """Materialize edges clustered by ``node_col``, so each iteration aggregates before its shuffle.

    Rebalancing splits the edges of a high-degree node across several tasks.
    """
    return materialize(edges.hint("rebalance", node_col).sortWithinPartitions(node_col))


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the weighted PageRank ``score`` per ``node`` from ``source, target, weight`` edges.

    The exact scores solve ``score = jump + damping * inflow``, where the teleport term ``jump`` is
    the same for all nodes and also accounts for dangling nodes. Iteration stops once
    ``score - damping * inflow`` varies by less than ``tolerance`` between nodes. This bounds the
    relative error of every score, however small, which a bound on the total change would not.
    """
    # Zero-weight self-loops keep every node in each iteration and carry its previous score forward.
    self_loops = (
        struct(
            col(node_col).alias("source"),
            col(node_col).alias("target"),
            lit(0).alias("weight"),
        )
        for node_col in ("source", "target")
    )
    is_self_loop = col("source") == col("target")
    edges_with_loops, graph_metrics = materialize_with_metrics(
        edges.select(inline(array(struct("source", "target", "weight"), *self_loops)))
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight")),
        nodes=count_if(is_self_loop),
    )
    transitions = _materialize_edges_by_node(
        add_transition_probabilities(edges_with_loops).select(
            "source", "target", "share"
        ),
        "target",
    )
    join_scores = make_lookup_joiner(
        transitions, ["source"], graph_metrics["nodes"] * _BYTES_PER_NODE
    )
    scores = transitions.filter(is_self_loop).select("source", lit(1.0).alias("score"))
    teleport = 1 - damping
    total_score = 1.0
    converged = graph_metrics["nodes"] == 0
    previous_df = edges_with_loops
    while not converged:
        for _ in range(_ITERATIONS_PER_JOB):
            inflow = damping * F.sum(col("score") * col("share"))
            scores = (
                join_scores(scores.select("source", "score"))
                .groupBy(col("target").alias("source"))
                .agg(
                    (teleport + inflow).alias("score"),
                    (F.sum(when(is_self_loop, col("score"))) - inflow).alias("jump"),
                )
            )
        scores, metrics = materialize_with_metrics(
            scores,
            low=F.min("jump"),
            high=F.max("jump"),
            jump=avg("jump"),
            mass=F.sum("score"),
        )
        release(previous_df)
        teleport = metrics["jump"]
        total_score = metrics["mass"]
        previous_df = scores
        converged = metrics["high"] <= metrics["low"] * (1 + tolerance)
    return scores.select(
        col("source").alias("node"), (col("score") / total_score).alias("score")
    )


def reach_probability(edges: DataFrame, steps: int) -> DataFrame:
    """Return the ``probability`` that a random walk from each ``source`` succeeds within ``steps``.

    ``edges`` has ``source, target, weight`` and a boolean ``wins`` that marks success. A null
    target terminates the walk, and every success edge must have a null target. The result also
    includes each source's ``out_weight``.
    """
    transitions = _materialize_edges_by_node(
        add_transition_probabilities(materialize(edges)), "source"
    )

    def update_probabilities(outcomes: DataFrame) -> DataFrame:
        target_probability = coalesce("probability", col("wins").cast("double"))
        return outcomes.groupBy("source").agg(
            least(F.sum(col("share") * target_probability), lit(1.0)).alias(
                "probability"
            ),
            F.max("out_weight").alias("out_weight"),
        )

    first_step = update_probabilities(
        transitions.withColumn("probability", lit(None).cast("double"))
    )
    probabilities, size = materialize_sized(first_step)
    join_targets = make_lookup_joiner(transitions, ["target"], size, "left")
    for iteration in range(1, steps):
        probabilities = update_probabilities(
            join_targets(
                probabilities.select(col("source").alias("target"), "probability")
            )
        )
        if iteration % _ITERATIONS_PER_JOB == 0:
            probabilities = materialize(probabilities)
    return probabilities


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of ``source, target`` edges with the minimum node of its ``component``.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014), so a long chain takes a logarithmic number of iterations and the edge count
    never grows. The result omits each component's minimum node, as well as isolated nodes.
    """
    oriented_edges = edges.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    current_edges, metrics = materialize_with_metrics(
        oriented_edges.distinct(), links=count("*"), moved=count("*")
    )

    def add_min_neighbour(df: DataFrame, node_col: str) -> DataFrame:
        min_neighbours = df.groupBy(col("high").alias(node_col)).agg(
            F.min("low").alias("least")
        )
        return make_lookup_joiner(
            df, [node_col], metrics["links"] * _BYTES_PER_NODE, "left"
        )(min_neighbours)

    while metrics["moved"]:
        large_star = add_min_neighbour(current_edges, "low").select(
            "high",
            coalesce("least", "low").alias("low"),
            isnotnull("least").alias("moved"),
        )
        needs_relink = col("low") != col("least")
        small_star = add_min_neighbour(large_star, "high").select(
            when(needs_relink, col("low")).otherwise(col("high")).alias("high"),
            col("least").alias("low"),
            (col("moved") | needs_relink).alias("moved"),
        )
        previous_edges = current_edges
        current_edges, metrics = materialize_with_metrics(
            small_star.groupBy("high", "low").agg(bool_or("moved").alias("moved")),
            links=count("*"),
            moved=count_if("moved"),
        )
        release(previous_edges)
    return current_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )
