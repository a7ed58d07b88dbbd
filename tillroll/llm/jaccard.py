"""Exact Jaccard self-join on word shingles, and near-duplicate removal by connected components.

1. Deduplicate identical texts and keep only shingles shared with other texts (`shingle_counts`).
2. Index each text's prefix by single rare shingles and combinations of frequent ones (`signatures`).
3. Assign each text a *pivot*: the most typical text it shares a signature with. Texts close enough
   to a pivot that every pair of them must match form a *clique*, whose links are counted without
   being enumerated. The pivot's remaining texts form a second *cohort*.
4. Verify cohorts that share a signature against each other in blocks of bounded size. Each block
   pair emits per-text link counts and a spanning forest rather than the full edge list.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftleft,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.batches import batch_udf, to_struct_array
from tillroll.llm.columns import sanitize_text
from tillroll.llm.corpus import Corpus
from tillroll.llm.groups import (
    detect_hot_keys,
    materialize_and_clean_shuffle,
    with_group_totals,
)
from tillroll.llm.shingle_counts import find_shared_shingles
from tillroll.llm.signatures import CLASS_LIMITS, prefix_signatures
from tillroll.operators.graph import connected_components
from tillroll.operators.skew import salted_join, repartition_for_compute
from tillroll.storage.scratch import release

_BLOCK_SHINGLES = 1 << 16
_SHINGLES_PER_ROW = 64
_MATRIX_COLUMNS = 2048
_RARITY_SHIFT = 55


def _digest(text_col: str) -> Column:
    return substring(unhex(sha2(sanitize_text(text_col), 256)), 1, 16)


def _build_signature_sets(
    texts: DataFrame, threshold_pct: int, class_limits: tuple[int, ...]
) -> DataFrame:
    """Return the texts that have shared shingles, with their ``signatures`` and a ``node`` id.

    The high bits of a node id hold the text's rarity score, which is 0 if none of its shingles is
    rarer than the median. Among near duplicates, the smallest id therefore has the fewest edits.
    """

    def compute_signatures(
        shingles: pa.Array, counts: pa.Array, sizes: pa.Array
    ) -> pa.Array:
        signatures, rarity_scores = [], []
        for tokens, freqs, size in zip(shingles, counts, sizes.to_pylist()):
            tokens = tokens.values.to_numpy()
            freqs = freqs.values.to_numpy()
            signatures.append(
                prefix_signatures(tokens, freqs, size, threshold_pct, class_limits)
            )
            typicality = np.minimum(freqs / freqs[len(freqs) // 2], 1).sum() / size
            rarity_scores.append(int(255 * (1 - typicality)))
        signatures = pa.array(signatures, pa.list_(pa.int64()))
        return to_struct_array(signatures=signatures, oddity=np.array(rarity_scores))

    signature_udf = batch_udf(
        compute_signatures, "struct<signatures: array<long>, oddity: long>", 1 << 18
    )
    node_id = shiftleft("signed.oddity", _RARITY_SHIFT) + monotonically_increasing_id()
    return (
        texts.filter(F.size("shingles") > 0)
        .withColumn("signed", signature_udf("shingles", "counts", "size"))
        .select(
            node_id.alias("node"),
            "digest",
            "copies",
            "size",
            "shingles",
            "signed.signatures",
        )
    )


def _assign_cohorts(
    sets: DataFrame, index: DataFrame, threshold_pct: int, block_shingles: int
) -> DataFrame:
    """Assign each indexed node a ``cohort`` (its smallest node id) and a ``part`` within it.

    If two texts lack ``a`` and ``b`` of a pivot's ``p`` shingles and add ``c`` and ``d``, their
    intersection is at least ``p - a - b`` and their union at most ``p + c + d``. A text is in the
    ``clique`` if this bound meets the threshold for ``b = a`` and ``d = c``.
    """
    pivots = materialize_and_clean_shuffle(
        index.groupBy("node").agg(F.min("pivot").alias("pivot"))
    )
    pivot_sets = sets.select(
        col("node").alias("pivot"), col("shingles").alias("centre")
    )
    joined = salted_join(
        sets.join(pivots, "node"), pivot_sets, detect_hot_keys(pivots, ["pivot"])
    )
    pivot_size = F.size("centre").cast("long")
    overlap = F.size(array_intersect("shingles", "centre"))
    in_clique = 100 * (2 * overlap - pivot_size) >= threshold_pct * (
        pivot_size + 2 * (col("size") - overlap)
    )
    load = F.size("shingles") + _SHINGLES_PER_ROW
    classified = materialize_and_clean_shuffle(
        joined.select(
            "node", "copies", "pivot", in_clique.alias("clique"), load.alias("load")
        )
    )
    aggregates = {
        "cohort": F.min("node"),
        "members": F.sum("copies"),
        "total_load": F.sum("load"),
    }
    cohorts = materialize_and_clean_shuffle(
        with_group_totals(classified, ["pivot", "clique"], **aggregates)
        .withColumn("parts", ceil(col("total_load") / block_shingles))
        .withColumn("part", pmod(xxhash64("node"), col("parts")))
    )
    release(pivots, classified)
    return cohorts


def _build_block_pairs(
    sets: DataFrame, index: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Collect the texts of each pair of ``blocks`` whose cohorts share a signature.

    A block may be paired with itself.
    """
    fully_linked = col("clique") | (col("members") == col("copies"))
    cohort = struct(col("cohort").alias("name"), "parts", fully_linked.alias("settled"))
    postings = (
        index.join(cohorts, "node").select("signature", cohort.alias("left")).distinct()
    )
    left, right = col("left"), col("right")
    pairs = (
        postings.join(postings.withColumnRenamed("left", "right"), "signature")
        .filter((left < right) | ((left == right) & ~left["settled"]))
        .select("left", "right")
        .distinct()
    )
    for side in ("left", "right"):
        exploded = pairs.withColumn(
            "part", explode(sequence(lit(0), col(side)["parts"] - 1))
        )
        block = struct(col(side)["name"].alias("cohort"), "part")
        pairs = exploded.withColumn(side, block).drop("part").hint("rebalance")
    candidates = pairs.filter(left <= right).select(
        array_distinct(array(left, right)).alias("pair")
    )
    blocks = (
        sets.join(cohorts.select("node", "cohort", "part"), "node")
        .groupBy("cohort", "part")
        .agg(collect_list(struct("node", "copies", "size", "shingles")).alias("texts"))
    )
    pair_blocks = candidates.select("pair", inline("pair")).join(
        blocks, ["cohort", "part"]
    )
    grouped = (
        repartition_for_compute(pair_blocks, "pair")
        .groupBy("pair")
        .agg(collect_list("texts").alias("blocks"))
    )
    # Hash partitioning can leave a block empty, so drop pairs with a missing block.
    return grouped.filter(F.size("blocks") == F.size("pair")).select("blocks")


def _compute_intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    shared_tokens = np.intersect1d(
        left.flatten().to_numpy(), right.flatten().to_numpy()
    )
    coordinates = []
    for sets in (left, right):
        tokens = sets.flatten().to_numpy()
        rows = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
        mask = np.isin(tokens, shared_tokens)
        coordinates.append((rows[mask], np.searchsorted(shared_tokens, tokens[mask])))
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_tokens), _MATRIX_COLUMNS):
        end = min(start + _MATRIX_COLUMNS, len(shared_tokens))
        matrices = [
            np.zeros((num_rows, end - start), np.float32) for num_rows in overlaps.shape
        ]
        for matrix, (rows, columns) in zip(matrices, coordinates):
            mask = (columns >= start) & (columns < end)
            matrix[rows[mask], columns[mask] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def _verify(
    left: pa.StructArray, right: pa.StructArray, threshold_pct: int
) -> pa.RecordBatch:
    """Compare two blocks by exact Jaccard similarity and return the nodes that have a match.

    ``links`` counts a node's matching rows; ``least`` is the smallest node in its local component.
    """
    nodes, copies, sizes = (
        [side.field(name).to_numpy() for side in (left, right)]
        for name in ("node", "copies", "size")
    )
    overlaps = _compute_intersection_sizes(
        left.field("shingles"), right.field("shingles")
    )
    is_match = 100 * overlaps >= threshold_pct * (np.add.outer(*sizes) - overlaps)
    if nodes[0].min() == nodes[1].min():
        is_match &= np.less.outer(*nodes)
    left_idx, right_idx = np.nonzero(is_match)
    node_ids, inverse = np.unique(np.concatenate(nodes), return_inverse=True)
    sources = np.concatenate([inverse[left_idx], inverse[len(left) + right_idx]])
    link_counts = np.bincount(
        sources,
        np.concatenate([copies[1][right_idx], copies[0][left_idx]]),
        len(node_ids),
    )
    labels = np.arange(len(node_ids))
    targets = np.roll(sources, len(left_idx))
    while (labels[sources] != labels[targets]).any():
        np.minimum.at(labels, sources, labels[targets])
        labels = labels[labels]
    result = pa.record_batch(
        {
            "node": node_ids,
            "links": link_counts.astype(np.int64),
            "least": node_ids[labels],
        }
    )
    return result.filter(link_counts > 0)


def _compute_links(
    sets: DataFrame, threshold_pct: int, block_shingles: int
) -> DataFrame:
    """Materialize ``node, links, least`` rows; a node's ``links`` sum to its links to other texts."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = (
                (blocks[0].values, blocks[-1].values) for blocks in batch["blocks"]
            )
            yield pa.concat_batches([_verify(*pair, threshold_pct) for pair in pairs])

    postings = sets.select("node", explode("signatures").alias("signature"))
    posting_stats = with_group_totals(
        postings, ["signature"], pivot=F.min("node"), last=F.max("node")
    )
    index = materialize_and_clean_shuffle(
        posting_stats.filter(col("pivot") != col("last")).drop("last")
    )
    cohorts = _assign_cohorts(sets, index, threshold_pct, block_shingles)
    clique_links = cohorts.filter("clique").select(
        "node",
        (col("members") - col("copies")).alias("links"),
        col("cohort").alias("least"),
    )
    verified_links = _build_block_pairs(sets, index, cohorts).mapInArrow(
        verify_batches, clique_links.schema.toNullable()
    )
    links = materialize_and_clean_shuffle(clique_links.unionByName(verified_links))
    release(index, cohorts)
    return links


def jaccard_join(
    docs: DataFrame,
    threshold_pct: int = 75,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    class_limits: tuple[int, ...] = CLASS_LIMITS,
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Link all row pairs whose shingle sets have at least ``threshold_pct``% Jaccard similarity.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its connected component), ``n_links`` (the number of other rows it matches), the ``digest``
    of its text, and ``is_first`` (whether it ranks first in its component by id, then digest).

    Full texts are compared, with ASCII letters lowercased. A text shorter than ``shingle_words`` is
    a single shingle, and null or blank text matches nothing. Every row is a separate document, even
    if its id is null or duplicated. Null ids sort last. ``class_limits`` and ``block_shingles``
    affect only how the work is partitioned, not the result.
    """
    if not 0 < threshold_pct <= 100:
        raise ValueError("the similarity must be over 0 and at most 100 percent")
    text = sanitize_text(text_col)
    digest = _digest(text_col).alias("digest")
    doc_digests = materialize_and_clean_shuffle(
        docs.select(
            col(id_col).alias("doc_id"), digest, octet_length(text).alias("bytes")
        )
    )
    hot_digests = detect_hot_keys(doc_digests, ["digest"])
    total_bytes = doc_digests.agg(F.sum("bytes")).first()[0] or 0
    doc_texts = docs.select(digest, text.alias("text"))
    texts = materialize_and_clean_shuffle(
        find_shared_shingles(
            doc_texts, hot_digests, total_bytes, shingle_words, threshold_pct
        )
    )
    sets = materialize_and_clean_shuffle(
        _build_signature_sets(texts, threshold_pct, class_limits)
    )
    links = _compute_links(sets, threshold_pct, block_shingles)

    edges = links.select(col("node").alias("source"), col("least").alias("target"))
    linked_nodes = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(edges), "node", "left")
        .join(sets.select("node", "digest"), "node")
    )
    n_links = when(col("size") > 0, zeroifnull("links") + col("copies") - 1).otherwise(
        0
    )
    text_stats = texts.join(linked_nodes, "digest", "left").select(
        "digest",
        col("size").alias("n_shingles"),
        coalesce(coalesce("component", "node").cast("string"), F.hex("digest")).alias(
            "group"
        ),
        n_links.alias("n_links"),
    )
    doc_stats = materialize_and_clean_shuffle(
        salted_join(doc_digests.drop("bytes"), text_stats, hot_digests)
    )
    release(doc_digests, texts, sets, links)

    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    first_key = when(col("n_shingles") > 0, col("first")).otherwise(sort_key)
    return with_group_totals(doc_stats, ["group"], first=F.min(sort_key)).select(
        "doc_id",
        "n_shingles",
        first_key["doc_id"].alias("component_id"),
        "n_links",
        "digest",
        (first_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold_pct: int = 75,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the first row of each `jaccard_join` component, with its columns unchanged.

    Rows with the same id and text are deduplicated. Otherwise, all null and blank texts are kept
    because they match nothing.
    """
    first_keys = materialize_and_clean_shuffle(
        jaccard_join(docs, threshold_pct, shingle_words, id_col, text_col)
        .filter("is_first")
        .groupBy(struct("doc_id", "digest").alias("key"))
        .agg((count("*") > 1).alias("repeated"))
    )
    join_key = struct(col(id_col).alias("doc_id"), _digest(text_col).alias("digest"))
    keyed = docs.select(join_key.alias("key"), struct("*").alias("row"))
    if not first_keys.filter("repeated").isEmpty():
        keyed = keyed.groupBy("key").agg(min_by("row", to_json("row")).alias("row"))
    return keyed.join(first_keys, "key", "left_semi").select("row.*")


def jaccard_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and link count."""
    joined = jaccard_join(Corpus(spark, data_dir).documents)
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")
