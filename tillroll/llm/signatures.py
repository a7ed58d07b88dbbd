"""Prefix signatures from token combinations, for an exact Jaccard similarity join.

Based on Wang et al., "Local Similarity Search for Unstructured Text", 2016. A set's tokens are
sorted by ascending frequency. Each rare token is its own signature. Frequent tokens are partitioned
into groups, and their signatures are pairs or triples within a group, which are far more selective.

A group of ``n`` tokens with combinations of size ``k`` has a coverage of ``n - k + 1``: the number
of tokens that must be removed to eliminate all its signatures. The prefix is extended until its
total coverage exceeds the number of tokens a similar set can be missing. Two similar sets are then
guaranteed to share a signature within the prefix that ends first.
"""

from collections import defaultdict
from itertools import combinations

import numpy as np

# Maximum document frequency for single-token and pair signatures. More frequent tokens use triples.
CLASS_LIMITS = (16, 1024)

_TOKENS_PER_GROUP = 8


def _extended_prefix_signatures(
    tokens: list[int], classes: list[int], required_coverage: int, num_groups: int
) -> tuple[list[int], bool]:
    """Return the extended prefix's signatures and whether it reached the required coverage."""
    tokens_by_group = defaultdict(list)
    signatures = []
    for token, k in zip(tokens, classes):
        group_tokens = tokens_by_group[k, token % num_groups]
        if k == 1:
            signatures.append(token)
        else:
            signatures += [
                token + sum(others) for others in combinations(group_tokens, k - 1)
            ]
        group_tokens.append(token)
        required_coverage -= len(group_tokens) >= k
        if not required_coverage:
            break
    return signatures, not required_coverage


def prefix_signatures(
    tokens: np.ndarray,
    doc_frequencies: np.ndarray,
    set_size: int,
    threshold_percent: int,
    class_limits: tuple[int, ...] = CLASS_LIMITS,
) -> list[int]:
    """Return signatures such that any set at least ``threshold_percent`` similar shares one.

    ``tokens`` holds those of the set's ``set_size`` tokens that also occur in other sets, in global
    order. Tokens unique to this set sort first, so they only shorten the prefix.

    Larger sets use more groups, so the signature count grows linearly rather than quadratically.
    Two sets match using the smaller set's group count. A set of a few frequent tokens may run out
    of combinations, in which case it adds a single-token prefix to match other such sets.
    """
    min_overlap = -(-set_size * threshold_percent // 100)
    required_coverage = len(tokens) - min_overlap + 1
    if required_coverage <= 0:
        return []
    tokens = tokens.tolist()
    classes = (np.searchsorted(class_limits, doc_frequencies) + 1).tolist()
    signatures = set()
    for bits in range(min_overlap.bit_length(), set_size.bit_length() + 1):
        num_groups = max((1 << bits) // (2 * _TOKENS_PER_GROUP), 1)
        extended, is_covered = _extended_prefix_signatures(
            tokens, classes, required_coverage, num_groups
        )
        signatures.update(extended, () if is_covered else tokens[:required_coverage])
    return sorted({signature % (1 << 63) for signature in signatures})
