"""Vectorized suffix array construction with DC3 (difference cover {1, 2} modulo 3).

Follows Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006).
"""

import numpy as np


def _find_insertion_points(
    keys: np.ndarray, sample: np.ndarray, non_sample: np.ndarray
) -> np.ndarray:
    # Keys may be unsorted among suffixes that tie at the requested depth, so use a running maximum.
    return np.searchsorted(np.maximum.accumulate(keys[sample]), keys[non_sample])


def build_suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return the start offsets of all suffixes of ``symbols`` in lexicographic order.

    Symbols must be positive. If ``depth`` is given, the order of suffixes that share a prefix of
    that length is unspecified.
    """
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    depth = depth or n
    text = np.zeros(n + 4, np.int64)
    text[:n] = symbols
    base = max(int(text.max()), n) + 2
    pairs = text[:-1] * base + text[1:]
    if base**3 >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort and rank the triples at the sample positions. The mod-1 half of the reduced string always
    # ends with a padded triple, which stops suffix comparisons from running into the mod-2 half.
    n_mod1 = (n + 2) // 3
    sample = np.concatenate([np.arange(1, 3 * n_mod1, 3), np.arange(2, n, 3)])
    triples = (pairs[:-1] * base + text[2:])[sample]
    order = np.argsort(triples)
    is_new_triple = np.diff(triples[order], prepend=-1) != 0
    if depth > 3 and not is_new_triple.all():
        triple_ranks = np.empty_like(sample)
        triple_ranks[order] = np.cumsum(is_new_triple)
        order = build_suffix_array(triple_ranks, (depth + 2) // 3)
    sample = sample[order]

    # Merge in the non-sample suffixes, comparing by one or two symbols followed by a sample rank.
    rank = np.zeros_like(text)
    rank[sample] = np.arange(1, len(sample) + 1)
    mod1_keys = text[:-1] * base + rank[1:]
    mod2_keys = pairs[:-1] * base + rank[2:]
    non_sample = 3 * np.argsort(mod1_keys[:n:3])
    is_mod1 = order < n_mod1
    insertion_points = _find_insertion_points(
        mod1_keys, sample.compress(is_mod1), non_sample
    )
    insertion_points += _find_insertion_points(
        mod2_keys, sample.compress(~is_mod1), non_sample
    )
    return np.insert(sample, insertion_points, non_sample)[-n:]
