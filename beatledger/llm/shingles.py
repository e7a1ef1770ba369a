"""Word shingle hashing, and pairwise intersection sizes for a bounded group of shingle sets."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_MATRIX_COLUMNS = 2048


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_shingles(text: bytes | None, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the word shingles in UTF-8 `text`.

    Words are split on ASCII whitespace, and A-Z are lowercased. A shingle has `shingle_words`
    words. A shorter text yields a single shingle, and a text without words yields none.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    num_shingles = max(len(words) - shingle_words + 1, 1)
    shingles = hashes[:num_shingles]
    for offset in range(1, min(shingle_words, len(words))):
        shingles = (
            shingles * np.uint64(0x9E3779B97F4A7C15)
            + hashes[offset : offset + num_shingles]
        )
    shingles = np.sort(mix64(shingles))
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def compute_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a matrix with the intersection size of sets i and j at [i, j], for i < j.

    Common elements are counted by matrix multiplication and rare ones by scanning their posting
    lists, which is fast for both near-duplicate and unrelated sets.
    """
    num_sets = len(sets)
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    elements = elements[order]
    set_ids = np.repeat(np.arange(num_sets), [len(members) for members in sets])[order]
    element_ids = np.cumsum(np.concatenate(([False], elements[1:] != elements[:-1])))
    is_common = np.bincount(element_ids)[element_ids] > max(4, num_sets // 32)
    counts = np.zeros((num_sets, num_sets), np.int64)

    rare_ids = element_ids[~is_common]
    rare_set_ids = set_ids[~is_common]
    indices, offset = np.arange(len(rare_ids) - 1), 1
    while len(indices := indices[rare_ids[indices] == rare_ids[indices + offset]]):
        np.add.at(
            counts.ravel(),
            rare_set_ids[indices] * num_sets + rare_set_ids[indices + offset],
            1,
        )
        offset += 1
        indices = indices[indices + offset < len(rare_ids)]

    if is_common.any():
        columns = np.unique(element_ids[is_common], return_inverse=True)[1]
        rows = set_ids[is_common]
        for first_col in range(0, columns[-1] + 1, _MATRIX_COLUMNS):
            start, end = np.searchsorted(
                columns, [first_col, first_col + _MATRIX_COLUMNS]
            )
            incidence = np.zeros(
                (num_sets, columns[end - 1] - first_col + 1), np.float32
            )
            incidence[rows[start:end], columns[start:end] - first_col] = 1
            counts += (incidence @ incidence.T).astype(np.int64)
    return np.triu(counts, 1)
