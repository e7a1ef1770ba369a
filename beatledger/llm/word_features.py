"""Sparse bag-of-words features, with word prefixes as an approximation of stemming.

A word is a lower-cased run of ASCII letters, digits and non-ASCII characters. Each produces the
whole-word feature `word.` and, if it is long enough, the prefix features `wor`, `word` and so on.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beatledger.llm.ordinal import SparseRows

_STEM_LENGTHS = (3, 4, 5, 6, 7)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def extract_features(texts: pa.Array) -> tuple[pa.Array, SparseRows]:
    """Build a vocabulary from `texts` and return it with the document-term count matrix."""
    doc_indices, tokens = _tokenize(texts)
    feature_arrays = _extract_word_features(tokens.dictionary)
    vocabulary = pa.concat_arrays(feature_arrays).drop_null().unique()
    return vocabulary, _build_count_matrix(
        doc_indices, tokens, feature_arrays, vocabulary, len(texts)
    )


def count_features(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    """Count the occurrences of each `vocabulary` feature in each text, without truncation."""
    doc_indices, tokens = _tokenize(texts)
    return _build_count_matrix(
        doc_indices,
        tokens,
        _extract_word_features(tokens.dictionary),
        vocabulary,
        len(texts),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
    cleaned = pa.array(
        [text.translate(_PUNCTUATION_TO_SPACE) for text in encoded], pa.string()
    )
    tokens = pc.utf8_split_whitespace(cleaned)
    return (
        pc.list_parent_indices(tokens).to_numpy(),
        tokens.flatten().dictionary_encode(),
    )


def _extract_word_features(words: pa.Array) -> list[pa.Array]:
    """Return one array per feature type, aligned with `words` and null where a word is too short."""
    words = pc.utf8_lower(words)
    lengths = pc.utf8_length(words)
    stems = {
        length: pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS
    }
    features = {1: pc.binary_join_element_wise(words, ".", ""), **stems}
    return [
        pc.if_else(pc.greater_equal(lengths, min_len), features[min_len], None)
        for min_len in features
    ]


def _build_count_matrix(
    doc_indices: np.ndarray,
    tokens: pa.DictionaryArray,
    feature_arrays: list[pa.Array],
    vocabulary: pa.Array,
    num_docs: int,
) -> SparseRows:
    columns = (
        pc.index_in(pa.concat_arrays(feature_arrays), vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    columns = columns.reshape(len(feature_arrays), -1)
    token_ids = tokens.indices.to_numpy()
    in_vocabulary = (columns >= 0).any(axis=0)[token_ids]
    feature_ids = columns[:, token_ids[in_vocabulary]]
    flat_indices = (doc_indices[in_vocabulary] * len(vocabulary) + feature_ids)[
        feature_ids >= 0
    ]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return SparseRows(
        *np.divmod(flat_indices, len(vocabulary)), counts, (num_docs, len(vocabulary))
    )
