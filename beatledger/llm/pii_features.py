"""Tokenise text and extract span-level features for scoring candidate PII segments.

Every span of up to `MAX_ENTITY_TOKENS` consecutive tokens is a candidate, regardless of position.
"""

import re
import struct
import sys
from collections.abc import Callable, Sequence
from functools import cache, lru_cache
from itertools import accumulate, pairwise

import numpy as np
from xxhash import xxh3_64_intdigest

from beatledger.llm import pii_words
from beatledger.llm.pii_patterns import base_spans, extract_digits
from beatledger.llm.semi_crf import Index, Plane, Planes, gather_at_starts, gather_plane

NUM_FEATURES = 1 << 17
MAX_ENTITY_TOKENS = 9

_SIGN, _SPACE, _WORD, _JOINER = range(4)
_TOKEN_ATTRS_STRUCT = struct.Struct("6Q")
_WORD_CLASSES = {
    word.lower(): name
    for name, words in (
        ("family", pii_words.FAMILY_NAMES),
        ("given", pii_words.GIVEN_NAMES),
        ("month", pii_words.MONTHS),
        ("street", pii_words.STREET_SUFFIXES),
        ("title", pii_words.TITLES),
        ("at", ("at",)),
        ("dot", ("dot",)),
    )
    for word in words
}
_CUES = {
    word.lower(): kind for kind, words in pii_words.CUE_WORDS.items() for word in words
}
_LISTED_WORDS = {*_WORD_CLASSES, *_CUES}


def extract_segment_features(
    passages: Sequence[str],
) -> list[tuple[np.ndarray, list[np.ndarray]]]:
    """Return each passage's token offsets and the hashed features of its candidate spans."""
    token_offsets, passage_slices, planes = extract_batch_features(passages)
    planes = list(gather_at_starts(planes, np.arange(planes[0].shape[1])))
    return [
        (offsets, [plane[:, cols] for plane in planes])
        for offsets, cols in zip(token_offsets, passage_slices)
    ]


def extract_batch_features(
    passages: Sequence[str],
) -> tuple[list[np.ndarray], list[slice], Planes]:
    """Return per-passage token offsets, per-passage plane slices and the batch's feature planes.

    Passages are hashed together, separated by padding so that no feature spans two passages.
    """
    padding = [""] * MAX_ENTITY_TOKENS
    tokens = [*padding]
    token_offsets = []
    passage_slices = []
    for passage_tokens, passage_token_offsets in tokenize(passages):
        token_offsets.append(passage_token_offsets)
        start = len(tokens) - len(padding)
        passage_slices.append(slice(start, start + len(token_offsets[-1])))
        tokens += passage_tokens + padding
    pattern_features = np.full(
        (MAX_ENTITY_TOKENS, len(tokens) - len(padding)), _pattern_feature(None)
    )
    for passage, offsets, passage_slice in zip(passages, token_offsets, passage_slices):
        _mark_pattern_kinds(pattern_features[:, passage_slice], passage, offsets)
    return (
        token_offsets,
        passage_slices,
        _compute_span_features(tokens + padding, pattern_features),
    )


def tokenize(passages: Sequence[str]) -> list[tuple[list[str], np.ndarray]]:
    """Return each passage's tokens and their start and end offsets.

    A token is either a run of word characters, optionally joined to further runs by single
    characters from `-.@+%/'`, or any other single non-whitespace character.
    """
    code_points = np.frombuffer(
        " ".join(["", *passages, ""]).encode("utf-32-le"), "<u4"
    )
    roles = _character_roles().take(code_points, mode="wrap")
    in_word = roles == _WORD
    non_space = roles != _SPACE
    in_word[1:-1] |= (roles[1:-1] == _JOINER) & in_word[:-2] & in_word[2:]
    is_boundary = ~(in_word[:-1] & in_word[1:])
    is_start = is_boundary & non_space[1:]
    is_end = is_boundary & non_space[:-1]
    delimited = np.insert(code_points, np.flatnonzero(is_start & is_end) + 1, ord(" "))
    tokens = delimited.tobytes().decode("utf-32-le").split()
    token_offsets = np.column_stack([np.flatnonzero(is_start), np.flatnonzero(is_end)])
    passage_offsets = list(
        accumulate((len(passage) + 1 for passage in passages), initial=0)
    )
    passage_slices = (
        slice(*bounds)
        for bounds in pairwise(token_offsets[:, 0].searchsorted(passage_offsets))
    )
    return [
        (tokens[s], token_offsets[s] - offset)
        for s, offset in zip(passage_slices, passage_offsets)
    ]


@cache
def _character_roles() -> np.ndarray:
    """Build a lookup table mapping each code point to its role in `tokenize`."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    roles = np.full(len(code_points), _SIGN, np.uint8)
    for role, pattern in ((_SPACE, r"\s+"), (_WORD, r"\w+"), (_JOINER, "[-.@+%/']")):
        for match in re.finditer(pattern, characters):
            roles[match.start() : match.end()] = role
    return roles


def _compute_span_features(tokens: list[str], pattern_features: np.ndarray) -> Planes:
    """Compute features for every candidate span of `tokens`, which must be padded at both ends.

    Features that need a separate hash for each span are evaluated lazily.
    """
    packed_attrs = b"".join(map(_TOKEN_ATTRS_CACHE.__getitem__, tokens))
    token_attrs = np.frombuffer(packed_attrs, np.uint64).reshape(len(tokens), -1)
    word, shape, coarse_shape, cue, num_digits, num_chars = token_attrs.T.copy()
    num_starts = len(tokens) - 2 * MAX_ENTITY_TOKENS

    def at_start(values: np.ndarray, shift: int = 0) -> np.ndarray:
        return values[MAX_ENTITY_TOKENS + shift :][None, :num_starts]

    def at_end(values: np.ndarray, shift: int = 0) -> np.ndarray:
        shifted = values[MAX_ENTITY_TOKENS + shift :]
        return np.ndarray(
            pattern_features.shape, shifted.dtype, shifted, strides=shifted.strides * 2
        )

    def bucket_span_sums(
        counts: np.ndarray, bucket_width: int, max_bucket: int
    ) -> Plane:
        prefix_sums = counts.cumsum(dtype=np.int64)
        before = at_start(prefix_sums, -1)
        after = at_end(prefix_sums)
        return lambda row, col: np.minimum(
            (after[row, col] - before[0, col]) // bucket_width, max_bucket
        )

    def make_lazy_plane(
        hash_fn: Callable[..., np.ndarray], number: int, *traits: Plane
    ) -> Plane:
        return lambda row, col: hash_fn(
            number, *(gather_plane(trait, row, col) for trait in traits)
        )

    length = np.arange(1, MAX_ENTITY_TOKENS + 1, dtype=np.uint64)[:, None]
    span_shape = _cumsum_in_place(_mix64_in_place(at_end(shape) + length))
    span_coarse_shape = _cumsum_in_place(_mix64_in_place(at_end(coarse_shape) + length))
    digit_count = bucket_span_sums(num_digits, bucket_width=1, max_bucket=20)
    span_size = bucket_span_sums(num_chars, bucket_width=4, max_bucket=12)
    preceding_cue = at_start(cue, -4)
    for shift in (-3, -2, -1):
        preceding_cue = np.where(
            at_start(cue, shift) == _hash(""), preceding_cue, at_start(cue, shift)
        )
    mismatch_feature, match_feature = (
        _hash_feature(1, np.full_like(length, same), length > 1) for same in (0, 1)
    )
    return (
        np.broadcast_to(_hash_feature(0, length), pattern_features.shape),
        np.where(at_start(word) == at_end(word), match_feature, mismatch_feature),
        _hash_feature(2, preceding_cue, at_start(coarse_shape)),
        make_lazy_plane(_hash_feature, 3, preceding_cue, span_coarse_shape),
        make_lazy_plane(_hash_feature, 4, span_shape),
        make_lazy_plane(_hash_feature, 5, span_coarse_shape),
        pattern_features,
        make_lazy_plane(_hash_count_feature, 7, digit_count, at_start(coarse_shape)),
        make_lazy_plane(
            _hash_count_feature,
            8,
            span_size,
            at_start(coarse_shape),
            at_end(coarse_shape),
        ),
        _hash_feature(9, at_start(shape), at_start(coarse_shape, -1)),
        at_end(_hash_feature(10, shape[:-1], coarse_shape[1:])),
        _hash_feature(11, at_start(word)),
        at_end(_hash_feature(12, word)),
        _hash_feature(13, at_start(word, -1)),
        _hash_feature(14, at_start(word, -2)),
        _hash_feature(15, at_start(word, -3)),
        _hash_feature(16, at_start(word, -1), at_start(word, -2)),
        make_lazy_plane(_hash_feature, 17, at_start(word, -1), span_coarse_shape),
        at_end(_hash_feature(18, word), 1),
    )


def _hash_feature(number: int, *traits: np.ndarray) -> np.ndarray:
    return _mix_in(np.uint64(number << 32), traits)


def _hash_count_feature(
    number: int, counts: np.ndarray, *traits: np.ndarray
) -> np.ndarray:
    """Compute `_hash_feature` with a small count as the first attribute, mixing each count once."""
    mixed = _mix64_in_place(
        np.arange(counts.max(initial=0) + 1, dtype=np.uint64) + (number << 32)
    )
    return _mix_in(mixed.take(counts, mode="wrap"), traits)


@cache
def _pattern_feature(kind: str | None) -> np.int64:
    return _hash_feature(6, np.array([_hash(kind) if kind else 0], np.uint64))[0]


def _mix_in(mixed: np.ndarray, traits: Sequence[np.ndarray]) -> np.ndarray:
    """Hash `traits` into int64 feature indices, which NumPy can index with without a cast."""
    for trait in traits:
        mixed = _mix64_in_place(mixed + trait)
    mixed &= NUM_FEATURES - 1
    return mixed.view(np.int64)


def _mix64_in_place(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit `values` in place using the SplitMix64 constants."""
    shifted = values >> 30
    values ^= shifted
    values *= 0xBF58476D1CE4E5B9
    values ^= np.right_shift(values, 27, out=shifted)
    values *= 0x94D049BB133111EB
    values ^= np.right_shift(values, 31, out=shifted)
    return values


def _cumsum_in_place(rows: np.ndarray) -> np.ndarray:
    """Compute `rows.cumsum(axis=0)` in place. NumPy is several times slower on a few long rows."""
    for previous_row, row in zip(rows, rows[1:]):
        row += previous_row
    return rows


def _mark_pattern_kinds(
    pattern_features: np.ndarray, passage: str, token_offsets: np.ndarray
) -> None:
    """Set the entity-kind feature of each token-aligned base span, indexed by length and start."""
    starts, ends = token_offsets.T.copy()
    for kind, start, end in base_spans(passage):
        first = starts.searchsorted(start)
        last = ends.searchsorted(end)
        if first <= last and starts[first] == start and ends[last] == end:
            pattern_features[last - first : last - first + 1, first] = _pattern_feature(
                kind
            )


def _encode_token_attrs(token: str) -> bytes:
    """Pack a token's word, shape, coarse shape and cue hashes, then its digit count and length."""
    word = token.lower()
    if token.isalpha() and token.islower() and word not in _LISTED_WORDS:
        return _TOKEN_ATTRS_STRUCT.pack(
            _hash(word), *_PLAIN_SHAPE_HASHES, 0, len(token)
        )
    hash_shape = _hash_token_shape_cached if len(token) < 64 else _hash_token_shape
    hashes = hash_shape(
        token.translate(_CHARACTER_CLASSES),
        _WORD_CLASSES.get(word, ""),
        _CUES.get(word, ""),
    )
    num_digits = 0 if token.isalpha() else len(extract_digits(token))
    return _TOKEN_ATTRS_STRUCT.pack(_hash(word), *hashes, num_digits, len(token))


def _hash_token_shape(classes: str, word_class: str, cue: str) -> tuple[int, int, int]:
    shape = re.sub(r"([Aa])\1+", r"\1", classes) + word_class
    coarse_shape = re.sub(r"(.)\1+", r"\1", classes)
    if len(coarse_shape) > 8 or (coarse_shape.isalnum() and len(coarse_shape) > 2):
        coarse_shape = "mixed " + "".join(sorted(set(coarse_shape)))
    return _hash(shape), _hash(coarse_shape), _hash(cue)


class _CharacterClasses(dict):
    """A `str.translate` table that maps digits to 9 and letters to A or a, depending on case."""

    def __missing__(self, code_point: int) -> str:
        char = chr(code_point)
        char_class = (
            "9"
            if char.isdigit()
            else "A" if char.isupper() else "a" if char.isalpha() else char
        )
        return self.setdefault(code_point, char_class)


class _TokenAttrsCache(dict):
    """A cache for `_encode_token_attrs` that stores only short tokens and is cleared when full."""

    def __missing__(self, token: str) -> bytes:
        if len(self) >= 1 << 17:
            self.clear()
        return (
            self.setdefault(token, _encode_token_attrs(token))
            if len(token) < 64
            else _encode_token_attrs(token)
        )


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode())


_CHARACTER_CLASSES = _CharacterClasses()
_TOKEN_ATTRS_CACHE = _TokenAttrsCache()
_PLAIN_SHAPE_HASHES = _hash_token_shape("a", "", "")
_hash_token_shape_cached = lru_cache(maxsize=1 << 12)(_hash_token_shape)
