"""A semi-Markov conditional random field, which labels whole segments instead of single tokens.

See Sarawagi and Cohen, "Semi-Markov conditional random fields for information extraction", 2004.
A sequence is given as an array of hashed features: `features[start, length - 1]` holds those of
one candidate segment. Label 0 means "outside", and its segments are one token long.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A plane holds one feature as `plane[length - 1, start]`, in a single row if length-independent.
# An expensive feature can be a lazy plane: a function of the same two indices, called on demand.
Index = np.ndarray | slice | int
Plane = np.ndarray | Callable[[Index, Index], np.ndarray]
Planes = Sequence[Plane]

_LOG_ZERO = -1e9
# Well above the single-precision rounding error in the sum of a segment's weights.
_ROUNDING_TOLERANCE = 1e-2


class Segment(NamedTuple):
    """A labelled span of `length` tokens beginning at `start`."""

    start: int
    length: int
    label: int


class Example(NamedTuple):
    """A sequence's `features`, and the `segments` that cover it from left to right."""

    features: np.ndarray
    segments: list[Segment]


@dataclass(frozen=True)
class SemiCrf:
    """A semi-CRF with segment `weights[feature, label]` and `transitions[label, next label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the score of each candidate segment under each label."""
        return self._scores(np.moveaxis(features, -1, 0))

    def _scores(self, feature_arrays: Iterable[np.ndarray]) -> np.ndarray:
        scores = sum(self.weights.take(feature, axis=0) for feature in feature_arrays)
        scores[..., 1:, 0] = _LOG_ZERO
        return scores

    def decode(self, features: np.ndarray) -> list[Segment]:
        """Return the best segmentation, with boundaries and labels chosen jointly."""
        return self._best_path(self.scores(features), closing=0)

    def entities(
        self, planes: Planes, remaining: np.ndarray | None = None
    ) -> list[Segment]:
        """Return the same entity segments as `decode`, much faster when entities are sparse.

        A token that no viable segment covers is labelled outside in the best segmentation, so the
        spans between such tokens can be decoded independently.

        The planes may hold several sequences separated by gaps. `remaining[start]` is then the
        number of tokens from `start` to the end of its sequence, or 0 in a gap.
        """
        _, num_tokens = _shape(planes)
        if remaining is None:
            remaining = np.arange(num_tokens, 0, -1)
        starts, lengths = self._viable(planes, remaining)
        if not len(starts):
            return []
        start_counts, end_counts = (
            np.bincount(pos, minlength=num_tokens + 1)
            for pos in (starts, starts + lengths)
        )
        covered = (start_counts - end_counts).cumsum() > 0
        boundaries = np.flatnonzero(np.diff(covered, prepend=False))
        scores = self._scores(
            plane.T for plane in gather_at_starts(planes, np.flatnonzero(covered))
        )
        entities = []
        for offset, end in boundaries.reshape(-1, 2).tolist():
            span_scores = scores[: end - offset]
            scores = scores[end - offset :]
            path = self._best_path(
                span_scores, self.transitions[:, 0] if remaining[end - 1] > 1 else 0
            )
            entities += [
                Segment(offset + start, n, label) for start, n, label in path if label
            ]
        return entities

    def _viable(
        self, planes: Planes, remaining: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of segments that could be entities on the best path.

        A segment is pruned if labelling its tokens outside scores higher, regardless of its label
        and neighbours. Candidates are filtered by an upper bound first, then by their exact score.
        """
        max_length, num_tokens = _shape(planes)
        outside_weights, _, transition_gain = self._bounds
        outside_transition = self.transitions[0, 0]
        token_features = np.array(
            [gather_plane(plane, 0, slice(None)) for plane in planes]
        )
        outside_scores = _take_unchecked(outside_weights, token_features).sum(axis=0)
        prefix_sums = np.concatenate(
            [
                [0],
                (outside_scores + outside_transition).cumsum(),
                np.full(max_length, np.inf),
            ]
        )
        end_sums = sliding_window_view(prefix_sums, num_tokens)[1 : max_length + 1]
        thresholds = end_sums - (
            prefix_sums[:num_tokens] + outside_transition + _ROUNDING_TOLERANCE
        )
        thresholds[np.arange(max_length)[:, None] >= remaining] = np.inf
        length_idx, starts = self._within_reach(planes, token_features, thresholds)
        if not len(starts):
            return starts, length_idx
        scores = sum(
            self.weights.take(gather_plane(plane, length_idx, starts), axis=0)
            for plane in planes
        )
        is_viable = (scores[:, 1:] + transition_gain).max(axis=1) >= thresholds[
            length_idx, starts
        ]
        return starts[is_viable], length_idx[is_viable] + 1

    def _within_reach(
        self, planes: Planes, token_features: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of segments whose upper-bound entity score reaches `thresholds`.

        A lazy feature is bounded by the model's maximum entity weight, and is evaluated only for
        segments not yet pruned. `token_features` are the features of one-token segments.
        """
        _, max_entity_weights, transition_gain = self._bounds
        max_weight = max_entity_weights.max()
        lazy_indices = [i for i, plane in enumerate(planes) if callable(plane)]
        eager_planes = sorted(
            (plane for plane in planes if not callable(plane)), key=len
        )
        deficit = thresholds - sum(
            _take_unchecked(max_entity_weights, plane) for plane in eager_planes
        )
        deficit -= transition_gain.max()
        keep = deficit <= len(lazy_indices) * max_weight
        keep[0] = deficit[0] <= _take_unchecked(
            max_entity_weights, token_features[lazy_indices]
        ).sum(axis=0)
        length_idx, starts = np.divmod(np.flatnonzero(keep), keep.shape[1])
        deficit = deficit[length_idx, starts]
        while lazy_indices and len(starts):
            deficit -= _take_unchecked(
                max_entity_weights, planes[lazy_indices.pop()](length_idx, starts)
            )
            keep = np.flatnonzero(deficit <= len(lazy_indices) * max_weight)
            length_idx = length_idx[keep]
            starts = starts[keep]
            deficit = deficit[keep]
        return length_idx, starts

    @cached_property
    def _bounds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Outside and maximum entity weights per feature, and transition gain per entity label.

        The gain is an upper bound on a segment's entry and exit transitions relative to outside.
        """
        entry_gain = (self.transitions[:, 1:] - self.transitions[:, :1]).max(axis=0)
        exit_gain = (self.transitions[1:] - self.transitions[0]).max(axis=1, initial=0)
        return (
            self.weights[:, 0].copy(),
            self.weights[:, 1:].max(axis=1),
            entry_gain + exit_gain,
        )

    def _best_path(
        self, scores: np.ndarray, closing: np.ndarray | float
    ) -> list[Segment]:
        """Run Viterbi decoding, adding `closing[label]` to the score for the final label."""
        num_tokens, max_length, num_labels = scores.shape
        # For each position and label, the best score of a segment that ends there, and its start.
        best = np.full((num_tokens + max_length, num_labels), -np.inf)
        backpointers = np.zeros(best.shape, np.int64)
        best[0, 0] = 0
        for start in range(num_tokens):
            ends = slice(start + 1, start + 1 + max_length)
            candidates = (best[start, :, None] + self.transitions).max(axis=0) + scores[
                start
            ]
            backpointers[ends][candidates > best[ends]] = start
            np.maximum(best[ends], candidates, out=best[ends])

        segments = []
        end = num_tokens
        label = int((best[num_tokens] + closing).argmax())
        while end:
            start = int(backpointers[end, label])
            segments.append(Segment(start, end - start, label))
            end = start
            label = int((best[start] + self.transitions[:, label]).argmax())
        return segments[::-1]

    def marginals(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return labelled segment marginals and expected transition counts for a padded batch."""
        scores = self.scores(features)
        batch_size, num_tokens, max_length, num_labels = scores.shape
        alpha, beta = np.full(
            (2, batch_size, num_tokens + max_length, num_labels), _LOG_ZERO
        )
        alpha[:, 0, 0] = beta[np.arange(batch_size), lengths] = 0
        entry_scores = np.empty((batch_size, num_tokens, num_labels))
        for start in range(num_tokens):
            ends = np.s_[:, start + 1 : start + 1 + max_length]
            entry_scores[:, start] = _logsumexp(
                alpha[:, start, :, None] + self.transitions, axis=1
            )
            alpha[ends] = np.logaddexp(
                alpha[ends], entry_scores[:, start, None] + scores[:, start]
            )
        log_z = _logsumexp(alpha[np.arange(batch_size), lengths], axis=1)[:, None, None]

        segment_probs = np.empty(scores.shape)
        transition_counts = np.zeros((num_labels, num_labels))
        for start in reversed(range(num_tokens)):
            suffix_scores = (
                scores[:, start] + beta[:, start + 1 : start + 1 + max_length]
            )
            segment_probs[:, start] = np.exp(
                entry_scores[:, start, None] + suffix_scores - log_z
            )
            transition_scores = (
                self.transitions + _logsumexp(suffix_scores, axis=1)[:, None]
            )
            transition_counts += np.exp(
                alpha[:, start, :, None] + transition_scores - log_z
            ).sum(axis=0)
            beta[:, start] = np.logaddexp(
                beta[:, start], _logsumexp(transition_scores, axis=2)
            )
        return segment_probs, transition_counts


def gather_plane(plane: Plane, length_idx: Index, starts: Index) -> np.ndarray:
    """Return the values of `plane` for the segments of length `length_idx + 1` at `starts`."""
    if callable(plane):
        return plane(length_idx, starts)
    return plane[length_idx if len(plane) > 1 else 0, starts]


def gather_at_starts(planes: Planes, starts: np.ndarray) -> Iterator[np.ndarray]:
    """Restrict each plane to the segments that begin at `starts`, evaluating lazy planes."""
    length_idx = np.arange(_shape(planes)[0])[:, None]
    return (
        plane(length_idx, starts) if callable(plane) else plane[:, starts]
        for plane in planes
    )


def stack_planes(planes: Sequence[np.ndarray]) -> np.ndarray:
    """Stack evaluated `planes` into a single feature array."""
    return np.stack([plane.T for plane in np.broadcast_arrays(*planes)], axis=-1)


def fit_semi_crf(
    examples: Sequence[Example],
    num_features: int,
    num_labels: int,
    epochs: int = 3,
    batch_size: int = 24,
    learning_rate: float = 0.4,
    seed: int = 0,
) -> SemiCrf:
    """Maximize the conditional likelihood with AdaGrad, using `num_features` hash buckets."""
    model = SemiCrf(
        np.zeros((num_features, num_labels)), np.zeros((num_labels, num_labels))
    )
    params = model.weights, model.transitions
    accumulators = [np.full_like(param, 1e-2) for param in params]
    by_length = sorted(examples, key=lambda example: len(example.features))
    offsets = range(0, len(examples), batch_size)
    batches = [by_length[offset : offset + batch_size] for offset in offsets]
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for batch_idx in rng.permutation(len(batches)):
            active_features, *gradients = _compute_gradient(model, batches[batch_idx])
            for param, sum_squares, rows, gradient in zip(
                params, accumulators, (active_features, ...), gradients
            ):
                sum_squares[rows] += gradient**2
                param[rows] -= learning_rate * gradient / np.sqrt(sum_squares[rows])
    return model


def _compute_gradient(
    model: SemiCrf, batch: Sequence[Example]
) -> tuple[np.ndarray, ...]:
    """Return the active features, and expected minus observed feature and transition counts."""
    lengths = np.array([len(example.features) for example in batch])
    padded = np.zeros(
        (len(batch), lengths.max(), *batch[0].features.shape[1:]), np.int64
    )
    for row, example in zip(padded, batch):
        row[: len(example.features)] = example.features
    segment_grad, transition_grad = model.marginals(padded, lengths)
    for row, example in zip(segment_grad, batch):
        prev_label = 0
        for start, length, label in example.segments:
            row[start, length - 1, label] -= 1
            transition_grad[prev_label, label] -= 1
            prev_label = label

    is_active = np.abs(segment_grad).max(axis=-1) > 1e-6
    active_features, rows = np.unique(padded[is_active], return_inverse=True)
    weight_grad = np.zeros((len(active_features), segment_grad.shape[-1]))
    np.add.at(
        weight_grad,
        rows.reshape(-1, padded.shape[-1]),
        segment_grad[is_active][:, None],
    )
    return active_features, weight_grad, transition_grad


def _shape(planes: Planes) -> tuple[int, int]:
    """Return the maximum segment length and the number of start positions."""
    return max(plane.shape for plane in planes if not callable(plane))


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values[indices]` for in-range indices; bounds checking would double the time."""
    return values.take(indices, mode="wrap")


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_value = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - max_value).sum(axis=axis)) + max_value.squeeze(axis)
