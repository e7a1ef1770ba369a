"""Detect PII with regex patterns and a semi-Markov conditional random field (CRF).

The patterns produce the base spans. The CRF scores whole candidate segments by their shape, words
and context, and adds what the patterns miss: names, addresses, birth dates, account and identity
numbers, secrets, and contact details in other formats.

Null text is treated as empty. Every row produces a result regardless of its id, and other columns
are ignored. Tagging runs in a single pass over the full texts, without a shuffle.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, xxhash64

from beatledger.functions.numbers import uniform
from beatledger.llm.pii_examples import generate_examples
from beatledger.llm.pii_features import (
    NUM_FEATURES,
    MAX_ENTITY_TOKENS,
    extract_batch_features,
    extract_segment_features,
)
from beatledger.llm.pii_patterns import BASE_KINDS, Span, base_spans
from beatledger.llm.semi_crf import (
    Example,
    Planes,
    Segment,
    SemiCrf,
    fit_semi_crf,
    stack_planes,
)
from beatledger.llm.steps import text_or_empty
from beatledger.llm.tasks import (
    Batches,
    rows_to_batch,
    split_batches_by_size,
    map_batches,
)

_WINDOW_CHARS = 20_000
_OVERLAP_CHARS = 1_000
_EXAMPLES_PER_BATCH = 64
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_ANNOTATED_SCHEMA = pa.schema([("text", pa.string()), ("spans", _SPANS_TYPE)])
_DETECTION_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("base_spans", _SPANS_TYPE), ("spans", _SPANS_TYPE)]
)


class _Window(NamedTuple):
    """A `passage` starting at `offset` in the text with index `number`.

    `middle` is the window's character range in that text, excluding the overlap.
    """

    number: int
    passage: str
    offset: int
    middle: range


class Tagger(NamedTuple):
    """A PII tagger backed by a fitted CRF (`field`), whose labels from 1 onwards map to `kinds`."""

    kinds: tuple[str, ...]
    field: SemiCrf

    def tag(self, text: str) -> Iterator[Span]:
        """Return the entity spans in the highest-scoring segmentation of `text`, in text order."""
        return iter(self.tag_all([text])[0])

    def tag_all(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entity spans for each of `texts`, in text order.

        Long texts are decoded in overlapping windows. To avoid duplicates, each window only
        reports entities that start in its `middle` range.
        """
        spans_by_text = [[] for _ in texts]
        for windows in _batch_windows(texts):
            for window, span in self._decode(windows):
                if span.start in window.middle:
                    spans_by_text[window.number].append(span)
        return spans_by_text

    def _decode(self, windows: Sequence[_Window]) -> Iterator[tuple[_Window, Span]]:
        token_offsets, window_slices, planes = extract_batch_features(
            [window.passage for window in windows]
        )
        window_indices, remaining_tokens = np.zeros((2, planes[0].shape[1]), np.int64)
        for i, window_slice in enumerate(window_slices):
            window_indices[window_slice], remaining_tokens[window_slice] = i, np.arange(
                len(token_offsets[i]), 0, -1
            )
        for start, length, label in self.field.entities(planes, remaining_tokens):
            i = window_indices[start]
            window, token_index = windows[i], start - window_slices[i].start
            entity_offsets = (
                token_offsets[i][token_index : token_index + length] + window.offset
            )
            yield window, Span(
                self.kinds[label - 1],
                int(entity_offsets[0, 0]),
                int(entity_offsets[-1, 1]),
            )


def bootstrap_examples(
    docs: DataFrame, sample_size: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate short annotated examples (`text`, `spans`) from about `sample_size` documents.

    This is a substitute for human annotation. Smaller corpora are oversampled.
    """
    samples_per_doc = sample_size / max(docs.count(), 1)
    doc_hash = xxhash64("doc_id", "text")
    sample_count = floor(uniform(doc_hash, seed) + samples_per_doc).alias("draws")

    def generate_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text"):
            examples = [
                example
                for text, doc_seed, count in zip(*batch.to_pydict().values())
                for sample_index in range(count)
                for example in generate_examples(text, doc_seed + seed + sample_index)
            ]
            yield rows_to_batch(examples, _ANNOTATED_SCHEMA)

    docs_with_counts = docs.select(
        text_or_empty().alias("text"), doc_hash.alias("lot"), sample_count
    )
    return map_batches(
        docs_with_counts.filter("draws > 0"), generate_batches, _ANNOTATED_SCHEMA
    )


def fit_tagger(
    annotated: DataFrame, max_examples: int = 10_000, epochs: int = 3
) -> Tagger:
    """Fit a tagger on a sample of up to `max_examples` short passages (`text`, `spans`).

    Each span has `kind`, `start` and `end`. Spans that overlap an earlier span, are not aligned to
    token boundaries or exceed the maximum entity length are labelled as non-entities.
    """
    examples = annotated.select(text_or_empty().alias("text"), "spans")
    rows = examples.orderBy(xxhash64("text", "spans")).take(max_examples)
    labelled = [
        (text, [Span(s.kind, s.start, s.end) for s in spans or ()])
        for text, spans in rows
    ]
    extra_kinds = {span.kind for _, spans in labelled for span in spans}.difference(
        BASE_KINDS
    )
    kinds = (*BASE_KINDS, *sorted(extra_kinds))
    labelled, sequences = [
        (text, spans) for text, spans in labelled if text.strip()
    ], []
    for batch_start in range(0, len(labelled), _EXAMPLES_PER_BATCH):
        texts, spans = zip(*labelled[batch_start : batch_start + _EXAMPLES_PER_BATCH])
        for (token_offsets, features), text_spans in zip(
            extract_segment_features(texts), spans
        ):
            sequences.append(
                _build_training_example(token_offsets, features, text_spans, kinds)
            )
    crf = fit_semi_crf(sequences, NUM_FEATURES, len(kinds) + 1, epochs)
    return Tagger(kinds, SemiCrf(crf.weights.astype(np.float32), crf.transitions))


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Detect PII in each document and return `doc_id`, `base_spans` and the combined `spans`.

    Base spans are always kept. The tagger's spans are added unless a base span already covers them.
    Both lists are sorted by kind, in the tagger's order, and then by start offset.
    """
    # The model has a fixed size, determined by the number of hash buckets and entity kinds.
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def tag_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text"):
            doc_ids, texts = batch.to_pydict().values()
            rows = zip(doc_ids, _detect_spans(texts, broadcast_tagger.value))
            yield rows_to_batch(
                ((doc_id, *spans) for doc_id, spans in rows), _DETECTION_SCHEMA
            )

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return map_batches(texts, tag_batches, _DETECTION_SCHEMA)


def _batch_windows(texts: Sequence[str]) -> Iterator[list[_Window]]:
    """Split `texts` into overlapping windows, in batches of about `_WINDOW_CHARS` characters."""
    batch, batch_chars = [], 0
    for text_index, text in enumerate(texts):
        for start in range(0, len(text), _WINDOW_CHARS):
            offset = max(start - _OVERLAP_CHARS, 0)
            middle = range(start, start + _WINDOW_CHARS)
            batch.append(
                _Window(
                    text_index,
                    text[offset : middle.stop + _OVERLAP_CHARS],
                    offset,
                    middle,
                )
            )
            batch_chars += len(batch[-1].passage) + MAX_ENTITY_TOKENS
            if batch_chars >= _WINDOW_CHARS:
                yield batch
                batch, batch_chars = [], 0
    if batch:
        yield batch


def _detect_spans(
    texts: Sequence[str], tagger: Tagger
) -> Iterator[tuple[list[Span], list[Span]]]:
    for text, predicted in zip(texts, tagger.tag_all(texts)):
        base = base_spans(text)
        intervals = sorted((span.start, span.end) for span in base)
        running_max_end = [0, *accumulate((end for _, end in intervals), max)]
        added = [
            s
            for s in predicted
            if s.end > running_max_end[bisect_left(intervals, (s.start + 1,))]
        ]
        yield base, sorted(
            base + added, key=lambda s: (tagger.kinds.index(s.kind), s.start, s.end)
        )


def _build_training_example(
    token_offsets: np.ndarray,
    features: Planes,
    spans: Iterable[Span],
    kinds: tuple[str, ...],
) -> Example:
    span_by_start = {span.start: span for span in reversed(list(spans))}
    token_count_by_end = {end: i + 1 for i, (_, end) in enumerate(token_offsets)}
    segments, token_index = [], 0
    while token_index < len(token_offsets):
        span = span_by_start.get(token_offsets[token_index][0])
        length = token_count_by_end.get(span.end, 0) - token_index if span else 0
        if 0 < length <= MAX_ENTITY_TOKENS:
            segments.append(Segment(token_index, length, kinds.index(span.kind) + 1))
        else:
            segments.append(Segment(token_index, 1, 0))
        token_index += segments[-1].length
    return Example(stack_planes(features).astype(np.int32), segments)
