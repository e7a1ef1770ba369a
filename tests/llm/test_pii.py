"""Test PII patterns and the semi-CRF against brute force, and the tagger on held-out text.

All names, numbers, addresses and secrets in this file are synthetic test data.
"""

import cProfile
import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatledger.llm import pii_features, queries
from beatledger.llm.pii import bootstrap_examples, find_personal_data, fit_tagger
from beatledger.llm.pii_examples import generate_examples
from beatledger.llm.pii_features import extract_segment_features, tokenize
from beatledger.llm.pii_patterns import BASE_KINDS, base_spans
from beatledger.llm.semi_crf import Segment, SemiCrf, stack_planes
from beatledger.llm.tables import read_corpus_table
from tests.llm.corpora import query_corpus, documents, random_text


def expected_base_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value: str) -> bool:
        weighted = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, small_dir):
    return fit_tagger(
        bootstrap_examples(read_corpus_table(spark, small_dir, "documents"))
    )


FRAGMENTS = [
    *"a_@.+- (😀",
    "@b.c",
    "1",
    "0007",
    "256",
    "1.2.",
    "+4912345",
    "4111111111111111",
]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert base_spans(text) == expected_base_spans(text)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.text("aZ9_é漢²-.@+%/'(😀 \n\x00\x1c\xa0\u0301") | st.text(), max_size=4)
)
def test_tokenize_matches_reference_regex(passages):
    pattern = re.compile(r"\w+(?:[-.@+%/']\w+)*|\S")
    for passage, (tokens, offsets) in zip(passages, tokenize(passages), strict=True):
        assert tokens == pattern.findall(passage)
        assert offsets.tolist() == [
            list(match.span()) for match in pattern.finditer(passage)
        ]


def test_feature_hashes_stay_compatible_with_fitted_taggers():
    texts = [
        "Dr. Laura O'Quenby, née Straße, was born 14 March 1962 at 418 Quillon Avenue 😀",
        "",
        "mail a.b@c.example or +4912345678, card 4111 1111 1111 1111, ip 10.0.0.1",
        f"password={'x' * 70} 漢字 x² ǅa",
    ]
    digest = hashlib.sha256()
    for offsets, planes in extract_segment_features(texts):
        digest.update(
            offsets.astype("<i8").tobytes()
            + stack_planes(planes).astype("<i8").tobytes()
        )
    assert (
        digest.hexdigest()
        == "acd37583f0eadf43c3450c0b23af9541da830aa9c5462d395df1f3c5b8a7b530"
    )
    assert extract_segment_features([]) == []


def test_feature_extraction_avoids_per_token_calls_for_repeated_words():
    text = "one of the usual lines " * 2000
    with cProfile.Profile() as profile:
        [(offsets, _)] = extract_segment_features([text])
    assert len(offsets) == 10_000
    assert sum(entry.callcount for entry in profile.getstats()) < len(offsets) / 2


def test_semi_crf_matches_brute_force_enumeration():
    def enumerate_segmentations(start: int) -> Iterator[list[Segment]]:
        if start == 5:
            yield []
        for length in range(1, min(3, 5 - start) + 1):
            for label in range(length > 1, 3):
                for rest in enumerate_segmentations(start + length):
                    yield [Segment(start, length, label), *rest]

    def score_path(path: list[Segment]) -> float:
        labels = [0, *(segment.label for segment in path)]
        emissions = (
            model.weights[features[start, n - 1], label].sum()
            for start, n, label in path
        )
        return sum(emissions) + model.transitions[labels[:-1], labels[1:]].sum()

    paths = list(enumerate_segmentations(0))
    for seed in range(8):
        rng = np.random.default_rng(seed)
        model = SemiCrf(rng.normal(size=(20, 3)), rng.normal(size=(3, 3)))
        features = rng.integers(20, size=(7, 3, 2))
        assert model.decode(features[:5]) == max(paths, key=score_path)
        potentials = np.exp(list(map(score_path, paths)))
        segments = np.zeros((7, 3, 3))
        transitions = np.zeros((3, 3))
        for path, probability in zip(paths, potentials / potentials.sum()):
            for prev_label, (start, length, label) in zip(
                [0, *(s.label for s in path)], path
            ):
                segments[start, length - 1, label] += probability
                transitions[prev_label, label] += probability
        marginals = model.marginals(features[None], np.array([5]))
        assert np.allclose(marginals[0][0], segments) and np.allclose(
            marginals[1], transitions
        )


@pytest.mark.parametrize(
    ("before", "entity", "kind"),
    [
        ("hello, my name is ", "Orla Quenby", "name"),
        ("we met ", "Laura Fischer", "name"),
        ("she lives at ", "418 Quillon Avenue", "address"),
        ("you can call ", "(202) 555-0173", "phone"),
        ("he was born on ", "14 March 1962", "birth_date"),
        ("the SSN ", "000-12-3456", "national_id"),
        ("pay to ", "XX00 1234 5678 9012 3456 78", "iban"),
        ("just write to ", "orla [at] example [dot] org", "email"),
        ("log in with password=", "0f1e2d3c4b5a697887", "secret"),
    ],
)
def test_tagger_detects_entities_not_covered_by_base_patterns(
    tagger, before, entity, kind
):
    spans = list(tagger.tag(f"{before}{entity} and so on"))
    assert spans == [(kind, len(before), len(before) + len(entity))]


@pytest.mark.parametrize("words_before", [0, 5000])
@pytest.mark.parametrize(
    ("cue", "entity", "kind"),
    [
        # The names and the password are synthetic test data.
        ("my name is ", "Laura", "name"),
        ("signed by ", "Fischer", "name"),
        ("Name: ", "Laura", "name"),
        ("PASSWORD=", "correcthorse", "secret"),
        ("secret = ", "correcthorse", "secret"),
        ("api_key = ", "correcthorse", "secret"),
    ],
)
def test_single_word_entity_is_detected_at_any_offset(
    tagger, words_before, cue, entity, kind
):
    prefix = f"{random_text(random.Random(3), words_before)} {cue}"
    spans = list(tagger.tag(f"{prefix}{entity} and so on"))
    assert spans == [(kind, len(prefix), len(prefix) + len(entity))]


def test_cue_words_in_plain_prose_cause_no_false_positives(tagger):
    text = "the secret of a good password is length, and a token of thanks came by mail in her name"
    assert list(tagger.tag(text)) == []


def test_batch_tagging_matches_tagging_each_text_separately(tagger):
    texts = [
        "log in with password=",
        "horses",
        "",
        " ",
        "we met Laura",
        "Fischer",
        "Name: Laura",
    ]
    assert tagger.tag_all(texts) == [list(tagger.tag(text)) for text in texts]


def test_entities_match_best_segmentation():
    for seed in range(300):
        rng = np.random.default_rng(seed)
        weights = rng.normal(size=(50, 4)) + [seed % 5 / 2, 0, 0, 0]
        model = SemiCrf(weights, rng.normal(size=(4, 4)) * (seed % 3))
        planes = [
            rng.integers(50, size=(num_rows, seed % 41)) for num_rows in (1, 3, 3)
        ]
        best_path = model.decode(stack_planes(planes))
        assert model.entities(planes) == [
            segment for segment in best_path if segment.label
        ]


def test_pruning_drops_no_entities_for_fitted_model(tagger, medium_dir):
    rows = query_corpus("SELECT text FROM documents WHERE doc_id % 20 = 0", medium_dir)
    texts = [text for (text,) in rows]
    texts += [
        passage
        for seed, text in enumerate(texts)
        for passage, _ in generate_examples(text, seed)
    ]
    for _, planes in extract_segment_features(texts):
        best_path = tagger.field.decode(stack_planes(planes))
        assert tagger.field.entities(planes) == [
            segment for segment in best_path if segment.label
        ]


def test_lazy_features_and_sequence_gaps_do_not_change_entities():
    for seed in range(300):
        rng = np.random.default_rng(seed)
        weights = rng.normal(size=(50, 4)) + [seed % 5 / 2, 0, 0, 0] - seed % 4
        model = SemiCrf(weights, rng.normal(size=(4, 4)) * (seed % 3))
        planes = [rng.integers(50, size=(num_rows, 30)) for num_rows in (1, 3, 3, 3)]
        remaining_tokens, expected = np.zeros(30, int), []
        for seq_start, seq_end in ((0, 12), (13, 14), (17, 30)):
            remaining_tokens[seq_start:seq_end] = range(seq_end - seq_start, 0, -1)
            best_path = model.decode(stack_planes(planes)[seq_start:seq_end])
            expected += [
                (seq_start + start, n, label) for start, n, label in best_path if label
            ]
        lazy_planes = [
            lambda length_idx, starts, plane=plane: plane[length_idx, starts]
            for plane in planes[2:]
        ]
        assert model.entities([*planes[:2], *lazy_planes], remaining_tokens) == expected


def test_tagging_matches_exhaustive_decoding(tagger):
    rng = random.Random(5)
    texts = [
        passage
        for seed in range(150)
        for passage, _ in generate_examples(random_text(rng, 40), seed)
    ]
    texts += [
        " ".join(texts[:200]),
        "",
        " \n",
        "=",
        "Laura",
        "😀 漢字 x²",
        "Name: Laura",
    ]
    for text, spans in zip(texts, tagger.tag_all(texts), strict=True):
        [(offsets, planes)] = extract_segment_features([text])
        assert spans == [
            (tagger.kinds[label - 1], offsets[start, 0], offsets[start + length - 1, 1])
            for start, length, label in tagger.field.decode(stack_planes(planes))
            if label
        ]


def test_feature_hashing_is_skipped_for_most_plain_text_segments(tagger, monkeypatch):
    original_mix_in, sizes = pii_features._mix_in, []

    def mix_in_spy(*args) -> np.ndarray:
        features = original_mix_in(*args)
        sizes.append(features.size)
        return features

    monkeypatch.setattr(pii_features, "_mix_in", mix_in_spy)
    assert list(tagger.tag(random_text(random.Random(3), 5000))) == []
    num_segments = 5000 * pii_features.MAX_ENTITY_TOKENS
    assert 0 < sum(sizes) < 3 * num_segments


def test_multi_window_passage_has_no_missing_or_duplicate_spans(tagger):
    line = "or call (202) 555-0173 today "
    starts = range(8, 3000 * len(line), len(line))
    assert list(tagger.tag(line * 3000)) == [
        ("phone", start, start + 14) for start in starts
    ]
    assert list(tagger.tag("1" + "\n" * 50_000 + "2")) == []


def test_precision_and_recall_on_held_out_examples(tagger, medium_dir):
    texts = query_corpus("SELECT text FROM documents WHERE doc_id >= 700", medium_dir)
    true_positives = num_predicted = num_expected = 0
    for seed, (text,) in enumerate(texts):
        for passage, spans in generate_examples(text, seed):
            predicted = set(tagger.tag(passage))
            true_positives += len(predicted.intersection(spans))
            num_predicted = num_predicted + len(predicted)
            num_expected = num_expected + len(spans)
    assert (
        true_positives / num_predicted > 0.93 and true_positives / num_expected > 0.93
    )


def test_handles_edge_case_rows_and_very_long_texts(spark, tagger):
    long_text = (
        f"{random_text(random.Random(2), 100_000)} {'7' * 200_000} {'a' * 200_000} 😀 "
    )
    rows = [(1, None), (2, ""), (None, "In 2019 sales rose by 12%.")]
    rows += [(3, f"{long_text}a@b.example")] * 2
    result = find_personal_data(documents(spark, rows), tagger).collect()
    email_spans = [("email", len(long_text), len(long_text) + 11)]
    assert [(row.doc_id, row.base_spans) for row in result] == [
        *((doc_id, []) for doc_id in (1, 2, None)),
        *[(3, email_spans)] * 2,
    ]
    assert [row.spans[:1] for row in result] == [[], [], [], email_spans, email_spans]


def test_tagger_fitted_on_empty_corpus_detects_nothing(spark):
    tagger = fit_tagger(bootstrap_examples(documents(spark, [])))
    assert list(tagger.tag("Laura Fischer, 418 Quillon Avenue")) == []
    assert find_personal_data(documents(spark, []), tagger).isEmpty()


def test_query_preserves_base_spans_and_rarely_flags_plain_prose(spark, medium_dir):
    texts = dict(query_corpus("SELECT doc_id, text FROM documents", medium_dir))
    rows = queries.personal_data(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        expected = expected_base_spans(texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in expected]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in expected)
            for kind in BASE_KINDS
        )
        assert set(serialized) <= set(row.spans.split(","))
    prose_rows = [
        row for row in rows if not re.search("[0-9@]|AKIA", texts[row.doc_id])
    ]
    assert np.mean([bool(row.spans) for row in prose_rows]) < 0.005
