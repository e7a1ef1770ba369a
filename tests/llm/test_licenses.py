"""Test key phrase matching against brute force, and fuzzy matching of edited license notices."""

import random
import re

import pytest

from beatledger.llm import queries
from beatledger.llm.license_texts import KEY_PHRASES, NOTICES, standard_templates
from beatledger.llm.licenses import _find_ngram_hits, _prepare_templates, scan_licenses
from beatledger.plans.hints import BROADCAST_BYTES_SETTING
from beatledger.session import session_settings
from beatledger.sources.tables import create_small_dataframe
from tests.llm.corpora import ascii_lower, query_corpus, documents, random_text
from tests.support import assert_same_rows, collect_sorted_rows

LONGEST_NOTICES = dict(sorted(NOTICES, key=lambda notice: len(notice[1])))


def expected_base_columns(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for label, phrase in KEY_PHRASES
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, ",".join(labels)


def test_key_phrases_match_brute_force(spark):
    rng = random.Random(11)
    words = "cc CC by BY all rights Reserved general public license é ß K 4".split()
    texts = [
        "".join(
            rng.choice(words) + rng.choice(" -_\n.  ")
            for _ in range(rng.randint(1, 200))
        )
        for _ in range(150)
    ]
    texts += [None, "", "...", "cc", "cc by cc by", "cc by " * 3000, "all rights"]
    texts.append(f"{random_text(rng, 150_000)} ALL RIGHTS RESERVED")
    rows = [
        *enumerate(texts),
        (None, "cc by"),
        *[(999, "general public license")] * 2,
        (999, "x"),
    ]
    result = scan_licenses(documents(spark, rows)).documents.collect()
    assert_same_rows(
        [row[:6] for row in result], [expected_base_columns(*row) for row in rows]
    )
    assert all(
        row.score == (row.n_base > 0) and row.labels == row.base_labels
        for row in result
    )


def test_edited_notices_match_across_nearby_alignment_diagonals(spark):
    rng = random.Random(13)
    edited = (
        LONGEST_NOTICES["mit"]
        .replace("any person", "any natural or legal person")
        .replace("merge, ", "")
        .replace("associated", "related")
    )
    shuffled = " ".join(rng.sample(LONGEST_NOTICES["mit"].split(), k=40))
    fragmented = LONGEST_NOTICES["bsd"].replace(", ", f" {random_text(rng, 30)} ")
    texts = [
        f"{random_text(rng, 50)} {edited} {random_text(rng, 50)}",
        shuffled,
        fragmented,
        LONGEST_NOTICES["lgpl"],
    ]
    scan = scan_licenses(
        documents(spark, enumerate([*texts, "Licensed under CC BY-NC 4.0."]))
    )
    rows = sorted(scan.documents.collect())
    assert [row.labels for row in rows] == ["mit", "", "", "gpl,lgpl", "cc-by,cc-by-nc"]
    assert 0.85 < rows[0].score < 1 and rows[0].base_labels == ""
    (match,) = scan.matches.filter("doc_id = 0").collect()
    assert (match.start, match.end) == (50, rows[0].n_words - 50)


def test_custom_templates_match_without_broadcast(spark, as_if_large):
    rows = [
        ("solo", "Copyleft", True),
        ("pair", "no resale", None),
        ("void", None, True),
    ]
    templates_df = create_small_dataframe(
        spark, rows * 2, "label string, text string, is_base boolean"
    )
    docs_df = documents(
        spark, [(1, "copyleft " * 30 + "and No Resale"), (2, "resale no")]
    )
    assert collect_sorted_rows(scan_licenses(docs_df, templates_df).documents) == [
        (1, 33, 30, 0, 29, "solo", "pair,solo", 1.0),
        (2, 2, 0, None, None, "", "", 0.0),
    ]


def test_ngrams_are_hashed_only_when_first_word_is_in_a_template(spark):
    docs_df = documents(spark, [(1, "plain words " * 1000 + "All Rights Reserved")])
    texts_df = docs_df.selectExpr("doc_id", "'1' AS id", "1L AS fingerprint", "text")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        hits_df = _find_ngram_hits(
            texts_df, _prepare_templates(standard_templates(spark), gram_words=3)
        )
        assert sorted(hit.position for hit in hits_df.collect()) == [-1, 2000]
    node = hits_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Generate":
        node = node.children().head()
    assert 0 < node.metrics().apply("numOutputRows").value() < 10


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_lowercasing_and_word_delimiters_are_ascii_only(spark, broadcast_bytes):
    template_rows = [
        ("french", "Œuvre Libre", True),
        ("keep", "KEEP this notice", True),
    ]
    templates_df = create_small_dataframe(
        spark, template_rows, "label string, text string, is_base boolean"
    )
    # Each case is (doc_id, synthetic text, expected word count, expected match count).
    cases = [
        (1, "--ŒUVRE_libre--", 2, 1),
        (2, "œuvre libre", 2, 0),
        (3, "\N{KELVIN SIGN}eep this notice", 3, 0),
        (4, "keep\N{NO-BREAK SPACE}this notice", 2, 0),
        *[(5, "😀 Keep\x00THIS\x7fnotice", 4, 1)] * 2,
        (5, "".join(map(chr, range(129))), 4, 0),
        (None, "keep this notice", 3, 1),
        *((6, text, 0, 0) for text in (None, "", " .\n")),
    ]
    with session_settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        scan = scan_licenses(
            documents(spark, [case[:2] for case in cases]), templates_df
        )
        actual = collect_sorted_rows(
            scan.documents.select("doc_id", "n_words", "n_base")
        )
    assert_same_rows(actual, [(doc_id, *counts) for doc_id, _, *counts in cases])


def test_query_matches_brute_force(spark, medium_dir):
    texts = query_corpus("SELECT doc_id, text FROM documents", medium_dir)
    rows = queries.license_scan(spark, medium_dir).collect()
    assert_same_rows(
        [row[:6] for row in rows], [expected_base_columns(*row) for row in texts]
    )
    expected_mit_ids = {
        doc_id for doc_id, text in texts if "under the MIT License" in text
    }
    assert {
        row.doc_id for row in rows if "mit" in row.labels.split(",")
    } == expected_mit_ids
