"""Detect licence text in documents by diagonal voting, using only DataFrame operations.

Each word n-gram in a document is hashed and joined to its occurrences in the templates. Each hit
votes for a *diagonal*: its position in the document minus its position in the template. An exact
copy of a template puts all its votes on one diagonal, while inserted or deleted words shift some
to neighbouring diagonals. Each peak is merged with its neighbours into a candidate span, which is
verified against the template text.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. A null text has
no words. Every row gets a result, even if its id is null or duplicated. Other columns are ignored.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    element_at,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    lower,
    octet_length,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from beatledger.functions.numbers import zero_if_null
from beatledger.llm.license_texts import standard_templates
from beatledger.llm.steps import null_safe_key, materialize, text_or_empty
from beatledger.plans.hints import fits_broadcast, with_columns_no_pushdown
from beatledger.plans.lineage import checkpointed
from beatledger.plans.skew import lookup_join

# Listed individually: Java regexes use a lookup table for single characters but test ranges in turn.
_SEPARATOR_CHARS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)

# Shorter templates must match exactly, since one changed word can mean a different licence.
_MIN_FUZZY_MATCH_WORDS = 10
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_DOCUMENT_KEY = ["id", "fingerprint"]


class LicenseScan(NamedTuple):
    """Results of a licence scan.

    `documents` has one row per document: `doc_id`, `n_words`, the number of base template matches
    (`n_base`), their first and last start positions (`first_word`, `last_word`), their
    `base_labels`, all matched `labels`, and the highest similarity (`score`, 0 if none match).

    `matches` has one row per match: `doc_id`, `label`, `is_base`, the word offsets `start` and
    `end` (exclusive), and the span's `similarity` to the template.
    """

    documents: DataFrame
    matches: DataFrame


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    gram_words: int = 3,
    max_drift: int = 8,
    min_similarity: float = 0.8,
) -> LicenseScan:
    """Scan the full `text` of `docs` for `templates` (columns `label`, `text` and `is_base`).

    Diagonals within `max_drift` words of a peak are merged with it. A span matches if its
    normalised Levenshtein similarity to the template is at least `min_similarity`. Base templates
    and short templates require an exact match. If several longer templates match at the same
    location, only the most similar is kept.
    """
    if templates is None:
        templates = standard_templates(docs.sparkSession)
    templates = _prepare_templates(templates, gram_words)
    texts = docs.select(
        "doc_id",
        null_safe_key("doc_id").alias("id"),
        xxhash64(text_or_empty()).alias("fingerprint"),
        "text",
    )
    hits = materialize(_find_ngram_hits(texts, templates))
    spans = _find_candidate_spans(hits.filter("template IS NOT NULL"), max_drift)
    matches = materialize(
        _verify_spans(spans, texts, templates, max_drift, min_similarity)
    )
    return LicenseScan(
        _summarise_matches(hits.filter("template IS NULL"), matches),
        matches.select("doc_id", "label", "is_base", "start", "end", "similarity"),
    )


def _split_words() -> Column:
    """Split `text` into words, preserving case."""
    return array_remove(split(text_or_empty(), f"[{_SEPARATOR_CHARS}]+"), "")


def _ascii_lower(text: Column) -> Column:
    """Lower-case only A-Z. `lower` is far cheaper, but would also change non-ASCII letters."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _LETTERS.upper(), _LETTERS)
    )


def _with_following_words(positions: DataFrame, steps: Iterable[int]) -> DataFrame:
    """Add a `word_<step>` column per step, holding the lower-cased word at `position + step`."""
    word_cols = {f"word_{step}": get("words", col("position") + step) for step in steps}
    return positions.withColumns(word_cols).withColumns(
        {name: _ascii_lower(col(name)) for name in word_cols}
    )


def _ngram_hashes(widths: list[int]) -> Column:
    """Hash the n-gram starting at `word_0` for each of the given widths."""
    word_cols = [f"word_{step}" for step in range(max(widths))]
    return array(*(xxhash64(lit(width), *word_cols[:width]) for width in widths))


def _prepare_templates(templates: DataFrame, gram_words: int) -> DataFrame:
    is_base = coalesce("is_base", lit(False)).alias("is_base")
    words = transform(_split_words(), _ascii_lower).alias("words")
    tokenized = templates.select("label", is_base, words).distinct()
    return checkpointed(
        tokenized.filter("size(words) > 0 AND label IS NOT NULL").select(
            xxhash64("label", "is_base", "words").alias("template"),
            "label",
            "is_base",
            array_join("words", " ").alias("wording"),
            size("words").alias("length"),
            least(size("words"), lit(gram_words)).alias("width"),
            (~col("is_base") & (size("words") >= _MIN_FUZZY_MATCH_WORDS)).alias(
                "tolerant"
            ),
        )
    )


def _find_ngram_hits(texts: DataFrame, templates: DataFrame) -> DataFrame:
    """Return all n-gram hits, plus a marker row per document with `n_words` and null `template`."""
    widths = sorted(templates.agg(collect_set("width")).first()[0]) or [1]
    width_index = array_position(lit(widths), col("width")).cast("int")
    first_word_hash = xxhash64("word_0")
    template_ngrams = checkpointed(
        templates.withColumn("words", split("wording", " "))
        .withColumn("position", explode(expr("sequence(0, length - width)")))
        .transform(_with_following_words, range(max(widths)))
        .withColumn("gram", element_at(_ngram_hashes(widths), width_index))
        .withColumns({"opening": first_word_hash, "place": col("position")})
        .select("opening", "gram", "template", "place", "length", "width", "tolerant")
    )
    # The marker row at position -1 has a single hash that matches nothing. Emitting it here
    # avoids splitting each text twice.
    is_marker = col("position") < 0
    positions = (
        with_columns_no_pushdown(
            texts, id=col("id"), fingerprint=col("fingerprint"), words=_split_words()
        )
        .withColumn("n_words", size("words"))
        .withColumn("position", explode(expr("sequence(-1, n_words - 1)")))
        .transform(_with_following_words, [0])
    )
    # Most words do not start any template n-gram, so filter them out before hashing n-grams. These
    # rows still reference the document's full `words` array, which must not be shuffled.
    if fits_broadcast(first_words := template_ngrams.select("opening")):
        first_word_lookup = broadcast(first_words.distinct())
        positions = positions.join(
            first_word_lookup, first_word_hash == col("opening"), "left"
        )
        positions = positions.filter(is_marker | col("opening").isNotNull())
    doc_ngrams = (
        _with_following_words(positions, range(1, max(widths)))
        .withColumn(
            "grams",
            when(is_marker, array("fingerprint")).otherwise(_ngram_hashes(widths)),
        )
        .select(
            "doc_id",
            *_DOCUMENT_KEY,
            "n_words",
            "position",
            explode_outer("grams").alias("gram"),
        )
    )
    hits = lookup_join(doc_ngrams, template_ngrams.drop("opening"), ["gram"], "left")
    return hits.filter(is_marker | col("template").isNotNull()).drop("gram")


def _find_candidate_spans(hits: DataFrame, max_drift: int) -> DataFrame:
    """Collect `spans` (`template`, `start`, `end`) per document from peaks with enough votes."""
    diagonals = (
        hits.withColumn("diagonal", col("position") - col("place"))
        .groupBy(*_DOCUMENT_KEY, "template", "length", "width", "tolerant", "diagonal")
        .agg(
            size(collect_set("place")).alias("votes"),
            F.min("position").alias("start"),
            F.max(col("position") + col("width")).alias("end"),
        )
    )
    # Partition exact-match templates by diagonal so that neighbouring diagonals are not merged.
    exact_match_diagonal = when(~col("tolerant"), col("diagonal"))
    drift_window = (
        Window.partitionBy(*_DOCUMENT_KEY, "template", exact_match_diagonal)
        .orderBy("diagonal")
        .rangeBetween(-max_drift, max_drift)
    )
    rank_key = struct("votes", "diagonal")
    merged = diagonals.withColumns(
        {
            "is_peak": rank_key == F.max(rank_key).over(drift_window),
            "votes": F.sum("votes").over(drift_window),
            "start": F.min("start").over(drift_window),
            "end": F.max("end").over(drift_window),
        }
    )
    return (
        merged.filter("is_peak AND if(tolerant, 4, 1) * votes > length - width")
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_list(struct("template", "start", "end")).alias("spans"))
    )


def _verify_spans(
    spans: DataFrame,
    texts: DataFrame,
    templates: DataFrame,
    max_drift: int,
    min_similarity: float,
) -> DataFrame:
    """Compare each span with its template. Only documents with a span are split again."""
    spans = materialize(spans)
    candidate_docs = lookup_join(
        texts, spans.select(*_DOCUMENT_KEY), _DOCUMENT_KEY, "left_semi"
    )
    passages = (
        with_columns_no_pushdown(
            candidate_docs.distinct().join(spans, _DOCUMENT_KEY), words=_split_words()
        )
        .select("doc_id", *_DOCUMENT_KEY, "words", inline("spans"))
        .withColumn(
            "passage", expr("array_join(slice(words, start + 1, end - start), ' ')")
        )
        .withColumn("passage", _ascii_lower(col("passage")))
        .drop("words")
    )
    max_length = greatest(length("passage"), length("wording"))
    similarity = when(col("passage") == col("wording"), 1.0).when(
        col("tolerant"), 1 - levenshtein("passage", "wording") / max_length
    )
    location_window = (
        Window.partitionBy(*_DOCUMENT_KEY, "tolerant")
        .orderBy("start")
        .rangeBetween(-max_drift, max_drift)
    )
    return (
        with_columns_no_pushdown(
            lookup_join(passages, templates, ["template"]), similarity=similarity
        )
        .filter(col("similarity") >= min_similarity)
        .withColumn("best", F.max("similarity").over(location_window))
        .filter("similarity = best")
        .select(
            "doc_id", *_DOCUMENT_KEY, "label", "is_base", "start", "end", "similarity"
        )
    )


def _summarise_matches(markers: DataFrame, matches: DataFrame) -> DataFrame:
    def null_unless_base(column: str) -> Column:
        return when(col("is_base"), col(column))

    def concat_distinct(labels: Column | str) -> Column:
        return array_join(array_sort(collect_set(labels)), ",")

    match_stats = matches.groupBy(*_DOCUMENT_KEY).agg(
        count_if("is_base").alias("n_base"),
        F.min(null_unless_base("start")).alias("first_word"),
        F.max(null_unless_base("start")).alias("last_word"),
        concat_distinct(null_unless_base("label")).alias("base_labels"),
        concat_distinct("label").alias("labels"),
        F.max("similarity").alias("score"),
    )
    return markers.join(match_stats, _DOCUMENT_KEY, "left").select(
        "doc_id",
        col("n_words").cast("bigint"),
        zero_if_null("n_base").alias("n_base"),
        col("first_word").cast("bigint"),
        col("last_word").cast("bigint"),
        text_or_empty("base_labels").alias("base_labels"),
        text_or_empty("labels").alias("labels"),
        zero_if_null("score").alias("score"),
    )
