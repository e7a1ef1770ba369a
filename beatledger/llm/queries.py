"""Queries that run the corpus operators on a data directory's tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, crc32, sha2, size, transform

from beatledger.llm import mixing
from beatledger.llm.capture_index import build_capture_index
from beatledger.llm.chat_format import format_conversations
from beatledger.llm.embedding_dedup import find_embedding_components
from beatledger.llm.exact_dedup import mark_exact_duplicates
from beatledger.llm.jaccard import find_jaccard_components
from beatledger.llm.licenses import scan_licenses
from beatledger.llm.packing import pack_sequences, explode_sequence_pieces
from beatledger.llm.pii import bootstrap_examples, find_personal_data, fit_tagger
from beatledger.llm.pii_patterns import BASE_KINDS
from beatledger.llm.steps import text_or_empty
from beatledger.llm.tables import read_corpus_table
from beatledger.llm.toxicity import SeverityModel, fit_severity, score_toxicity
from beatledger.llm.warc import write_archives
from beatledger.sources.workspace import temporary_path

# Data mix settings: source weights (assigned cyclically), mix size relative to the corpus, and the
# maximum number of times a document may appear.
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_EPOCHS = 2

# `packing` splits documents to fill sequences that would have more padding tokens than this.
MAX_PADDING = 8


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document when mixing sources to their target weights."""
    doc_sizes = mixing.measure_documents(
        read_corpus_table(spark, data_dir, "documents")
    )
    weights = mixing.assign_cyclic_weights(doc_sizes, MIX_WEIGHTS)
    targets = mixing.compute_source_targets(doc_sizes, weights, MIX_SHARE, MIX_EPOCHS)
    return mixing.count_sampled_words(
        doc_sizes, targets, mixing.schedule_mix(doc_sizes, targets)
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with three-word shingle Jaccard similarity >= 0.9."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_jaccard_components(
        docs, shingle_words=3, threshold=0.9, count_links=False
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected toxicity severity with a model fitted on the labelled ones."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, severity_model(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of its base spans."""

    def count_base_spans(kind: str) -> Column:
        spans = F.filter("base_spans", lambda span: span["kind"] == kind)
        return size(spans).cast("bigint").alias(f"n_{kind}")

    def serialize_spans(spans_col: str) -> Column:
        span_strings = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    return find_personal_data(docs, fit_tagger(bootstrap_examples(docs))).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        sha2(serialize_spans("base_spans"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by cosine similarity >= 0.9 and pick one to keep per cluster."""
    return find_embedding_components(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).documents


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return packed_pieces(docs, MAX_PADDING).drop("ids")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return each page's entry in the merged capture index."""
    with temporary_path(spark, "archives") as archive_dir:
        write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
        index = build_capture_index(spark, archive_dir)
    record_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index.select(*record_columns, "url_key", "position", "visit")


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans that contribute to the loss."""
    conversations = read_corpus_table(spark, data_dir, "conversations")
    turns = conversations.selectExpr(
        "conv_id", "turn AS position", "0 AS item", "role", "text"
    )
    return format_conversations(turns)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with identical text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mark_exact_duplicates(docs, text_sha256=sha2(text_or_empty(), 256))


def severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Fit a toxicity severity model on the labelled documents in `data_dir`."""
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return fit_severity(read_corpus_table(spark, data_dir, "documents"), labels)


def packed_pieces(docs: DataFrame, max_padding: int | None = None) -> DataFrame:
    """Pack `docs` and return one row per piece, with its token `ids` and their CRC32 checksum."""
    return explode_sequence_pieces(
        pack_sequences(docs, max_padding=max_padding)
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        "ids",
    )
