"""Five-stage pipeline that turns raw documents into packed training sequences.

Toxic documents are removed first, then exact duplicates, then near duplicates. The remainder is
resampled to the target source weights and packed. Each stage is materialized as a Parquet table in
the shared directory and read by the next, so losing an executor recomputes only part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from beatledger.llm import queries
from beatledger.llm.exact_dedup import drop_exact_duplicates
from beatledger.llm.jaccard import drop_near_duplicates
from beatledger.llm.mixing import mix_documents
from beatledger.llm.steps import materialize
from beatledger.llm.tables import read_corpus_table
from beatledger.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labels in `sf_dir`."""
    return drop_toxic(docs, queries.severity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, including each document zero, one or two times."""
    return mix_documents(
        docs, queries.MIX_WEIGHTS, queries.MIX_SHARE, queries.MIX_EPOCHS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and position in the packed sequences."""
    return queries.packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in the data directory `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
