"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Hashable, Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from beatledger.llm.sql import load_corpus_sql
from beatledger.llm.tables import CORPUS_SCHEMAS
from beatledger.sources.tables import create_small_dataframe
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CLASHING_NAMES = """
block component_id count digest fingerprint grade id keep_id key label node part position prompt
row salt size slot spans start target vector weight witness words
""".split()


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = (name for name in CLASHING_NAMES if name not in df.columns)
    return df.withColumns({name: lit(f"own {name}") for name in extra_columns})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of id, text and optional source, plus columns to expose name collisions."""
    return with_clashing_columns(create_small_dataframe(spark, rows, DOCUMENT_SCHEMA))


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def label_components(adjacency: dict[Hashable, set]) -> dict:
    component_ids = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids


def query_corpus(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()


def assert_matches_corpus_sql(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    sql = f"SELECT {', '.join(result_df.columns)} FROM ({load_corpus_sql(query_name)})"
    assert_same_rows(map(tuple, result_df.collect()), query_corpus(sql, data_dir))
