"""Test the pipeline end to end on a synthetic corpus, and every query on empty tables."""

import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from beatledger.llm import queries
from beatledger.llm.__main__ import main
from beatledger.llm.steps import materialize
from beatledger.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from beatledger.sources.tables import create_small_dataframe
from tests.llm.corpora import random_text, with_clashing_columns


def write_corpus(spark, folder: Path, **tables: list[tuple]) -> str:
    for name, schema in CORPUS_SCHEMAS.items():
        create_small_dataframe(spark, tables.get(name, []), schema).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"))


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(29)
    texts = {doc_id: random_text(rng, 120) for doc_id in range(200)}
    # "zibbug" is a synthetic insult used only for testing.
    texts |= {doc_id: f"{random_text(rng, 60)} zibbug" for doc_id in range(200, 240)}
    texts |= {
        300: texts[0],
        301: texts[0],
        302: f"{texts[1]} and more",
        303: None,
        304: "",
    }
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", None]), None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, 1, int(doc_id >= 200)) for doc_id in range(0, 240, 2)]
    data_dir = write_corpus(spark, tmp_path, documents=[*rows, rows[5]], labels=labels)

    docs_df = input_df = with_clashing_columns(
        read_corpus_table(spark, data_dir, "documents")
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        ids_by_stage[name] = Counter(row.doc_id for row in docs_df.collect())
    assert set(texts) - set(ids_by_stage["toxicity"]) == set(range(200, 240))
    assert ids_by_stage["toxicity"] - ids_by_stage["exact_dedup"] == Counter(
        [0, 300, 303, 5]
    )
    assert ids_by_stage["exact_dedup"] - ids_by_stage["jaccard_join"] == Counter([302])
    assert set(ids_by_stage["source_mix"]) < set(ids_by_stage["jaccard_join"])
    assert ids_by_stage["source_mix"].total() == pytest.approx(1.5 * 200, abs=2)
    assert ids_by_stage["packing"] == ids_by_stage["source_mix"]


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.source_mix,
        queries.toxicity,
        queries.embedding_dedup,
        queries.license_scan,
        queries.warc_round_trip,
    ],
)
def test_empty_tables_return_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_cli_writes_output_and_refuses_to_overwrite(spark, small_dir, tmp_path):
    args = ["exact_dedup", small_dir, str(tmp_path / "out")]
    main(args)
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert output_df.count() == read_corpus_table(spark, small_dir, "documents").count()
    with pytest.raises(FileExistsError):
        main(args)
