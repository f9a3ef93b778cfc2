"""End-to-end pipeline tests and checks common to all named queries. The toxic text and email address are synthetic."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

import corpus_pipeline
from ackledger.llm import queries
from ackledger.storage.scratch import stage
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    check_passthrough_and_collect,
    prose,
)
from tests.support import collect_multiset, collect_tuples, write_table

TABLES = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
JVM_ONLY_QUERIES = [
    queries.document_quality,
    queries.pseudonymized_documents,
    queries.source_mixture,
    queries.shuffled_shards,
]
PYTHON_WORKER_QUERIES = [
    queries.similar_documents,
    queries.repeated_passage_removal,
    queries.toxicity_scores,
    queries.token_round_trip,
    queries.page_texts,
    queries.nearest_embeddings,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, ddl in TABLES.items():
        write_table(data_dir / f"{name}.parquet", [], StructType.fromDDL(ddl))
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, empty_dir):
    texts = [prose(seed, 100) for seed in range(20)]
    texts += [
        texts[0],
        texts[1] + " again",
        f"{prose(30, 50)}. You stupid idiot!",
        f"{prose(31, 50)} ann@example.org",
    ]
    docs_df = documents(spark, make_document_rows(texts) + EDGE_CASE_ROWS)
    outputs = {}
    for name, transform in corpus_pipeline.STAGES:
        outputs[name] = stage(
            transform(spark, [docs_df, *outputs.values()][-1], empty_dir)
        )
    assert [df.dtypes for df in outputs.values()][:-1] == [docs_df.dtypes] * 4

    input_ids, filtered_ids, deduped_ids, masked_ids, mixed_ids, encoded_ids = (
        collect_multiset(df.select("doc_id")) for df in (docs_df, *outputs.values())
    )
    assert input_ids - filtered_ids == {(22,): 1}
    assert filtered_ids - deduped_ids == {(20,): 1, (21,): 1, (-4,): 1}
    assert masked_ids == deduped_ids
    changed_rows = set(
        check_passthrough_and_collect(outputs["pii"], "doc_id", "text")
    ) - set(check_passthrough_and_collect(docs_df, "doc_id", "text"))
    assert [(doc_id, "ann@example" in text) for doc_id, text in changed_rows] == [
        (23, False)
    ]
    assert (
        mixed_ids.keys() <= masked_ids.keys()
        and mixed_ids[(None,)] > masked_ids[(None,)]
    )
    assert encoded_ids == mixed_ids
    assert all(
        count == len(ids)
        for count, ids in collect_tuples(outputs["bpe"].select("n_tokens", "token_ids"))
    )


@pytest.mark.parametrize("query", PYTHON_WORKER_QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert collect_tuples(query(spark, empty_dir)) == []


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES)
def test_jvm_only_queries_avoid_python_udfs_and_handle_empty_input(
    spark, empty_dir, capsys, query
):
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        writer._df.explain()
        write_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", explain_and_write):
        assert stage(query(spark, empty_dir)).isEmpty()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
