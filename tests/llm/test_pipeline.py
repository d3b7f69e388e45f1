"""Corpus pipeline tests with one injected case per stage. Texts and credentials are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from playmart import cli
from playmart.llm import queries
from playmart.session import checkpoint_to_parquet
from tests.llm.corpus import edge_case_rows, prose, sha256, write_corpus
from tests.support import collect_sorted_rows


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, library_encoder
):
    benchmark_text = " ".join(f"quiz{i}" for i in range(15))
    clean_docs = {i: prose(300, i) for i in range(30)}
    low_quality_docs = {
        i: "### ".join(prose(100, i).upper().split()) for i in range(100, 115)
    }
    injected_docs = {
        200: clean_docs[3],
        201: clean_docs[4].replace("\n", "  "),
        202: f"{prose(100, 202)} {benchmark_text}",
        203: f"{prose(900, 203)} {benchmark_text} end",
        204: f"{prose(100, 204)} password=made-up-value end",
    }
    labels = [(doc_id, 1) for doc_id in range(20)] + [
        (doc_id, 0) for doc_id in range(100, 110)
    ]
    data_dir = write_corpus(
        tmp_path,
        (clean_docs | low_quality_docs | injected_docs).items(),
        labels,
        [(1, benchmark_text)],
    )
    expected = clean_docs | {
        203: f"{prose(900, 203)}  end",
        204: f"{prose(100, 204)} [SECRET] end",
    }
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "token_ids", "decoded_sha256"
    ) == [
        (doc_id, library_encoder(text), sha256(text))
        for doc_id, text in expected.items()
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_preserve_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, stage
):
    data_dir = write_corpus(tmp_path, edge_case_rows())
    docs_df = queries.read_table(spark, data_dir, "documents")
    result_df, expected = checkpoint_to_parquet(
        stage(spark, docs_df, data_dir)
    ), collect_sorted_rows(docs_df)
    if stage is corpus_pipeline.drop_near_duplicates:
        expected = {row for row in expected if row[0] == 900 or (row[1] or "").strip()}
    assert result_df.dtypes == docs_df.dtypes and Counter(
        collect_sorted_rows(result_df)
    ) == Counter(expected), name


def test_encode_tokens_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, library_encoder
):
    data_dir = write_corpus(tmp_path, edge_case_rows())
    docs_df = queries.read_table(spark, data_dir, "documents")
    encoded_df = corpus_pipeline.encode_tokens(spark, docs_df, data_dir)
    actual = Counter(
        (doc_id, tuple(token_ids))
        for doc_id, token_ids in collect_sorted_rows(encoded_df, "doc_id", "token_ids")
    )
    assert actual == Counter(
        (doc_id, tuple(library_encoder(text or "")))
        for doc_id, text in edge_case_rows()
    )


def test_redact_secrets_updates_n_chars(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [(1, "é token=made-up-value")])
    docs_df = queries.read_table(spark, data_dir, "documents")
    redacted_df = corpus_pipeline.redact_secrets(spark, docs_df, data_dir)
    assert collect_sorted_rows(redacted_df, "text", "n_chars") == [("é [SECRET]", 10)]


@pytest.mark.parametrize("query", [*queries.QUERIES.values(), corpus_pipeline.run])
def test_queries_handle_empty_tables_and_null_text(spark, tmp_path, query):
    assert collect_sorted_rows(query(spark, write_corpus(tmp_path / "empty"))) == []
    null_rows = [(None, None)]
    data_dir = write_corpus(
        tmp_path / "null", null_rows, null_rows, null_rows, null_rows
    )
    is_collocation_query = query is queries.top_collocations
    assert len(collect_sorted_rows(query(spark, data_dir))) == (
        0 if is_collocation_query else 1
    )


def test_queries_run_from_cli(spark, tmp_path, out, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _cores: spark)
    data_dir = write_corpus(tmp_path / "in", [(1, "a b c")], benchmark=[(1, "x b c")])
    cli_args = ["--data-dir", data_dir, "--window-words", "2", "--save", out]
    assert cli.main(["benchmark_overlap", *cli_args], queries.QUERIES) == 0
    assert collect_sorted_rows(spark.read.parquet(out), "n_hit") == [(2,)]
