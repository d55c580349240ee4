"""End-to-end tests for the corpus pipeline and the built-in queries."""

import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    row_multiset,
    documents,
    odd_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.staging import stage
from tillbook.llm.statements import REPEATED_WORDS_SQL

LEADING_COLUMNS = {
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.suffix_array_dedup: (
        "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string"
    ),
    queries.minimax_shards: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
        "grown_shard:int"
    ),
    queries.host_quality_rules: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
        "n_repeat_words:bigint,base_failed:boolean,kept:boolean"
    ),
    queries.quality_classifier: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.backoff_lm_scores: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double"
    ),
    queries.suffix_tree_dedup: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.template_decontamination: "doc_id:bigint,contaminated:boolean",
    queries.personal_data_spans: (
        "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,"
        "spans:string"
    ),
    queries.importance_resampling: (
        "doc_id:bigint,n_features:bigint,weight:bigint,score:bigint,rank:bigint"
    ),
    corpus_pipeline.run: (
        "doc_id:bigint,text:string,lang:string,source:string,n_chars:bigint,shard:int,slot:bigint"
    ),
}


@pytest.fixture(scope="module")
def empty_folder(sample_root, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(sample_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_folder, query):
    result_df = query(spark, empty_folder)
    assert result_df.schema.simpleString().startswith(
        f"struct<{LEADING_COLUMNS[query]}"
    )
    assert result_df.collect() == []


def test_shard_manifest_matches_text_sizes_and_checksums(spark, sample_root):
    data_dir = sample_root / "sf0.001"
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(data_dir)}
    manifest_df = queries.minimax_shards(spark, str(data_dir)).select(
        "doc_id", "size", "text_crc32"
    )
    assert row_multiset(manifest_df) == Counter(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    )


def test_suffix_tree_dedup_matches_reference_sql(spark, sample_root):
    data_dir = sample_root / "sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = Counter(connection.execute(REPEATED_WORDS_SQL).fetchall())
    assert row_multiset(queries.suffix_tree_dedup(spark, str(data_dir))) == expected


def test_pipeline_applies_every_stage(spark, sample_root):
    data_dir = sample_root / "sf0.01"
    benchmark_items = [row["text"] for row in read_sample_rows(data_dir, "benchmark")]
    rows = corpus_pipeline.run(spark, str(data_dir)).collect()
    texts = {row.doc_id: row.text for row in rows}
    assert len(texts) > 0.5 * len(read_sample_rows(data_dir))
    assert not any(
        brute_force.quality_metrics(text)["base_failed"] for text in texts.values()
    )
    roots = brute_force.connected_components(
        set(map(brute_force.simhash, texts.values())), 2
    )
    assert len(set(roots.values())) == len(texts)
    assert not any(item in text for item in benchmark_items for text in texts.values())
    assert 2 <= max(Counter(row.doc_id for row in rows).values()) <= 3
    assert {row.shard for row in rows} == set(range(16))
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)


def test_pipeline_handles_edge_cases_and_preserves_extra_columns(spark, sample_root):
    docs_df = input_df = with_conflicting_columns(documents(spark, odd_rows()))
    for _, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = stage(transform(spark, docs_df, str(sample_root / "sf0.001")))
    assert (
        set()
        < set(row_multiset(docs_df.drop("shard", "slot")))
        < set(row_multiset(input_df))
    )


def test_each_stage_handles_unfiltered_edge_cases(spark, sample_root):
    docs_df = with_conflicting_columns(documents(spark, odd_rows()))
    input_rows = row_multiset(docs_df)
    data_dir = str(sample_root / "sf0.001")
    outputs = {
        name: row_multiset(transform(spark, docs_df, data_dir).drop("shard", "slot"))
        for name, transform in corpus_pipeline.STAGES
    }
    assert all(rows and rows.keys() <= input_rows.keys() for rows in outputs.values())
    assert all(len(text.split()) >= 50 for _, text, *_ in outputs["quality_rules"])
    texts = [
        (text or "").strip() for _, text, *_ in outputs["near_duplicates"].elements()
    ]
    assert sorted(texts) == sorted({(text or "").strip() for _, text, _ in odd_rows()})
    assert all(
        count / input_rows[row] in (1, 2, 3) for row, count in outputs["mixing"].items()
    )
    assert outputs["decontamination"] == outputs["sharding"] == input_rows
