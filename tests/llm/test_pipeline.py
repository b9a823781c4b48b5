"""Tests for the pipeline stages, and for every operator on empty tables and conflicting columns."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from isotherm.llm import queries
from isotherm.llm.decontamination import find_benchmark_overlap
from isotherm.llm.line_dedup import remove_boilerplate
from isotherm.llm.lm_scoring import encode_corpus, score_corpus, train_language_model
from isotherm.llm.quality import score_quality, train_quality_model
from isotherm.llm.substring_dedup import remove_repeated_passages
from isotherm.llm.tables import read_corpus_table
from isotherm.llm.toxicity import score_toxicity, train_toxicity_model
from isotherm.llm.unigrams import count_words, score_with_unigrams
from isotherm.sources.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text, write_corpus

CONFLICTING_COLUMNS = (
    "key row result size weight target epoch copies position digest fingerprint shard label fold"
    " Score kept n_words spans overlap start end host line page word count ids stint _range a.b"
).split()


@pytest.fixture(scope="module")
def unruly(spark):
    """Build edge-case documents with null and duplicate IDs and conflicting column names."""
    rows = [(n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None,),
        (None, generate_text(1, 60)),
    ]
    rows += [(50, generate_text(2, 60), "b")] * 2 + [(50, generate_text(3, 60), None)]
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return make_df(spark, "documents", rows).select(
        "*", lit("http://a.test").alias("url"), *extra_columns
    )


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    schema, id_counts_by_stage = docs.schema, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        docs = materialize(stage(spark, docs, sample_dir), name)
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    filtered, deduplicated, decontaminated, mixed, stored = id_counts_by_stage

    def collect_ids(query, condition):
        return {
            row.doc_id for row in query(spark, sample_dir).where(condition).collect()
        }

    assert set(filtered) == collect_ids(queries.quality_verdicts, "kept")
    representatives = collect_ids(queries.simhash_groups, "doc_id = component_id")
    assert set(filtered) > set(deduplicated) >= set(filtered) & representatives
    assert set(decontaminated) == set(deduplicated) - collect_ids(
        queries.benchmark_overlap, "contaminated"
    )
    assert (
        len(decontaminated) < len(deduplicated)
        and set(mixed) < set(decontaminated)
        and set(mixed.values()) == {1, 2}
    )
    assert stored == mixed


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_filter_edge_case_rows_without_modifying_them(
    spark, odd_corpus, unruly, stage
):
    result = stage(spark, unruly, odd_corpus)
    assert result.dtypes == unruly.dtypes
    assert set() < set(result.collect()) < set(unruly.collect())


def test_operators_return_one_row_per_edge_case_row(spark, unruly, subwords):
    labels = make_df(
        spark, "labels", [(n, n % 2, n % 2) for n in (0, 1, 3, 13, 50)] + [(None,)]
    )
    corpus = encode_corpus(unruly, subwords)
    results = [
        score_corpus(corpus, train_language_model(corpus)),
        score_with_unigrams(unruly, count_words(unruly)),
        remove_boilerplate(unruly),
        find_benchmark_overlap(
            unruly, make_df(spark, "benchmark", [(None, "one"), (1, None)])
        ),
        score_toxicity(unruly, train_toxicity_model(unruly, labels)),
        remove_repeated_passages(unruly),
        score_quality(unruly, train_quality_model(unruly, labels)),
    ]
    id_counts = Counter(row.doc_id for row in unruly.collect())
    for result in results:
        rows = result.collect()
        assert len({name.lower() for name in result.columns}) == len(result.columns)
        assert Counter(row.doc_id for row in rows) == id_counts
        assert {(row["key"], row["row"], row["a.b"]) for row in rows} == {
            ("extra",) * 3
        }
    assert (
        Counter(
            row.doc_id for row in queries.write_and_checksum_tokens(unruly).collect()
        )
        == id_counts
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.language_model_scores,
        queries.pages_without_boilerplate,
        queries.benchmark_overlap,
        queries.stored_token_ids,
        queries.toxicity_scores,
        queries.documents_without_repeats,
        queries.quality_verdicts,
        queries.simhash_groups,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
