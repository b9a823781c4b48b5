"""Query plan tests for shuffles of document text, which dominate corpus job cost at scale."""

import re

import pytest

import corpus_pipeline
from isotherm.llm.tables import read_corpus_table


@pytest.fixture
def plan_of(spark, odd_corpus, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain(stage) -> str:
        stage(
            spark, read_corpus_table(spark, odd_corpus, "documents"), odd_corpus
        ).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.keep_good_quality, corpus_pipeline.keep_uncontaminated]
)
def test_filters_evaluate_udf_once_without_shuffle(plan_of, stage):
    plan = plan_of(stage)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.mix_sources]
)
def test_selection_stages_shuffle_text_only_for_join(plan_of, stage):
    plan = plan_of(stage)
    assert re.findall(r"\w+Join|\w+Aggregate|Exchange", plan) == [
        "SortMergeJoin",
        *["Exchange"] * 2,
    ]
