"""Tests for source mixing: targets against reference SQL, and schedule invariants."""

import numpy as np
import pytest

from isotherm.llm import queries
from isotherm.llm.mixing import plan_mix
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import assert_matches_sql, make_df, generate_text


def weights(spark, **weight_by_source):
    return spark.createDataFrame(
        weight_by_source.items(), "source string, weight double"
    )


def test_each_source_is_within_one_document_of_target(spark, corpus_dir):
    result = queries.source_mix(spark, corpus_dir).toArrow()
    assert_matches_sql(result, "source_targets", corpus_dir)

    usage = result.to_pandas()
    assert (
        usage.taken == usage.copies * usage["size"]
    ).all() and usage.copies.max() == 2
    assert 0 <= 1.5 * usage["size"].sum() - usage.taken.sum() < usage["size"].max()
    for _, source_usage in usage[usage["size"] > 0].groupby("source", dropna=False):
        assert (
            abs(source_usage.taken.sum() - source_usage.target.max())
            < source_usage["size"].max()
        )
        assert source_usage.copies.max() - source_usage.copies.min() <= 1


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["hot"] * 300 + ["mid"] * 100 + ["tiny"] * 5 + ["unwanted"] * 5
    return make_df(
        spark,
        "documents",
        [(n, generate_text(n, 10), source) for n, source in enumerate(sources)],
    )


@pytest.fixture(scope="module")
def mix(spark, docs):
    return plan_mix(docs, weights(spark, hot=3.0, mid=1.0, tiny=4.0), max_epochs=2)


def test_redistributes_excess_budget_of_capped_source_by_weight(mix):
    source_totals = mix.usage().groupBy("source", "target").sum("taken")
    assert collect_sorted_rows(source_totals) == [
        ("hot", 3000, 3000),
        ("mid", 1000, 1000),
        ("tiny", 100, 100),
        ("unwanted", 0, 0),
    ]


def test_every_schedule_prefix_preserves_source_proportions(mix):
    schedule = mix.schedule.toPandas().sort_values("position")
    assert list(schedule.position) == list(range(1, 411))
    assert list(schedule.served) == list(schedule["size"].cumsum())
    assert schedule.finish.is_monotonic_increasing
    cumulative_hot_count = (schedule.source == "hot").cumsum()
    assert np.abs(cumulative_hot_count - schedule.position * 300 / 410).max() < 2


def test_mix_depends_on_seed_but_not_partitioning(spark, docs, configure):
    def sample_rows(df, seed):
        mix = plan_mix(
            df, weights(spark, hot=1.0, mid=1.0), budget_share=0.3, seed=seed
        )
        return collect_sorted_rows(mix.apply(df))

    baseline = sample_rows(docs, seed=1)
    assert len(baseline) == 123 and set(baseline) <= set(collect_sorted_rows(docs))
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        sample_rows(docs.union(docs).repartition(7), seed=1)
        == baseline
        != sample_rows(docs, seed=2)
    )
