"""Tests for benchmark overlap against reference SQL. Questions and answers are synthetic."""

from isotherm.llm import queries
from isotherm.llm.decontamination import drop_contaminated, find_benchmark_overlap
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import assert_matches_sql, documents, make_df, generate_text


def test_benchmark_overlap_matches_sql(spark, corpus_dir):
    result = queries.benchmark_overlap(spark, corpus_dir).toArrow()
    assert_matches_sql(result, "benchmark_overlap", corpus_dir)
    assert set(result["contaminated"].to_pylist()) == {False, True}


def test_question_and_answer_spans_map_to_original_text(spark):
    benchmark = spark.createDataFrame(
        [
            ("q1", "Which café lies north of it?", "the blue one"),
            (None, "nameless", None),
        ],
        "item_id string, question string, answer string",
    )
    texts = [
        "😀 é: WHICH  café,lies\nnorth of!! … The blue-one.",
        "bathe blue ones",
        "Nameless",
    ]
    result = find_benchmark_overlap(
        documents(spark, texts), benchmark, ("question", "answer"), 4
    )
    assert [
        (
            [row.text[span.start : span.end] for span in row.spans],
            row.n_hit,
            row.item_ids,
        )
        for row in result.orderBy("doc_id").collect()
    ] == [
        (["WHICH  café,lies\nnorth of", "The blue-one"], 8, ["q1"]),
        ([], 0, []),
        (["Nameless"], 1, []),
    ]


def test_chunked_benchmark_matches_single_automaton(spark):
    words = generate_text(1, 60).split()
    items = [(start, " ".join(words[start : start + 12])) for start in (0, 8, 30, 42)]
    docs = documents(spark, [generate_text(1, 60), generate_text(2, 60)])
    benchmark = make_df(spark, "benchmark", items)
    unchunked, chunked = (
        collect_sorted_rows(
            find_benchmark_overlap(docs, benchmark, max_item_bytes=max_bytes)
        )
        for max_bytes in (9999, 100)
    )
    assert unchunked == chunked
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark)
    ) == collect_sorted_rows(docs.where("doc_id = 1"))
