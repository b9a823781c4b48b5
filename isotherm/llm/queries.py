"""Predefined corpus queries. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, lower, lpad, sha2, size

from isotherm.llm import (
    decontamination,
    line_dedup,
    lm_scoring,
    mixing,
    quality,
    simhash,
    substring_dedup,
    token_store,
    toxicity,
    unigrams,
)
from isotherm.llm.boosted_trees import BoostedTrees
from isotherm.llm.frames import document_key
from isotherm.llm.subwords import Subwords
from isotherm.llm.tables import read_corpus_table
from isotherm.llm.web_pages import extract_visible_text
from isotherm.sources.workspace import make_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
END_ID = 2


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of the sources."""
    return plan_standard_mix(read_corpus_table(spark, data_dir, "documents")).usage()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the attention and word unigram models.

    Both models are trained on the same six of seven folds.
    """
    docs = _texts(spark, data_dir).withColumns(
        {"held_out": _in_fold(7, 2), "key": document_key()}
    )
    word_counts = unigrams.count_words(docs.where(~col("held_out")))
    unigram_scores = unigrams.score_with_unigrams(docs, word_counts)
    corpus = lm_scoring.encode_corpus(docs, Subwords.load(spark))
    model = lm_scoring.train_language_model(corpus.where("held_out", False))
    lm_scores = lm_scoring.score_corpus(corpus, model).drop("doc_id", "held_out")
    return unigram_scores.join(lm_scores.dropDuplicates(["key"]), "key").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(word_counts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_subwords",
        "perplexity",
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text and remove lines found on most pages of its host."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", extract_visible_text(col("html")).alias("text")
    )
    return line_dedup.remove_boilerplate(texts)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with overlap counts and matched items."""
    overlap = decontamination.find_benchmark_overlap(
        _texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a token store and read back each document's location, length and checksum."""
    return write_and_checksum_tokens(_texts(spark, data_dir), output)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability with evidence, holding out 20% of the labels."""
    docs = _texts(spark, data_dir)
    held_out = _in_fold(5, 0)
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, train_labels)
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "terms",
        "neighbours",
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return substring_dedup.remove_repeated_passages(_texts(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules and model."""
    scored = quality.score_quality(
        _texts(spark, data_dir), quality_model(spark, data_dir)
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *stat_cols, "base_failed", "kept", "quality_score")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan the mix with the standard source weights, budget and epoch limit."""
    weights = mixing.cycle_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, BUDGET_SHARE, MAX_EPOCHS)


def quality_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train the quality model on the labelled documents in ``data_dir``."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return quality.train_quality_model(_texts(spark, data_dir), labels)


def write_and_checksum_tokens(docs: DataFrame, output: str | None = None) -> DataFrame:
    """Write a token store, by default to a shared scratch path, and checksum its token ids."""
    spark = docs.sparkSession
    path = output or make_scratch_path(spark, "token-store")
    store = token_store.write_token_store(docs, path, Subwords.load(spark), END_ID)
    return store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold; false for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
