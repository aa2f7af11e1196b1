"""Jobs that apply each text operator to a table in a corpus directory and report per row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, length, lit, sha2, size

from tallyhouse.llm import warc
from tallyhouse.llm.class_model import fit_class_model, score_texts
from tallyhouse.llm.columns import WORD_PATTERN, extract_matches, text_or_empty
from tallyhouse.llm.decontamination import flag_contamination
from tallyhouse.llm.languages import UNDETERMINED, fit_dictionaries, identify_languages
from tallyhouse.llm.licences import scan_licences
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.mixing import plan_mix, assign_round_robin_weights
from tallyhouse.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from tallyhouse.llm.quality import fit_log_ratios, assess_quality
from tallyhouse.llm.substrings import remove_repeated_passages
from tallyhouse.llm.tables import read_table
from tallyhouse.sources.scratch import ScratchSpace

# Mixing weights, assigned to sources in round-robin order.
SOURCE_WEIGHTS = (5, 2, 1)


def assign_fold(n_folds: int) -> Column:
    """Assign each document a deterministic cross-validation fold by hashing its id."""
    return crc32(col("doc_id").cast("string")) % n_folds


def read_trusted_doc_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ids of the documents labelled as high quality."""
    return (
        read_table(spark, source_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )


def _read_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents").select("doc_id", "text")


def mix_sources(
    spark: SparkSession,
    source_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    seed: int = 0,
) -> DataFrame:
    """Plan a data mix the same size as the corpus, with at most three copies of each document."""
    docs = read_table(spark, source_dir, "documents")
    plan = plan_mix(docs, assign_round_robin_weights(docs, weights), seed=seed)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def judge_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute quality metrics and mark documents that resemble the trusted set as ``kept``."""
    docs = _read_texts(spark, source_dir)
    scored_docs = assess_quality(
        docs, fit_log_ratios(docs, read_trusted_doc_ids(spark, source_dir))
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_docs.select(
        "doc_id", *metric_cols, "base_failed", "kept", "log_ratio"
    )


def normalise_and_report_pages(
    archives: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Normalise the listed archives into ``output_dir`` and read them back as one row per page."""
    output_dir = output_dir or ScratchSpace(archives.sparkSession).new_path("archives")
    return warc.read_records(warc.normalise_archives(archives, output_dir)).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def predict_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit language dictionaries on four of five folds and predict every document's language.

    ``lang_pred`` is the closest language and ``score`` is its margin. ``rejected`` is true when
    the margin is too small to be reliable.
    """
    docs = read_table(spark, source_dir, "documents").withColumn(
        "held_out", assign_fold(5) == 0
    )
    dictionaries = fit_dictionaries(docs.filter(~col("held_out")))
    return identify_languages(
        docs.select("doc_id", "held_out", "text"), dictionaries
    ).select(
        "doc_id",
        "held_out",
        col("closest").alias("lang_pred"),
        col("margin").alias("score"),
        (col("language") == UNDETERMINED).alias("rejected"),
    )


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a class-based language model on six of seven folds and score every document."""
    docs = _read_texts(spark, source_dir)
    is_held_out = assign_fold(7) == 2
    model = fit_class_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def find_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licences(_read_texts(spark, source_dir)).drop("text")


def find_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched term count and matched benchmark items."""
    benchmark = read_table(spark, source_dir, "benchmark")
    flagged = flag_contamination(_read_texts(spark, source_dir), benchmark)
    n_matched = size("matched_terms").cast("long").alias("n_matched_terms")
    return flagged.select("doc_id", "contaminated", n_matched, "item_ids")


def cut_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones and hash the remaining words."""
    deduplicated = remove_repeated_passages(_read_texts(spark, source_dir))
    return deduplicated.withColumn(
        "kept", extract_matches(text_or_empty(), WORD_PATTERN)
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def group_near_duplicates(
    spark: SparkSession,
    source_dir: str,
    shingle_words: int = 3,
    threshold: float = 0.85,
) -> DataFrame:
    """Give each document its group of near duplicates, of which the smallest id is kept."""
    return find_near_duplicate_groups(
        _read_texts(spark, source_dir), SimilarityConfig(shingle_words, threshold)
    )


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(read_table(spark, source_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
