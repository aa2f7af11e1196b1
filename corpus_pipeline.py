"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the Spark session, the previous stage's output and the corpus directory. See the
underlying operator's docstring for how it handles nulls, long texts, ties and duplicate rows. Extra
columns pass through unchanged regardless of their names, and empty input produces empty output.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tallyhouse.llm.decontamination import flag_contamination
from tallyhouse.llm.jobs import SOURCE_WEIGHTS, read_trusted_doc_ids
from tallyhouse.llm.mixing import plan_mix, explode_copies, assign_round_robin_weights
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.quality import fit_log_ratios, assess_quality
from tallyhouse.llm.substrings import remove_repeated_passages
from tallyhouse.llm.tables import read_table
from tallyhouse.sources.scratch import ScratchSpace

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

PIPELINE_COLUMNS = ("doc_id", "text", "source", "n_chars", "repetition")


def _preserve_extra_columns(stage: Stage) -> Stage:
    """Temporarily rename extra columns so that columns added by a stage cannot overwrite them."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        original_names = {
            c if c in PIPELINE_COLUMNS else f"other_{i}": c
            for i, c in enumerate(docs.columns)
        }
        result = stage(spark, docs.toDF(*original_names), sf_dir)
        return result.toDF(
            *(original_names.get(column, column) for column in result.columns)
        )

    return wrapper


@_preserve_extra_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or too dissimilar to the trusted set."""
    log_ratios = fit_log_ratios(docs, read_trusted_doc_ids(spark, sf_dir))
    return assess_quality(docs, log_ratios).filter("kept").select(*docs.columns)


@_preserve_extra_columns
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each group of near duplicates: five-word shingles, Jaccard 0.8."""
    return drop_near_duplicates(docs)


@_preserve_extra_columns
def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document, and drop documents this empties."""
    is_modified = col("n_removed") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    deduplicated = remove_repeated_passages(docs).withColumn("n_chars", n_chars)
    return deduplicated.filter(~is_modified | (col("text") != "")).select(*docs.columns)


@_preserve_extra_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that overlap a benchmark item."""
    flagged = flag_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged.filter(~col("contaminated")).select(*docs.columns)


@_preserve_extra_columns
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row for each ``repetition`` of a document in the weighted mix."""
    plan = plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    return explode_copies(plan).select(*docs.drop("repetition").columns, "repetition")


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    scratch = ScratchSpace(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), name)
    return docs
