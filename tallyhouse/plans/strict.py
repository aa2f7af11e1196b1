"""All-or-nothing full refresh, for cases where a partially loaded star schema is unacceptable."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, length, lit, split

from tallyhouse.functions.columns import concat_true_names
from tallyhouse.functions.votes import is_invalid_year
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.rebuild import publish_star
from tallyhouse.plans.screening import Lookups, mode_too_long, validate_votes
from tallyhouse.schemas import (
    MAX_LABEL_LENGTH,
    MAX_NAME_LENGTH,
    STRING,
    VOTES,
    build_schema,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.store import Release, Store, Table
from tallyhouse.sources.tables import Sources

INVALID_VOTES = Table("offending_votes", build_schema(VOTES, rules=STRING))
INVALID_LABELS = Table(
    "offending_labels", build_schema(table_name=STRING, label=STRING, rules=STRING)
)

LABEL_RULE = "label_too_long"
LABEL_LIMITS = (
    ("participants", "participant_name", MAX_NAME_LENGTH),
    ("counties", "county_name", MAX_LABEL_LENGTH),
    ("age_groups", "age_group", MAX_LABEL_LENGTH),
)


def _build_vote_rules() -> dict[str, Column]:
    """Map each rule name to its violation predicate on the output of ``validate_votes``."""
    return {
        "participant_missing": col("name_matches") == 0,
        "participant_ambiguous": col("name_matches") > 1,
        "date_missing": col("date_matches") == 0,
        "date_ambiguous": col("date_matches") > 1,
        "viewer_missing": ~col("has_viewer"),
        "repeated_key": col("is_repeated"),
        "mode_too_long": mode_too_long(),
        "year_invalid": is_invalid_year(col("edition_year")),
    }


def _find_invalid_votes(sources: Sources, scratch: ScratchSpace) -> DataFrame:
    votes = sources.read("votes")
    validated = validate_votes(votes, Lookups.of_sources(sources, votes, scratch))
    return validated.withColumn("rules", concat_true_names(_build_vote_rules())).filter(
        col("rules") != ""
    )


def _find_invalid_labels(sources: Sources) -> DataFrame:
    labels = union_by_name(
        sources.read(table)
        .filter(length(column) > max_length)
        .select(lit(table).alias("table_name"), col(column).alias("label"))
        for table, column, max_length in LABEL_LIMITS
    )
    return labels.withColumn("rules", lit(LABEL_RULE))


def _count_violations(release: Release) -> dict[str, int]:
    invalid_rows = union_by_name(
        release.read(table) for table in (INVALID_VOTES, INVALID_LABELS)
    )
    violations = invalid_rows.select(explode(split("rules", ",")).alias("rule"))
    counts = dict(violations.groupBy("rule").count().collect())
    return {rule: counts.get(rule, 0) for rule in (*_build_vote_rules(), LABEL_RULE)}


def rebuild_star_strict(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish a new star schema only if all source rows pass lookup, key and column limit checks.

    Any invalid rows are stored alongside the existing star schema, which is then left unchanged.
    Returns each rule's violation count and whether the star schema was published.
    """
    sources = Sources(spark, source_dir)
    with ScratchSpace(spark) as scratch, Store(spark, target).draft() as draft:
        run_concurrently(
            spark,
            lambda: draft.replace(INVALID_VOTES, _find_invalid_votes(sources, scratch)),
            lambda: draft.replace(INVALID_LABELS, _find_invalid_labels(sources)),
        )
    violations = _count_violations(draft)
    is_valid = not any(violations.values())
    if is_valid:
        publish_star(spark, source_dir, draft.root.path)
    report = pa.table(
        {"rule": list(violations), "violations": list(violations.values())}
    )
    return spark.createDataFrame(report).withColumn("published", lit(is_valid))
