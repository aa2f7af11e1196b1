"""Resumable end-to-end warehouse pipeline: star schema, reports, export, view and selector."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tallyhouse.documents.export import (
    VOTE_DOCUMENTS,
    read_document_lines,
    read_documents,
    write_documents,
)
from tallyhouse.documents.selectors import (
    DEFAULT_FIELDS,
    DEFAULT_SELECTOR,
    select_documents,
)
from tallyhouse.documents.views import (
    DEFAULT_VIEW_KEY,
    VIEW_INPUT_COLUMNS,
    YEAR_VIEW,
    read_year_view,
    write_year_view,
)
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.rebuild import STAR_TABLES, write_star
from tallyhouse.plans.reports import (
    age_and_county_report,
    home_county_report,
    income_report,
)
from tallyhouse.plans.star_schema import FACT_VOTE, KEY_MAPS
from tallyhouse.schemas import AMOUNT, INT, LONG, STRING, build_schema
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Location
from tallyhouse.sources.store import Draft, Release, Store, Table
from tallyhouse.sources.tables import STAR_SOURCES, Sources

AGE_AND_COUNTY_REPORT = Table(
    "votes_by_age_and_county",
    build_schema(
        edition_year=LONG, age_group=STRING, viewer_county=STRING, total_votes=LONG
    ),
)
HOME_COUNTY_REPORT = Table(
    "home_county_votes",
    build_schema(
        participant_name=STRING,
        participant_county=STRING,
        total_votes=LONG,
        audience_votes=LONG,
    ),
)
INCOME_REPORT = Table(
    "income_by_county",
    build_schema(
        edition_year=LONG,
        viewer_county=STRING,
        viewer_category=STRING,
        total_income=AMOUNT,
    ),
)
STORED_REPORTS = (AGE_AND_COUNTY_REPORT, HOME_COUNTY_REPORT, INCOME_REPORT)
SELECTOR_MATCHES = Table("selector_matches", build_schema(vote=INT, viewer_sk=LONG))

QUERYABLE_TABLES = (
    *STAR_TABLES,
    *KEY_MAPS,
    VOTE_DOCUMENTS,
    YEAR_VIEW,
    *STORED_REPORTS,
    SELECTOR_MATCHES,
)


def register_views(release: Release) -> None:
    """Register a release's warehouse tables as temporary views with the same names."""
    for table in QUERYABLE_TABLES:
        if table.name in release.folders:
            release.read(table).createOrReplaceTempView(table.name)


def _write_reports(draft: Draft) -> None:
    run_concurrently(
        draft.root.spark,
        lambda: draft.replace(AGE_AND_COUNTY_REPORT, age_and_county_report(draft)),
        lambda: draft.replace(HOME_COUNTY_REPORT, home_county_report(draft)),
        lambda: draft.replace(INCOME_REPORT, income_report(draft)),
    )


def _write_view(draft: Draft) -> None:
    write_year_view(draft, read_documents(draft, "doc_id", *VIEW_INPUT_COLUMNS))


def _write_selector_matches(draft: Draft) -> None:
    matches = select_documents(
        read_document_lines(draft), DEFAULT_SELECTOR, DEFAULT_FIELDS
    )
    draft.replace(SELECTOR_MATCHES, matches)


def compute_control_totals(release: Release) -> DataFrame:
    """Return one control total per stage, computed from the stage's stored output."""
    reported_votes = coalesce(F.sum("total_votes"), lit(0))
    totals_by_stage = {
        "star": release.read(FACT_VOTE).agg(count("*")),
        "reports": release.read(AGE_AND_COUNTY_REPORT).agg(reported_votes),
        "export": read_document_lines(release).agg(count("*")),
        "view": read_year_view(release, DEFAULT_VIEW_KEY).agg(count("*")),
        "selector": release.read(SELECTOR_MATCHES).agg(count("*")),
    }
    return union_by_name(
        total_df.toDF("total").select(lit(stage).alias("stage"), "total")
        for stage, total_df in totals_by_stage.items()
    )


def run_warehouse(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run star load, reports, export, view and selector in order, and return control totals.

    Each stage commits its output together with a checkpoint. Rerunning with the same ``run_id``
    resumes after the last completed stage; a new id starts from the beginning. The id defaults to
    a fingerprint of the source files, so changed sources start a new run. If another job has since
    modified a stage's output, that stage and all later ones are rerun.
    """
    sources = Sources(spark, source_dir)
    store = Store(spark, target)
    run_id = run_id or " ".join(
        Location(spark, sources.path(table)).fingerprint() for table in STAR_SOURCES
    )
    stages = (
        (lambda draft: write_star(draft, sources, sources.read("votes")), STAR_TABLES),
        (_write_reports, STORED_REPORTS),
        (write_documents, [VOTE_DOCUMENTS]),
        (_write_view, [YEAR_VIEW]),
        (_write_selector_matches, [SELECTOR_MATCHES]),
    )

    def build_checkpoint(release: Release, tables: Sequence[Table]) -> list[str]:
        return [
            run_id,
            *(name for table in tables for name in release.folders.get(table.name, [])),
        ]

    tracked_tables = []
    for stage_number, (run_stage, tables) in enumerate(stages, start=1):
        release, checkpoint_key = store.latest(), f"warehouse stage {stage_number}"
        tracked_tables += tables
        if release.marks.get(checkpoint_key) != build_checkpoint(
            release, tracked_tables
        ):
            with store.draft() as draft:
                run_stage(draft)
                draft.marks[checkpoint_key] = build_checkpoint(draft, tracked_tables)
    return compute_control_totals(store.latest())
