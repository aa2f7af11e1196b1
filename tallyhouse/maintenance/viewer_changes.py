"""Derive current viewers, viewer history and point-in-time vote counts from the account change log.

Changes are applied in order of ``changed_at``, then ``change_id``, regardless of arrival order.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    last,
    lit,
    struct,
    when,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.sizing import fits_broadcast
from tallyhouse.operators.timelines import get_latest_per_key, build_validity_periods
from tallyhouse.schemas import (
    DATE,
    LONG,
    TIMESTAMP,
    VIEWER_CHANGES,
    VIEWERS,
    build_schema,
)
from tallyhouse.sources.deliveries import split_at_median
from tallyhouse.sources.store import Store, Table
from tallyhouse.sources.tables import Sources

# The latest state of each account. Closed accounts are kept as tombstones and every row records its
# last change, so a late-arriving older change cannot overwrite newer state.
VIEWER_ACCOUNTS = Table("viewer_accounts", VIEWER_CHANGES)
VIEWER_HISTORY = Table(
    "viewer_history",
    build_schema(
        viewer_id=LONG,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        age_group_id=LONG,
        county_id=LONG,
    ),
)

CHANGE_ORDER = ("changed_at", "change_id")
ATTRIBUTES = ("age_group_id", "county_id")


def _viewers_to_initial_changes(viewers: DataFrame) -> DataFrame:
    """Convert viewers to changes with a null ID and timestamp, which sort before logged changes."""
    return viewers.withColumns(
        {
            "change_id": lit(None).cast(LONG),
            "changed_at": lit(None).cast(TIMESTAMP),
            "is_deleted": lit(False),
        }
    )


def store_viewers(store: Store, viewers: DataFrame) -> None:
    """Initialise the accounts table from the viewers' state at registration."""
    store.replace(VIEWER_ACCOUNTS, _viewers_to_initial_changes(viewers))


def apply_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into the accounts. For small batches, only affected accounts are shuffled."""

    def upsert(existing: DataFrame) -> DataFrame:
        return get_latest_per_key(
            existing.unionByName(changes), ["viewer_id"], CHANGE_ORDER
        )

    if not fits_broadcast(changes.select("viewer_id")):
        return upsert(accounts)
    changed_ids = broadcast(changes.select("viewer_id").distinct())
    affected = accounts.join(changed_ids, "viewer_id", "left_semi")
    return accounts.join(changed_ids, "viewer_id", "left_anti").unionByName(
        upsert(affected)
    )


def merge_changes(store: Store, changes: DataFrame) -> None:
    """Merge changes into the accounts table. Idempotent and independent of order and batching."""
    with store.draft() as draft:
        draft.replace(
            VIEWER_ACCOUNTS, apply_changes(draft.read(VIEWER_ACCOUNTS), changes)
        )


def get_open_accounts(store: Store) -> DataFrame:
    """Return the open accounts, each with the ID of its latest change, if any."""
    accounts = store.read(VIEWER_ACCOUNTS).filter(~col("is_deleted"))
    return accounts.select(*VIEWERS.names, col("change_id").alias("last_change_id"))


def merge_viewer_changes(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Merge the logged inserts, updates and deletes into the stored viewers in two batches."""
    sources = Sources(spark, source_dir)
    store = Store(spark, target)
    store_viewers(store, sources.read("viewers"))
    for changes in split_at_median(sources.read("viewer_changes"), "change_id"):
        merge_changes(store, changes)
    return get_open_accounts(store)


def viewer_history(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each account's age group and county.

    ``valid_from`` is inclusive and null for the state at registration; ``valid_to`` is exclusive
    and null for the current period. Periods in which an account was closed are omitted.
    """
    sources = Sources(spark, source_dir)
    changes = get_latest_per_key(
        sources.read("viewer_changes"), ["viewer_id", "changed_at"], ["change_id"]
    )
    events = _viewers_to_initial_changes(sources.read("viewers")).unionByName(changes)
    periods = build_validity_periods(
        events, "viewer_id", "changed_at", ["is_deleted", *ATTRIBUTES]
    )
    return Store(spark, target).replace(
        VIEWER_HISTORY, periods.filter(~col("is_deleted"))
    )


def votes_by_county_at_vote_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count votes by edition and the viewer's county as of the start of the voting day.

    Votes from accounts that were closed or unknown at that time are excluded. ``changed_votes``
    counts the votes whose county came from the change log. Votes and changes are both reduced to
    daily grain before the union, so the number of days bounds each viewer's window partition.
    """
    sources = Sources(spark, source_dir)
    daily_votes = (
        sources.read("votes")
        .filter(all_not_null("viewer_id", "vote_date"))
        .groupBy("viewer_id", col("vote_date").alias("day"), "edition_year")
        .agg(count("vote").alias("votes"))
    )
    # A change takes effect at the first midnight at or after its timestamp.
    effective_date = date_add(
        (col("changed_at") - lit(timedelta(microseconds=1))).cast(DATE), 1
    )
    changes = sources.read("viewer_changes").withColumn("day", effective_date)
    states = union_by_name(
        [
            _viewers_to_initial_changes(sources.read("viewers")),
            get_latest_per_key(changes, ["viewer_id", "day"], CHANGE_ORDER),
        ]
    )
    state = struct(
        "county_id", "is_deleted", col("change_id").isNotNull().alias("is_edit")
    )
    timeline = union_by_name(
        [daily_votes, states.select("viewer_id", "day", state.alias("home"))]
    )

    as_of_window = (
        Window.partitionBy("viewer_id")
        .orderBy("day", col("home").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled = timeline.withColumn(
        "home", last("home", ignorenulls=True).over(as_of_window)
    )
    changed_votes = when(col("home.is_edit"), col("votes")).otherwise(0)
    return (
        forward_filled.filter(all_not_null("votes") & ~col("home.is_deleted"))
        .groupBy("edition_year", "home.county_id")
        .agg(
            F.sum("votes").alias("total_votes"),
            F.sum(changed_votes).alias("changed_votes"),
        )
    )
