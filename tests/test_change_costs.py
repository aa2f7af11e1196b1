"""Test that a batch is counted once and change detection runs in tasks of bounded size."""

from pyspark.sql.functions import lit

from tallyhouse.documents.changes import get_changed_facts
from tallyhouse.plans.star_schema import FACT_VOTE
from tests.compare import get_physical_plan, rows


def test_compares_facts_in_bounded_partitions_without_sorting(
    spark, store, small_tasks
):
    def publish_release(facts: list[tuple]):
        facts_df = spark.createDataFrame(
            facts, "viewer_sk bigint, time_sk bigint, vote int"
        )
        constant_columns = {"participant_sk": lit(1), "edition_year": lit(2020)}
        store.replace(FACT_VOTE, facts_df.withColumns(constant_columns))
        return store.latest()

    unchanged_facts = [(viewer_sk, 2, 5) for viewer_sk in range(2, 2000)]
    previous_release = publish_release([*unchanged_facts, (0, 1, 5), (1, 2, 5)])
    changes_df = get_changed_facts(
        previous_release,
        publish_release([*unchanged_facts, (1, 2, None), (2, 1, 7), (3, 3, 8)]),
    )
    assert "20), REPARTITION_BY_NUM" in get_physical_plan(
        changes_df
    ) and ") Sort" not in get_physical_plan(changes_df)
    assert rows(changes_df.select("viewer_sk", "time_sk", "vote", "is_deleted")) == [
        (0, 1, 5, True),
        (1, 2, None, False),
        (2, 1, 7, False),
        (3, 3, 8, False),
    ]
