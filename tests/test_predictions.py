"""Tests for the ML models: accuracy on held-out data and absence of target leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tallyhouse import jobs
from tests import made_up
from tests.compare import assert_close, assert_matches_sql, get_physical_plan, rows
from tests.made_up import Vote, make_vote

HELD_OUT_SCORES = """
SELECT viewer_id, participant_name, avg(vote) AS actual
FROM votes SEMI JOIN participants USING (participant_name)
WHERE viewer_id IS NOT NULL AND vote BETWEEN 1 AND 10
GROUP BY viewer_id, participant_name
WINDOW viewer AS (PARTITION BY viewer_id)
QUALIFY count(*) OVER viewer >= 3
    AND row_number() OVER (viewer ORDER BY min(received_at) DESC, participant_name DESC) = 1
"""
RETURNS = """
SELECT viewer_id, bool_or(edition_year = 2023) AS returned FROM votes
WHERE viewer_id IS NOT NULL GROUP BY ALL HAVING bool_or(edition_year = 2022)
"""
KNOWN_AGE_GROUPS = """
SELECT viewer_id, a.age_group_id AS known_age_group_id
FROM viewers SEMI JOIN votes USING (viewer_id) LEFT JOIN age_groups a USING (age_group_id)
"""
MODE_SHARES = """
SELECT viewer_id, avg((vote_mode = 'Facebook')::INT) AS facebook_share,
       avg((vote_mode = 'Instagram')::INT) AS instagram_share,
       avg((vote_mode = 'TV')::INT) AS tv_share, avg((vote_mode = 'Phone')::INT) AS phone_share
FROM votes WHERE viewer_id IS NOT NULL AND vote_mode IN ('Facebook', 'Instagram', 'TV', 'Phone')
GROUP BY ALL
"""
DAILY_VOTES = """
SELECT vote_date, count(*) AS actual FROM votes
WHERE edition_year = 2023 AND year(vote_date) IN (2023, 2024) GROUP BY ALL
"""
ACCOUNTS = """
SELECT viewer_id, count(received_at) AS vote_rows FROM viewers FULL JOIN votes USING (viewer_id)
WHERE viewer_id IS NOT NULL GROUP BY ALL
"""


@pytest.mark.parametrize(
    ("job", "estimate", "bounds", "facts"),
    [
        (jobs.predict_vote_scores, "predicted", (1, 10), HELD_OUT_SCORES),
        (jobs.predict_returning_voters, "probability", (0, 1), RETURNS),
        (jobs.impute_age_group, "predicted_age_group_id", (1, 4), KNOWN_AGE_GROUPS),
        (jobs.voter_segments, "segment", (1, 5), MODE_SHARES),
        (jobs.forecast_daily_votes, "forecast", (0, 1e6), DAILY_VOTES),
    ],
    ids=["scores", "returning", "age groups", "segments", "forecast"],
)
def test_messy_input_yields_expected_rows_with_predictions_in_bounds(
    spark, messy_dir, as_if_large, job, estimate, bounds, facts
):
    result_df = job(spark, messy_dir)
    assert_matches_sql(result_df.drop(estimate), messy_dir, facts)
    assert result_df.toPandas()[estimate].between(*bounds).all()


def test_predicted_scores_beat_mean_baseline(spark, sample_dir):
    pdf = jobs.predict_vote_scores(spark, sample_dir).toPandas()
    rmse = np.sqrt(((pdf.predicted - pdf.actual) ** 2).mean())
    assert rmse < 0.75 * pdf.actual.std()


def test_held_out_score_does_not_leak_into_prediction(spark, write_sources):
    def predict(held_out_score: int) -> list[tuple]:
        votes = [
            make_vote(1, "Ash", 2019, 9),
            make_vote(1, "Bay", 2020, 7),
            make_vote(1, "Cyd", 2021, held_out_score),
        ]
        return rows(
            jobs.predict_vote_scores(spark, write_sources(votes=votes)).drop("actual")
        )

    assert_close(predict(1), predict(10))


def test_returning_voter_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    pdf = jobs.predict_returning_voters(spark, sample_dir).toPandas()
    positives, negatives = (
        pdf.probability[pdf.returned == label].to_numpy() for label in (True, False)
    )
    auc = (1 + np.sign(np.subtract.outer(positives, negatives)).mean()) / 2
    assert auc >= 0.7
    assert abs(pdf.probability.mean() - pdf.returned.mean()) <= 0.1


def test_future_editions_do_not_leak_into_return_probability(
    spark, messy_dir, write_sources
):
    tables = made_up.generate_messy_contest()
    tables["votes"] = [
        row for row in tables["votes"] if (row.edition_year or 0) <= 2022
    ]
    with_future, without_future = (
        rows(jobs.predict_returning_voters(spark, source_dir).drop("returned"))
        for source_dir in (messy_dir, write_sources(**tables))
    )
    assert_close(with_future, without_future)


def test_age_group_imputation_beats_majority_class_baseline(spark, sample_dir):
    imputed_df = jobs.impute_age_group(spark, sample_dir)
    assert "Python" not in get_physical_plan(imputed_df)
    pdf = imputed_df.toPandas()
    assert pdf.predicted_age_group_id.notna().all()
    labelled = pdf.dropna()
    accuracy = (labelled.known_age_group_id == labelled.predicted_age_group_id).mean()
    assert (
        accuracy
        >= labelled.known_age_group_id.value_counts(normalize=True).max() + 0.25
    )


def test_age_group_imputation_excludes_own_label(spark, write_sources):
    source_dir = write_sources(viewers=[(1, 2, 1), (2, None, 1), (3, 9, 1)])
    assert rows(jobs.impute_age_group(spark, source_dir)) == [
        (1, 2, None),
        (2, None, 2),
        (3, None, 2),
    ]


def test_segmentation_converges_to_compact_clusters(spark, sample_dir):
    pdf = jobs.voter_segments(spark, sample_dir).toPandas()
    shares = pdf.filter(like="_share")
    centroids = shares.groupby(pdf.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(pdf)), pdf.segment - 1]
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_distances.sum()
        <= 0.25 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, write_sources):
    votes = [Vote(1), Vote(2), Vote(3, vote_mode="Facebook")]
    segments_df = jobs.voter_segments(spark, write_sources(votes=votes)).select(
        "viewer_id", "segment"
    )
    assert rows(segments_df) == [(1, 2), (2, 2), (3, 1)]


def test_daily_forecast_error_is_within_tolerance(spark, sample_dir):
    pdf = jobs.forecast_daily_votes(spark, sample_dir).toPandas()
    assert (pdf.forecast - pdf.actual).abs().sum() <= 0.2 * pdf.actual.sum()


@pytest.mark.parametrize("actual", [1, 40])
def test_forecast_follows_history_regardless_of_outlier_dates_and_actuals(
    spark, write_sources, actual
):
    counts_by_edition = {
        2022: {date(2022, 11, 5): 10, date(2022, 11, 6): 2, date(2022, 11, 12): 30},
        2023: dict.fromkeys(
            [
                date(2023, 11, 4),
                date(2023, 11, 5),
                date(2023, 11, 11),
                date(2024, 8, 1),
            ],
            actual,
        ),
    }
    votes = [
        make_vote(1, "Ash", year, vote_date=day)
        for year, daily_counts in counts_by_edition.items()
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    forecast_rows = rows(jobs.forecast_daily_votes(spark, write_sources(votes=votes)))
    assert [forecast for _, _, forecast in forecast_rows] == pytest.approx(
        [10, 2, 30, 0]
    )


def test_every_account_gets_a_suspicion_score(spark, any_dir):
    result_df = jobs.flag_suspicious_voters(spark, any_dir)
    assert_matches_sql(result_df.select("viewer_id", "vote_rows"), any_dir, ACCOUNTS)
    scores = result_df.toPandas()
    assert scores.notna().all().all()
    assert scores.is_flagged.mean() < 0.05


def test_injected_fraud_accounts_are_flagged_with_correct_reasons(spark, write_sources):
    # Synthetic accounts: 300 normal ones and seven that each trigger one fraud signal.
    def make_votes(
        viewer_id,
        count=20,
        start=datetime(2020, 5, 1, 20),
        gap=timedelta(days=1),
        **overrides
    ):
        start += timedelta(microseconds=viewer_id)
        return [
            Vote(viewer_id, received_at=start + n * gap, **overrides)
            for n in range(count)
        ]

    votes = [
        row
        for viewer_id in range(100, 400)
        for row in make_votes(viewer_id, 5 + viewer_id % 20)
    ]
    votes += make_votes(1, count=2000)
    votes += make_votes(2, gap=timedelta(seconds=1))
    votes += make_votes(3, start=datetime(2020, 5, 1, 3))
    votes += make_votes(4, vote_mode="Script")
    votes += make_votes(5, vote=10)
    votes += make_votes(6) + [row._replace(viewer_id=7) for row in make_votes(6)]
    pdf = jobs.flag_suspicious_voters(spark, write_sources(votes=votes)).toPandas()
    flagged = pdf[pdf.is_flagged].set_index("viewer_id").reasons.to_dict()
    expected_reasons = [
        "volume",
        "rapid",
        "night",
        "mode",
        "score",
        "lockstep",
        "lockstep",
    ]
    assert flagged == dict(enumerate(expected_reasons, start=1))
    assert set(pdf.nlargest(7, "suspicion").viewer_id) == set(flagged)
