"""Reference DuckDB queries that the tests use to verify the output of this package's jobs."""

from tallyhouse.plans.plain_sql import COST, STAR

ALL_VOTES = "SELECT * FROM votes"

PRICED_VOTES = f"SELECT *, {COST} AS cost FROM votes"

WIDENED_STAGING_ROWS = """
SELECT viewer_id, participant_name, vote_date, nullif(vote_category, 1) AS vote_category FROM votes
"""

TOTALS_PER_VIEWER = """
SELECT viewers.*, count(received_at) AS vote_rows, count(vote) AS total_votes
FROM viewers LEFT JOIN votes USING (viewer_id) GROUP BY ALL
"""

EDITIONS_AFTER_RELOAD = f"""
SELECT edition_year, count(*) AS vote_rows, sum({COST})::DECIMAL(20, 2) AS total_income,
       max(received_at) AS last_received_at
FROM votes WHERE received_at < '2022-01-01' OR edition_year = 2021 GROUP BY ALL
"""

CURRENT_VIEWERS = """
SELECT *, NULL::BIGINT AS last_change_id FROM viewers ANTI JOIN viewer_changes USING (viewer_id)
UNION ALL
SELECT viewer_id, age_group_id, county_id, change_id FROM viewer_changes
QUALIFY row_number() OVER (PARTITION BY viewer_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND NOT is_deleted
"""

VIEWER_PERIODS = """
WITH events AS (
    SELECT viewer_id, NULL::TIMESTAMP AS since, false AS is_deleted, age_group_id, county_id
    FROM viewers
    UNION ALL
    SELECT viewer_id, changed_at, is_deleted, age_group_id, county_id FROM viewer_changes
    QUALIFY row_number() OVER (PARTITION BY viewer_id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT * FROM events
    WINDOW life AS (PARTITION BY viewer_id ORDER BY since NULLS FIRST)
    QUALIFY lag(is_deleted) OVER life IS DISTINCT FROM is_deleted
        OR lag(age_group_id) OVER life IS DISTINCT FROM age_group_id
        OR lag(county_id) OVER life IS DISTINCT FROM county_id
)
SELECT viewer_id, since AS valid_from,
       lead(since) OVER (PARTITION BY viewer_id ORDER BY since NULLS FIRST) AS valid_to,
       age_group_id, county_id
FROM turns QUALIFY NOT is_deleted
"""

VOTES_BY_COUNTY_AT_VOTE_TIME = """
WITH edits AS (
    SELECT * FROM viewer_changes
    QUALIFY row_number() OVER (PARTITION BY viewer_id, changed_at ORDER BY change_id DESC) = 1
), placed AS (
    SELECT v.edition_year, v.vote, c.change_id, c.is_deleted, w.viewer_id AS listed_id,
           if(c.change_id IS NULL, w.county_id, c.county_id) AS county_id
    FROM votes v
    LEFT JOIN viewers w ON w.viewer_id = v.viewer_id
    ASOF LEFT JOIN edits c ON c.viewer_id = v.viewer_id AND c.changed_at <= v.vote_date::TIMESTAMP
    WHERE v.vote_date IS NOT NULL
)
SELECT edition_year, county_id, count(vote) AS total_votes,
       count(vote) FILTER (change_id IS NOT NULL) AS changed_votes
FROM placed WHERE NOT coalesce(is_deleted, listed_id IS NULL) GROUP BY ALL
"""

STORED_VOTES_AFTER_ERASURE = f"""{STAR}, closed AS (
    SELECT viewer_id, true AS is_closed FROM viewer_changes
    GROUP BY viewer_id HAVING first(is_deleted ORDER BY changed_at DESC, change_id DESC)
), held AS (
    SELECT unnest(['facts', 'documents']) AS store, viewer_id, edition_year, vote FROM facts
    UNION ALL SELECT 'view', viewer_id, edition_year, vote FROM facts WHERE edition_year <> 0
    UNION ALL SELECT 'rejects', viewer_id, edition_year, vote
    FROM votes ANTI JOIN facts USING (viewer_id, vote_category, participant_name, vote_date)
)
SELECT store, edition_year, count(*) AS rows_before, count(*) - count(is_closed) AS rows_after,
       (sum(vote) FILTER (is_closed IS NULL))::BIGINT AS vote_sum
FROM held LEFT JOIN closed USING (viewer_id) GROUP BY ALL
"""
