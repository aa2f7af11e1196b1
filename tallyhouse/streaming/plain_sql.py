"""DuckDB reference queries that the tests compare with the output of this package's jobs."""

from tallyhouse.analytics.plain_sql import TALLIED_VOTES
from tallyhouse.documents.plain_sql import DOCS_CTE
from tallyhouse.plans.plain_sql import COST

ENRICHED_VOTES = f"""
WITH acts AS (
    SELECT participant_name, county_name AS participant_county
    FROM participants JOIN counties USING (county_id)
    QUALIFY count(*) OVER (PARTITION BY participant_name) = 1
)
SELECT votes.*, age_group, county_name AS viewer_county, participant_county, {COST} AS cost
FROM votes
JOIN viewers USING (viewer_id)
JOIN counties USING (county_id)
JOIN age_groups USING (age_group_id)
JOIN acts USING (participant_name)
"""

FINAL_TALLY = f"""
SELECT edition_year, participant_name, count(*) AS total_votes,
       count(*) FILTER (vote_category = 1) AS audience_votes,
       count(*) FILTER (vote_category = 2) AS jury_votes
FROM {TALLIED_VOTES} GROUP BY ALL
"""

QUARTER_HOUR_TRAFFIC = """
SELECT time_bucket(INTERVAL 15 MINUTE, received_at) AS window_start, vote_mode,
       count(*) AS vote_rows, count(*) FILTER (received_at::DATE > vote_date) AS late_rows
FROM votes GROUP BY ALL
"""

RAPID_RUNS = """
WITH gaps AS (
    SELECT viewer_id, received_at,
           received_at > lag(received_at) OVER (PARTITION BY viewer_id ORDER BY received_at)
               + INTERVAL 60 SECOND AS starts_run
    FROM votes WHERE viewer_id IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY viewer_id ORDER BY received_at) AS run
    FROM gaps
)
SELECT viewer_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS vote_rows
FROM runs GROUP BY viewer_id, run HAVING count(*) >= 10
"""

SCORE_STATISTICS = f"""{DOCS_CTE}
SELECT edition_year, participant_name, count(*) AS doc_count, count(vote) AS total_votes,
       sum(vote)::BIGINT AS vote_sum, min(vote) AS vote_min, max(vote) AS vote_max
FROM docs WHERE edition_year <> 0 GROUP BY ALL
"""
