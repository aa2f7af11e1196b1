"""This package's results stated directly in DuckDB SQL. The tests compare the jobs with them."""

COST = """CAST(CASE
    WHEN vote_category = 2 THEN 0
    WHEN vote_mode IN ('Facebook', 'Instagram') THEN CASE
        WHEN edition_year BETWEEN 2013 AND 2015 THEN 0.2
        WHEN edition_year BETWEEN 2016 AND 2022 THEN 0.5 END
    WHEN vote_mode IN ('TV', 'Phone') THEN CASE
        WHEN edition_year BETWEEN 2013 AND 2015 THEN 0.5
        WHEN edition_year BETWEEN 2016 AND 2022 THEN 1 END
    END AS DECIMAL(10, 2))"""


def build_star_ctes(
    votes: str = "votes",
    load: str = "1",
    viewers: str = "viewers",
    acts: str = "participants",
) -> str:
    """A WITH clause for the dimensions, the ``screened`` votes and the denormalised ``facts``.

    ``load`` is an expression that orders the deliveries, each of which takes the next keys.
    """
    return f"""
WITH dim_participant AS (
    SELECT participant_name, county_name AS participant_county,
           row_number() OVER (ORDER BY participant_name, county_name) AS participant_sk
    FROM {acts} JOIN counties USING (county_id)
), dim_time AS (
    SELECT edition_year, vote_date,
           row_number() OVER (ORDER BY min({load}), edition_year, vote_date) AS time_sk
    FROM {votes} JOIN editions USING (edition_year) GROUP BY edition_year, vote_date
), dim_viewer AS (
    SELECT viewer_id, vote_category,
           row_number() OVER (ORDER BY load_no, viewer_id, vote_category) AS viewer_sk,
           age_group, county_name AS viewer_county,
           CASE vote_category WHEN 1 THEN 'audience' WHEN 2 THEN 'experts jury' END
               AS viewer_category
    FROM (SELECT viewer_id, vote_category, min({load}) AS load_no FROM {votes} GROUP BY ALL)
    JOIN {viewers} USING (viewer_id)
    JOIN counties USING (county_id)
    JOIN age_groups USING (age_group_id)
), screened AS (
    SELECT v.*, {COST} AS cost,
           (SELECT count(*) FROM dim_participant p WHERE p.participant_name = v.participant_name)
               AS name_matches,
           (SELECT count(*) FROM dim_time t WHERE t.vote_date = v.vote_date) AS date_matches,
           (SELECT count(*) FROM dim_viewer w
            WHERE w.viewer_id = v.viewer_id AND w.vote_category = v.vote_category)
               AS viewer_matches,
           count(*) OVER (PARTITION BY viewer_id, vote_category, participant_name, vote_date) > 1
               AND viewer_id IS NOT NULL AND vote_category IS NOT NULL
               AND participant_name IS NOT NULL AND vote_date IS NOT NULL AS is_repeated,
           coalesce(length(vote_mode) > 10, false) AS has_long_mode
    FROM {votes} v
), facts AS (
    SELECT w.*, p.*, t.*, vote, vote_mode, cost
    FROM screened
    JOIN dim_viewer w USING (viewer_id, vote_category)
    JOIN dim_participant p USING (participant_name)
    JOIN dim_time t USING (vote_date)
    WHERE name_matches = 1 AND date_matches = 1 AND NOT is_repeated AND NOT has_long_mode
)"""


def _build_corrected_subquery(table: str, corrections: str, key: str) -> str:
    return f"""(
        SELECT * FROM {table} ANTI JOIN {corrections} USING ({key})
        UNION ALL BY NAME
        SELECT * EXCLUDE (correction_id) FROM {corrections}
        QUALIFY correction_id = max(correction_id) OVER (PARTITION BY {key})
    )"""


STAR = build_star_ctes()
CORRECTED_STAR = build_star_ctes(
    viewers=_build_corrected_subquery("viewers", "viewer_corrections", "viewer_id"),
    acts=_build_corrected_subquery(
        "participants", "participant_corrections", "participant_name"
    ),
)
STAR_AFTER_FIRST_LOAD = build_star_ctes("(FROM votes WHERE received_at < '2021-01-01')")
STAR_AFTER_SECOND_LOAD = build_star_ctes(load="received_at >= '2021-01-01'")

PARTICIPANT_DIMENSION = f"{STAR} SELECT * FROM dim_participant"

TIME_DIMENSION = f"{STAR} SELECT * FROM dim_time"

VIEWER_DIMENSION = f"{STAR} SELECT * FROM dim_viewer"

LOADED_FACTS = f"""{STAR}
SELECT viewer_id, vote_category, participant_name, vote_date, edition_year, vote, vote_mode, cost,
       participant_sk, viewer_sk, time_sk
FROM facts
"""

STAR_SIZES = f"""{STAR}
SELECT 'dim_participant' AS table_name, count(*) AS row_count FROM dim_participant
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'dim_viewer', count(*) FROM dim_viewer
UNION ALL SELECT 'fact_vote', count(*) FROM facts
UNION ALL SELECT 'rejected_votes', count(*) - (SELECT count(*) FROM facts) FROM votes
"""

RULE_VIOLATIONS = f"""{STAR}, counts(rule, violations) AS (
    SELECT 'participant_missing', count(*) FROM screened WHERE name_matches = 0
    UNION ALL SELECT 'participant_ambiguous', count(*) FROM screened WHERE name_matches > 1
    UNION ALL SELECT 'date_missing', count(*) FROM screened WHERE date_matches = 0
    UNION ALL SELECT 'date_ambiguous', count(*) FROM screened WHERE date_matches > 1
    UNION ALL SELECT 'viewer_missing', count(*) FROM screened WHERE viewer_matches = 0
    UNION ALL SELECT 'repeated_key', count(*) FROM screened WHERE is_repeated
    UNION ALL SELECT 'mode_too_long', count(*) FROM screened WHERE has_long_mode
    UNION ALL SELECT 'year_invalid', count(*) FROM votes
        WHERE edition_year <> 0 AND edition_year NOT BETWEEN 1901 AND 2155
    UNION ALL SELECT 'label_too_long',
        (SELECT count(*) FROM participants WHERE length(participant_name) > 255)
        + (SELECT count(*) FROM counties WHERE length(county_name) > 50)
        + (SELECT count(*) FROM age_groups WHERE length(age_group) > 50)
)
SELECT *, max(violations) OVER () = 0 AS published FROM counts
"""

VOTES_BY_AGE_AND_COUNTY = f"""{STAR}
SELECT edition_year, age_group, viewer_county, count(vote) AS total_votes FROM facts GROUP BY ALL
"""

HOME_COUNTY_VOTES = f"""{STAR}
SELECT participant_name, participant_county, count(vote) AS total_votes,
       count(vote) FILTER (vote_category = 1) AS audience_votes
FROM facts
WHERE edition_year = 2022 AND viewer_county = participant_county
GROUP BY ALL
"""

INCOME_BY_COUNTY = f"""{STAR}
SELECT edition_year, viewer_county, viewer_category, sum(cost)::DECIMAL(20, 2) AS total_income
FROM facts
WHERE edition_year IN (2013, 2019)
GROUP BY ALL
"""

SUMMARY_CELLS = f"""{STAR}
SELECT edition_year, participant_name, age_group, viewer_county, viewer_category,
       count(vote) AS total_votes, sum(cost)::DECIMAL(20, 2) AS total_income
FROM facts GROUP BY ALL
"""

CONTROL_TOTALS = f"""{STAR}
SELECT 'star' AS stage, count(*) AS total FROM facts
UNION ALL SELECT 'reports', count(vote) FROM facts
UNION ALL SELECT 'export', count(*) FROM facts
UNION ALL SELECT 'view', count(*) FROM facts WHERE edition_year = 2021
UNION ALL SELECT 'selector', count(*) FROM facts
    WHERE edition_year = 2020 AND vote_mode = 'Instagram'
"""

FACT_CHANGES = f"""
SELECT edition_year, count(old.time_sk) AS facts_before,
       count(*) FILTER (new.time_sk IS NULL) AS withdrawn,
       count(*) FILTER (old.time_sk IS NULL) AS added,
       count(new.time_sk) AS facts_after
FROM ({STAR_AFTER_FIRST_LOAD} FROM facts) old
FULL JOIN ({STAR} FROM facts) new
    USING (edition_year, viewer_id, vote_category, participant_name, vote_date)
GROUP BY ALL
"""

OUTCOMES_OF_CORRECTIONS = f"""
WITH judged AS (
    SELECT viewer_id, vote_category, participant_name, vote_date,
           new.edition_year, new.age_group, new.viewer_county, new.participant_county,
           old.time_sk IS NOT NULL AS loaded_before, new.time_sk IS NOT NULL AS loads_now
    FROM votes
    LEFT JOIN ({STAR} FROM facts) old USING (viewer_id, vote_category, participant_name, vote_date)
    LEFT JOIN ({CORRECTED_STAR} FROM facts) new
        USING (viewer_id, vote_category, participant_name, vote_date)
)
SELECT viewer_id, vote_category, participant_name, vote_date,
       CASE WHEN loads_now THEN 'recovered' WHEN loaded_before THEN 'withdrawn'
            ELSE 'rejected' END AS outcome,
       edition_year, age_group, viewer_county, participant_county
FROM judged WHERE NOT (loaded_before AND loads_now)
"""

NUMBERED_VOTERS = """
SELECT *, row_number() OVER (ORDER BY viewer_id, vote_category NULLS LAST) AS viewer_sk
FROM (SELECT DISTINCT viewer_id, vote_category FROM votes WHERE viewer_id IS NOT NULL)
"""

VOTERS_NUMBERED_BY_LOAD = """
SELECT *, row_number() OVER (ORDER BY load_no, viewer_id, vote_category) AS viewer_sk
FROM (
    SELECT viewer_id, vote_category,
           min(CASE WHEN received_at < '2018-01-01' THEN 1
                    WHEN received_at < '2021-01-01' THEN 2 ELSE 3 END) AS load_no
    FROM votes WHERE viewer_id IS NOT NULL GROUP BY ALL
)
"""
