"""DuckDB reference queries that the tests use to verify this package's jobs."""

from tallyhouse.plans.plain_sql import COST

VOTES_FOR_KNOWN_PARTICIPANTS = """(
    FROM votes SEMI JOIN editions USING (edition_year)
    SEMI JOIN participants USING (participant_name)
)"""

TALLIED_VOTES = f"""(
    SELECT DISTINCT edition_year, participant_name, vote_date, viewer_id, vote_category
    FROM {VOTES_FOR_KNOWN_PARTICIPANTS}
    WHERE viewer_id IS NOT NULL AND vote_category IS NOT NULL AND vote_date IS NOT NULL
        AND vote IS NOT NULL
)"""

AUDIENCE_INCOME_BY_MODE = f"""
WITH income AS (
    SELECT edition_year, county_id, vote_mode, county_name,
           sum({COST})::DECIMAL(20, 2) AS total_income
    FROM votes JOIN viewers USING (viewer_id) JOIN counties USING (county_id)
    WHERE vote_category = 1 GROUP BY ALL HAVING total_income IS NOT NULL
)
SELECT this.*, (this.total_income - before.total_income)::DECIMAL(20, 2) AS income_change
FROM income this LEFT JOIN income before
    ON before.edition_year + 1 = this.edition_year AND before.county_id = this.county_id
    AND before.vote_mode = this.vote_mode
"""

VIEWER_STATEMENTS = f"""
SELECT *, (sum(amount) OVER (PARTITION BY viewer_id ORDER BY edition_year))::DECIMAL(20, 2)
           AS amount_to_date
FROM (
    SELECT viewer_id, edition_year, count(*) AS vote_rows,
           count(*) - count({COST}) AS unpriced_rows,
           coalesce(sum({COST}), 0)::DECIMAL(20, 2) AS amount
    FROM votes SEMI JOIN viewers USING (viewer_id) SEMI JOIN editions USING (edition_year)
    GROUP BY ALL
)
"""

INCOME_UNDER_PLANS = """
WITH priced AS (
    SELECT plan.plan_name, v.edition_year, (
        SELECT arg_min(price, rule_id) FROM tariff_rules r
        WHERE r.plan_name = plan.plan_name
            AND (r.vote_category IS NULL OR r.vote_category = v.vote_category)
            AND (r.vote_mode IS NULL OR r.vote_mode = v.vote_mode)
            AND (r.first_year IS NULL OR r.first_year <= v.edition_year)
            AND (r.last_year IS NULL OR r.last_year >= v.edition_year)
    ) AS price
    FROM votes v, (SELECT DISTINCT plan_name FROM tariff_rules) plan
)
SELECT plan_name, edition_year, count(price) AS priced_votes,
       count(*) - count(price) AS unpriced_votes, sum(price)::DECIMAL(20, 2) AS total_income
FROM priced GROUP BY ALL
"""

TURNOUT_CUBE = """
SELECT grouping(edition_year, age_group, county_name)::INTEGER AS rolled_up,
       edition_year, age_group, county_name AS viewer_county,
       count(vote) AS total_votes, count(DISTINCT viewer_id) AS voters
FROM votes
JOIN viewers USING (viewer_id)
JOIN counties USING (county_id)
JOIN age_groups USING (age_group_id)
GROUP BY CUBE (edition_year, age_group, county_name) HAVING count(*) > 0
"""

TURNOUT_RATES = """
WITH cells AS (
    SELECT e.edition_year, c.county_id, a.age_group_id,
           count(w.viewer_id) AS registered, count(v.viewer_id) AS voters
    FROM editions e CROSS JOIN counties c CROSS JOIN age_groups a
    LEFT JOIN viewers w ON w.county_id = c.county_id AND w.age_group_id = a.age_group_id
    LEFT JOIN (SELECT DISTINCT viewer_id, edition_year FROM votes) v
        ON v.viewer_id = w.viewer_id AND v.edition_year = e.edition_year
    GROUP BY ALL
)
SELECT *, voters / nullif(registered, 0) AS turnout FROM cells
"""

VOTER_RETENTION = """
WITH active AS (
    SELECT DISTINCT viewer_id, edition_year
    FROM votes SEMI JOIN editions USING (edition_year) WHERE viewer_id IS NOT NULL
)
SELECT cohort_year, e.edition_year, count(*) AS cohort_size, count(a.viewer_id) AS active_voters,
       count(a.viewer_id) / count(*) AS retention
FROM (SELECT viewer_id, min(edition_year) AS cohort_year FROM active GROUP BY ALL) c
JOIN editions e ON e.edition_year >= cohort_year
LEFT JOIN active a ON a.viewer_id = c.viewer_id AND a.edition_year = e.edition_year
GROUP BY ALL
"""

RUNNING_STANDINGS = f"""
WITH used AS {TALLIED_VOTES}, daily AS (
    SELECT edition_year, vote_date, participant_name, count(viewer_id) AS day_votes
    FROM (SELECT DISTINCT edition_year, vote_date FROM used)
    JOIN (SELECT DISTINCT edition_year, participant_name FROM used) USING (edition_year)
    LEFT JOIN used USING (edition_year, vote_date, participant_name)
    GROUP BY ALL
), running AS (
    SELECT *, (sum(day_votes) OVER (PARTITION BY edition_year, participant_name
                                    ORDER BY vote_date))::BIGINT AS running_votes
    FROM daily
)
SELECT *, (rank() OVER (PARTITION BY edition_year, vote_date
                        ORDER BY running_votes DESC))::INTEGER AS place
FROM running
"""

JURY_VERSUS_AUDIENCE = f"""
WITH means AS (
    SELECT edition_year, participant_name,
           avg(vote) FILTER (vote_category = 1) AS audience_mean,
           avg(vote) FILTER (vote_category = 2) AS jury_mean
    FROM {VOTES_FOR_KNOWN_PARTICIPANTS} WHERE vote BETWEEN 1 AND 10 AND vote_category IN (1, 2)
    GROUP BY ALL
)
SELECT a.*,
       if(count(a.audience_mean) > 0,
          1 + count(*) FILTER (b.audience_mean > a.audience_mean), NULL)::INTEGER AS audience_place,
       if(count(a.jury_mean) > 0,
          1 + count(*) FILTER (b.jury_mean > a.jury_mean), NULL)::INTEGER AS jury_place
FROM means a JOIN means b USING (edition_year) GROUP BY ALL
"""

COUNTY_FAVOURITES = f"""
SELECT edition_year, county_id,
       (row_number() OVER (county ORDER BY count(*) DESC, participant_name))::INTEGER AS place,
       participant_name, count(*) AS total_votes, count(*) / sum(count(*)) OVER county AS share
FROM {VOTES_FOR_KNOWN_PARTICIPANTS} JOIN viewers USING (viewer_id) JOIN counties USING (county_id)
WHERE vote IS NOT NULL
GROUP BY edition_year, county_id, participant_name
WINDOW county AS (PARTITION BY edition_year, county_id)
QUALIFY place <= 3
"""

COUNTY_VOTE_FLOWS = """
WITH homes AS (
    SELECT participant_name, county_id AS participant_county_id
    FROM participants JOIN counties USING (county_id)
    QUALIFY count(*) OVER (PARTITION BY participant_name) = 1
), flows AS (
    SELECT county_id AS viewer_county_id, participant_county_id, count(*) AS total_votes
    FROM votes
    JOIN viewers USING (viewer_id)
    JOIN counties USING (county_id)
    JOIN homes USING (participant_name)
    WHERE vote IS NOT NULL GROUP BY ALL
)
SELECT *, total_votes / sum(total_votes) OVER (PARTITION BY viewer_county_id) AS share,
       share * sum(total_votes) OVER ()
           / sum(total_votes) OVER (PARTITION BY participant_county_id) AS lift
FROM flows
"""

SHARED_VOTERS = f"""
WITH fans AS (
    SELECT *, count(*) OVER (PARTITION BY edition_year, name) AS fan_base
    FROM (
        SELECT DISTINCT edition_year, viewer_id, participant_name AS name
        FROM {VOTES_FOR_KNOWN_PARTICIPANTS} WHERE viewer_id IS NOT NULL
    )
)
SELECT edition_year, a.name AS name_a, b.name AS name_b, count(*) AS shared_fans,
       count(*) / (min(a.fan_base) + min(b.fan_base) - count(*)) AS jaccard
FROM fans a JOIN fans b USING (edition_year, viewer_id) WHERE a.name < b.name GROUP BY ALL
"""
