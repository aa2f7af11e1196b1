"""This package's results stated directly in DuckDB SQL. The tests compare the jobs with them."""

from tallyhouse.plans.plain_sql import COST, STAR, build_star_ctes

FAILED_LOOKUPS = f"""{STAR}
SELECT lookup, participant_name, vote_date, viewer_id, vote_category, match_count,
       count(*) AS vote_rows
FROM (
    SELECT 'participant' AS lookup, participant_name, name_matches AS match_count FROM screened
    UNION ALL BY NAME
    SELECT 'time' AS lookup, vote_date, date_matches AS match_count FROM screened
    UNION ALL BY NAME
    SELECT 'viewer' AS lookup, viewer_id, vote_category, viewer_matches AS match_count
    FROM screened
)
WHERE match_count <> 1
GROUP BY ALL
"""

VOTE_KEY_VIOLATIONS = """
SELECT viewer_id, vote_category, participant_name, vote_date, count(*) AS row_count,
       viewer_id IS NULL OR vote_category IS NULL OR participant_name IS NULL OR vote_date IS NULL
           AS has_null
FROM votes GROUP BY ALL HAVING row_count > 1 OR has_null
"""

ORPHANED_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{child}.{column}' AS child_column, {column}::VARCHAR AS missing_value,
           count(*) AS row_count
    FROM {child} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}
    """
    for child, column, parent in (
        ("votes", "viewer_id", "viewers"),
        ("votes", "participant_name", "participants"),
        ("votes", "edition_year", "editions"),
        ("viewers", "age_group_id", "age_groups"),
        ("viewers", "county_id", "counties"),
        ("participants", "county_id", "counties"),
    )
)

OUT_OF_DOMAIN_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS column_name, x::VARCHAR AS bad_value, count(*) AS row_count
    FROM (SELECT {column} AS x FROM {table}) WHERE {offends} GROUP BY x
    """
    for table, column, offends in (
        ("votes", "vote_mode", "length(x) > 10"),
        ("votes", "participant_name", "length(x) > 255"),
        ("participants", "participant_name", "length(x) > 255"),
        ("counties", "county_name", "length(x) > 50"),
        ("age_groups", "age_group", "length(x) > 50"),
        ("votes", "edition_year", "x <> 0 AND x NOT BETWEEN 1901 AND 2155"),
        ("editions", "edition_year", "x <> 0 AND x NOT BETWEEN 1901 AND 2155"),
    )
)

REJECTS_WITH_REASONS = f"""{STAR}
SELECT viewer_id, participant_name, edition_year, vote_date, vote, vote_mode, vote_category,
       received_at,
       concat_ws(',', if(name_matches <> 1, 'participant', NULL),
                 if(date_matches <> 1, 'time', NULL), if(viewer_matches = 0, 'viewer', NULL),
                 if(is_repeated, 'repeated', NULL), if(has_long_mode, 'mode', NULL)) AS reasons
FROM screened WHERE reasons <> ''
"""

LOSSES_BY_REASON = f"""
SELECT edition_year, reasons, count(*) AS vote_rows, sum({COST})::DECIMAL(20, 2) AS lost_income,
       count(*) / (SELECT count(*) FROM votes v
                   WHERE v.edition_year IS NOT DISTINCT FROM rejects.edition_year) AS share
FROM ({REJECTS_WITH_REASONS}) rejects GROUP BY edition_year, reasons
"""

DEDUPLICATED_VOTES = """
WITH marked AS (
    SELECT *, viewer_id IS NULL OR vote_category IS NULL OR participant_name IS NULL
              OR vote_date IS NULL AS has_null
    FROM votes
)
SELECT * EXCLUDE (has_null), if(has_null, 1, count(*) OVER vote_key) AS copies
FROM marked
WINDOW vote_key AS (PARTITION BY viewer_id, vote_category, participant_name, vote_date)
QUALIFY has_null
    OR row_number() OVER (vote_key ORDER BY received_at, vote, vote_mode, edition_year) = 1
"""

_NORMALIZED_VOTES = """(
    SELECT * REPLACE (
        coalesce((
            SELECT min(p.participant_name) FROM participants p
            WHERE rtrim(lower(strip_accents(p.participant_name)), ' ')
                = rtrim(lower(strip_accents(v.participant_name)), ' ')
            HAVING count(*) = 1
        ), participant_name) AS participant_name,
        coalesce((
            SELECT known FROM (VALUES ('Facebook'), ('Instagram'), ('TV'), ('Phone')) m(known)
            WHERE lower(known) = rtrim(lower(v.vote_mode), ' ')
        ), vote_mode) AS vote_mode
    )
    FROM votes v
)"""
_REPAIRED_VOTES = DEDUPLICATED_VOTES.replace("FROM votes", f"FROM {_NORMALIZED_VOTES}")

OUTCOMES_AFTER_REPAIR = f"""{build_star_ctes(f"({_REPAIRED_VOTES})")}, outcomes AS (
    SELECT edition_year, count(*) AS kept,
           count(*) FILTER (name_matches = 1 AND date_matches = 1 AND viewer_matches = 1
                            AND NOT has_long_mode) AS loaded
    FROM screened GROUP BY ALL
)
SELECT o.edition_year, vote_rows, kept - loaded AS rejected, loaded,
       vote_rows - kept AS dropped_copies
FROM outcomes o JOIN (SELECT edition_year, count(*) AS vote_rows FROM votes GROUP BY ALL) v
    ON v.edition_year IS NOT DISTINCT FROM o.edition_year
"""

UNPRICED_VOTES = f"""
SELECT edition_year, vote_mode,
       CASE WHEN vote_mode IN ('Facebook', 'Instagram', 'TV', 'Phone') THEN 'year'
            WHEN edition_year BETWEEN 2013 AND 2022 THEN 'mode' ELSE 'both' END AS gap,
       count(*) AS vote_rows, count(DISTINCT viewer_id) AS voters
FROM votes WHERE {COST} IS NULL GROUP BY ALL
"""

_PROFILED = ("votes", "viewers", "participants", "counties", "age_groups", "editions")
_CELLS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, value, 1 AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT '{table}', column_name, NULL, 0 FROM (DESCRIBE {table})
    """ for table in _PROFILED)

COLUMN_PROFILES = f"""
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       sum(if(value IS NULL, n, 0))::BIGINT AS null_count, count(value) AS distinct_count,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(n) FILTER (value IS NOT NULL) AS top_count
FROM (SELECT table_name, column_name, value, sum(n)::BIGINT AS n FROM ({_CELLS}) GROUP BY ALL)
GROUP BY ALL
"""
