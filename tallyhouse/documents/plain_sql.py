"""DuckDB reference queries that the tests use to validate this package's job results."""

from tallyhouse.plans.plain_sql import (
    COST,
    STAR,
    STAR_AFTER_FIRST_LOAD,
    STAR_AFTER_SECOND_LOAD,
)


def _field_sql(name: str, json_types: str, sql_type: str) -> str:
    value = f"TRY_CAST(json_extract_string(object, '$.{name}') AS {sql_type})"
    return f"CASE WHEN json_type(object, '$.{name}') IN ({json_types}) THEN {value} END"


def _integer_field_sql(name: str, sql_type: str = "BIGINT") -> str:
    return _field_sql(name, "'BIGINT', 'UBIGINT'", sql_type)


def _string_field_sql(name: str) -> str:
    return _field_sql(name, "'VARCHAR'", "VARCHAR") + f" AS {name}"


DOCS_CTE = f"""
WITH bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN
                  CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END
              END AS object
    FROM vote_docs
), docs AS (
    SELECT doc_id, object IS NOT NULL AS is_object,
           {_integer_field_sql("viewer_sk")} AS viewer_sk,
           {_string_field_sql("viewer_age_group")}, {_string_field_sql("viewer_county")}, {_string_field_sql("viewer_category")},
           {_integer_field_sql("participant_sk")} AS participant_sk,
           {_string_field_sql("participant_name")}, {_string_field_sql("participant_county")},
           {_integer_field_sql("timeSK")} AS time_sk, {_integer_field_sql("edition_year")} AS edition_year,
           {_string_field_sql("vote_date")}, {_integer_field_sql("vote", "INTEGER")} AS vote,
           {_field_sql("cost", "'BIGINT', 'UBIGINT', 'DOUBLE'", "DECIMAL(10, 2)")} AS cost,
           {_string_field_sql("vote_mode")}
    FROM bodies
), matches AS (
    SELECT * FROM docs WHERE edition_year = 2020 AND vote_mode = 'Instagram'
), keyed AS (
    SELECT * FROM docs
    WHERE viewer_sk IS NOT NULL AND participant_sk IS NOT NULL AND time_sk IS NOT NULL
)"""

_FLAT_FACTS = """
SELECT concat_ws('-', participant_sk, viewer_sk, time_sk) AS doc_id,
       viewer_sk, age_group AS viewer_age_group, viewer_county, viewer_category,
       participant_sk, participant_name, participant_county,
       time_sk, edition_year, strftime(vote_date, '%Y-%m-%d') AS vote_date, vote, cost, vote_mode
FROM facts
"""

EXPORTED_DOCUMENTS = f"{STAR} {_FLAT_FACTS}"

CHANGED_DOCUMENTS = f"""
WITH earlier AS ({STAR_AFTER_FIRST_LOAD} {_FLAT_FACTS}),
     later AS ({STAR_AFTER_SECOND_LOAD} {_FLAT_FACTS})
SELECT *, false AS is_deleted FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, true FROM earlier ANTI JOIN later USING (doc_id)
"""

TYPED_DOCUMENTS = f"{DOCS_CTE} SELECT * FROM docs"

YEAR_VIEW_ROWS = f"""{DOCS_CTE}
SELECT doc_id, edition_year AS view_key, vote, vote_mode, participant_name
FROM docs WHERE edition_year <> 0
"""

YEAR_VIEW_ROWS_OF_2021 = f"SELECT * FROM ({YEAR_VIEW_ROWS}) WHERE view_key = 2021"

MATCHING_DOCUMENTS = (
    f"{DOCS_CTE} SELECT doc_id, body FROM vote_docs SEMI JOIN matches USING (doc_id)"
)

MATCHING_FIELDS = f"{DOCS_CTE} SELECT vote, viewer_sk FROM matches"

PAGES_OF_MATCHES = f"""{DOCS_CTE}
SELECT doc_id, n // 25 + 1 AS page_no, (n % 25 + 1)::INTEGER AS line_no,
       max(doc_id) OVER (PARTITION BY n // 25) AS bookmark, vote, viewer_sk
FROM (SELECT *, row_number() OVER (ORDER BY doc_id) - 1 AS n FROM matches)
"""

DOCUMENT_REPORT = f"""{DOCS_CTE}
SELECT edition_year, viewer_age_group, viewer_county, count(vote) AS total_votes,
       sum(cost)::DECIMAL(20, 2) AS total_income
FROM docs WHERE edition_year <> 0 GROUP BY ALL
"""

RESOLVED_VIEWERS = f"""{DOCS_CTE}
SELECT viewer_sk, viewer_age_group AS age_group, viewer_county, viewer_category,
       (sum(n) OVER viewer)::BIGINT AS doc_count, count(*) OVER viewer AS variants
FROM (
    SELECT viewer_sk, viewer_age_group, viewer_county, viewer_category,
           count(*) AS n, min(doc_id) AS first_id
    FROM keyed GROUP BY ALL
)
WINDOW viewer AS (PARTITION BY viewer_sk)
QUALIFY row_number() OVER (PARTITION BY viewer_sk ORDER BY n DESC, first_id) = 1
"""

DUPLICATE_FACTS = f"""{DOCS_CTE}
SELECT participant_sk, viewer_sk, time_sk, count(*) AS doc_count, min(doc_id) AS first_doc_id,
       count(DISTINCT coalesce(vote::VARCHAR, 'none')) > 1 AS votes_differ
FROM keyed GROUP BY ALL HAVING count(*) > 1
"""

COST_MISMATCHES = f"""{DOCS_CTE}
SELECT doc_id, cost AS stored_cost, {COST} AS tariff_cost
FROM (SELECT *, if(viewer_category = 'experts jury', 2, 1) AS vote_category FROM docs)
WHERE stored_cost IS DISTINCT FROM tariff_cost
"""

FIELD_PROFILE = f"""{DOCS_CTE}, entries AS (
    SELECT entry.key AS field_name,
           CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN entry.type = 'VARCHAR' THEN 'string'
                ELSE lower(entry.type) END AS json_type
    FROM bodies, json_each(object) AS entry
)
SELECT field_name, json_type, count(*) AS doc_count,
       ((SELECT count(object) FROM bodies) - sum(count(*)) OVER (PARTITION BY field_name))::BIGINT
           AS missing_count
FROM entries GROUP BY field_name, json_type
"""

_OBJECTS = "(SELECT * FROM bodies JOIN docs USING (doc_id) WHERE is_object)"


def _number_field_sql(name: str) -> str:
    return _field_sql(name, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


def _is_truthy_sql(name: str) -> str:
    return f"""(json_extract(object, '$.{name}')::VARCHAR NOT IN ('null', 'false', '""')
                AND {_number_field_sql(name)} IS DISTINCT FROM 0)"""


SPOT_CHECK_MATCHES = f"""{DOCS_CTE}, objects AS (
    SELECT *, {_field_sql("reviewed", "'BOOLEAN'", "BOOLEAN")} AS reviewed FROM {_OBJECTS}
)
SELECT selector, doc_id, time_sk, vote, reviewed FROM (
    SELECT 'id' AS selector, * FROM objects WHERE doc_id = (SELECT max(doc_id) FROM objects)
    UNION ALL SELECT 'day', * FROM objects
        WHERE {_number_field_sql("timeSK")} = 1001 AND viewer_category = 'audience'
    UNION ALL SELECT 'reviewed', * FROM objects WHERE reviewed
    UNION ALL SELECT 'retried', * FROM objects WHERE {_number_field_sql("origin.retries")} = 3
    UNION ALL SELECT 'quoted_year', * FROM objects
        WHERE {_field_sql("edition_year", "'VARCHAR'", "VARCHAR")} = '2020'
    UNION ALL SELECT 'no_score', * FROM objects WHERE json_type(object, '$.vote') = 'NULL'
)
"""

DEFAULT_VIEW_ROWS = f"""{DOCS_CTE}
SELECT 'by_mode' AS view_name, doc_id, vote_mode AS view_key, vote, participant_name
FROM {_OBJECTS} WHERE {_is_truthy_sql("vote_mode")}
UNION ALL BY NAME
SELECT 'charged_by_day' AS view_name, doc_id, time_sk::VARCHAR AS view_key, cost
FROM {_OBJECTS} WHERE {_is_truthy_sql("cost")}
UNION ALL BY NAME
SELECT 'reviewed_by_county' AS view_name, doc_id, viewer_county AS view_key, vote, cost
FROM {_OBJECTS} WHERE {_is_truthy_sql("reviewed")}
"""

EXPORT_QUERY_RESULTS = f"""{STAR}, busiest AS (
    SELECT * FROM facts WHERE vote_date = (
        SELECT vote_date FROM facts GROUP BY ALL ORDER BY count(*) DESC, vote_date LIMIT 1
    )
)
SELECT request, concat_ws('-', participant_sk, viewer_sk, time_sk) AS doc_id, time_sk,
       participant_name, strftime(vote_date, '%Y-%m-%d') AS vote_date, vote, vote_mode
FROM (
    SELECT 'view' AS request, * FROM facts WHERE vote_mode = 'Instagram'
    UNION ALL SELECT 'day', * FROM busiest
    UNION ALL (
        SELECT 'id', * FROM busiest ORDER BY viewer_id, vote_category, participant_name LIMIT 1
    )
)
"""
