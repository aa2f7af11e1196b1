"""Schemas, keys and column limits of the source tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(20, 2)


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``fields`` as nullable columns."""
    inherited = [field for base in bases for field in base.fields]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


VOTES = build_schema(
    viewer_id=LONG,
    participant_name=STRING,
    edition_year=LONG,
    vote_date=DATE,
    vote=INT,
    vote_mode=STRING,
    vote_category=INT,
    received_at=TIMESTAMP,
)
VIEWERS = build_schema(viewer_id=LONG, age_group_id=LONG, county_id=LONG)
PARTICIPANTS = build_schema(participant_name=STRING, county_id=LONG)
COUNTIES = build_schema(county_id=LONG, county_name=STRING)
AGE_GROUPS = build_schema(age_group_id=LONG, age_group=STRING)
EDITIONS = build_schema(edition_year=LONG)
VOTE_DOCS = build_schema(doc_id=STRING, body=STRING)
VIEWER_CHANGES = build_schema(
    change_id=LONG,
    viewer_id=LONG,
    changed_at=TIMESTAMP,
    is_deleted=BOOLEAN,
    age_group_id=LONG,
    county_id=LONG,
)
VIEWER_CORRECTIONS = build_schema(build_schema(correction_id=LONG), VIEWERS)
PARTICIPANT_CORRECTIONS = build_schema(build_schema(correction_id=LONG), PARTICIPANTS)
TARIFF_RULES = build_schema(
    rule_id=LONG,
    plan_name=STRING,
    vote_category=INT,
    first_year=LONG,
    last_year=LONG,
    vote_mode=STRING,
    price=PRICE,
)

# A viewer may vote in several categories, once per participant and day in each.
VOTER_KEY = ("viewer_id", "vote_category")
VOTE_KEY = (*VOTER_KEY, "participant_name", "vote_date")

# Star schema column limits. Lengths are in code points; year 0 means "unknown".
MAX_MODE_LENGTH = 10
MAX_NAME_LENGTH = 255
MAX_LABEL_LENGTH = 50
FIRST_YEAR, LAST_YEAR = 1901, 2155
