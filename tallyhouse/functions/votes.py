"""Constants and column expressions for vote categories, modes, scores and arrival times."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.schemas import FIRST_YEAR, LAST_YEAR, TIMESTAMP

# Category codes in the votes table and their labels in the star schema and in documents.
AUDIENCE, JURY = 1, 2
CATEGORY_LABELS = {AUDIENCE: "audience", JURY: "experts jury"}

# Voting modes covered by the tariff.
SOCIAL_MODES = ("Facebook", "Instagram")
BROADCAST_MODES = ("TV", "Phone")
MODES = SOCIAL_MODES + BROADCAST_MODES

LOWEST_SCORE, HIGHEST_SCORE = 1, 10


def category_label(code: Column) -> Column:
    """Return the label for a category code, or null for an unknown code."""
    return coalesce(
        *(
            when(code == known_code, label)
            for known_code, label in CATEGORY_LABELS.items()
        )
    )


def category_code(label: Column) -> Column:
    """Return the code for a category label, or null for an unknown label."""
    return coalesce(
        *(
            when(label == known_label, code)
            for code, known_label in CATEGORY_LABELS.items()
        )
    )


def counted_vote() -> Column:
    """Return 1 for a row with a non-null score, valid or not, and 0 otherwise."""
    return col("vote").isNotNull().cast("long")


def has_valid_score() -> Column:
    return col("vote").between(LOWEST_SCORE, HIGHEST_SCORE)


def is_invalid_year(year: Column) -> Column:
    """Return true for a year that the star schema cannot store, or null for a null year."""
    return (year != 0) & ~year.between(FIRST_YEAR, LAST_YEAR)


def received_before(cutoff: str) -> Column:
    """Return true for votes received before an ISO date or time, in any session time zone."""
    return col("received_at") < lit(cutoff).cast(TIMESTAMP)
