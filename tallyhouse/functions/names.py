"""Name normalisation that mimics a case- and accent-insensitive database collation."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from tallyhouse.schemas import STRING


def normalise_name(name: Column) -> Column:
    """NFD-decompose a name, drop nonspacing marks, lowercase it and strip trailing spaces.

    This is a pandas UDF, so apply it to distinct names. Spark has no Unicode decomposition, and its
    accent-insensitive collations match too broadly, e.g. treating a no-break space as a space.
    """

    def normalise_text(text: str) -> str:
        base_chars = (
            c
            for c in unicodedata.normalize("NFD", text)
            if unicodedata.category(c) != "Mn"
        )
        return "".join(base_chars).lower().rstrip(" ")

    @pandas_udf(STRING)
    def normalise_udf(names: pd.Series) -> pd.Series:
        return names.map(normalise_text, na_action="ignore")

    return normalise_udf(name)
