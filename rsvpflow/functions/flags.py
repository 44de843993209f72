"""0/1 flags for the answers that are counted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YES = "yes"
NO = "no"


def equals_flag(column: Column | str, word: str) -> Column:
    """1 when the column equals ``word`` exactly (case and spaces matter), else 0.

    Never null: a null or any other value gives 0, so the row still counts
    towards its group with nothing added.
    """
    column = F.col(column) if isinstance(column, str) else column
    return column.eqNullSafe(F.lit(word)).cast("int")


def response_flags(df: DataFrame, column: str = "response") -> DataFrame:
    """Replace the answer column by the two counted flags ``yes`` and ``no``."""
    return df.withColumns({YES: equals_flag(column, YES), NO: equals_flag(column, NO)}).drop(column)
