"""Age and age band expressions for the messaging reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from tierhouse.functions.columns import ColumnOrName

# Inclusive age ranges, and the label for every age outside them.
AGE_BANDS = ((0, 17), (18, 25), (26, 35), (36, 45), (46, 60))
FALLBACK_AGE_BAND = "61+"


def age_in_years(birth_date: ColumnOrName, year: int) -> Column:
    """Return the age that a person reaches during ``year``."""
    return lit(year) - F.year(birth_date)


def age_band(age: Column) -> Column:
    """Return the age band label. Null and negative ages map to the fallback band, so no rows are dropped."""
    bands = [when(age.between(low, high), f"{low}-{high}") for low, high in AGE_BANDS]
    return coalesce(*bands, lit(FALLBACK_AGE_BAND))
