"""Age in completed years, and the age bands used in reports."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstar.functions.dates import date_key


class AgeBand(NamedTuple):
    key: int
    code: str
    label: str
    youngest: int
    oldest: int | None


# The reporting age bands, youngest first. The last has no upper bound.
AGE_BANDS = (
    AgeBand(1, "0_17", "0-17", 0, 17),
    AgeBand(2, "18_34", "18-34", 18, 34),
    AgeBand(3, "35_49", "35-49", 35, 49),
    AgeBand(4, "50_64", "50-64", 50, 64),
    AgeBand(5, "65_PLUS", "65+", 65, None),
)


def age_at(
    birth_date: Column | str = "birth_date", as_of: Column | str = "admit_date"
) -> Column:
    """Return age in completed years. A leap-day birthday falls on 1 March in non-leap years."""
    return F.floor((date_key(as_of) - date_key(birth_date)) / 10000).cast("int")


def age_band(
    age: str = "age_at_admit",
    bands: Sequence[AgeBand] = AGE_BANDS,
    as_key: bool = False,
) -> Column:
    """Return the age band's label or key. Negative ages map to the first band; null stays null.

    ``age`` is a column name because an expression would be re-evaluated for every band.
    """
    band_values = [band.key if as_key else band.label for band in bands]
    case_expr = F.when(F.isnull(age), None)
    for band, value in zip(bands[:-1], band_values):
        case_expr = case_expr.when(F.col(age) <= band.oldest, value)
    return case_expr.otherwise(band_values[-1])
