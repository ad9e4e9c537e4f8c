"""Per-job eligibility filters and missing-value handling for listings."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from lotclock.fields import DAILY_FEATURES, MAX_DAYS, MEASURES, MIN_DAYS
from lotclock.sources.codes import AllowedCodes

# Reasons for excluding a listing, in the order they are checked.
EXCLUSION_REASONS = (
    "bad_days",
    "null_field",
    "unlisted_make",
    "unlisted_year",
    "missing_measure",
)


def days_in_range(low: float = MIN_DAYS, high: float = MAX_DAYS) -> Column:
    """Return a predicate that ``days`` is between ``low`` and ``high``, inclusive."""
    return col("days").between(low, high)


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that all ``columns`` are non-null."""
    return reduce(operator.and_, (isnotnull(name) for name in columns))


def fill_missing(listings: DataFrame, fill_value: float = 0.0) -> DataFrame:
    """Coerce any measure columns present to double, replacing nulls with ``fill_value``."""
    return listings.withColumns(
        {
            name: coalesce(name, lit(fill_value))
            for name in MEASURES
            if name in listings.columns
        }
    )


@dataclass(frozen=True)
class EligibilityRules:
    """A job's eligibility rules. An allowed make is always required; other rules are optional."""

    days: tuple[float, float] | None = (MIN_DAYS, MAX_DAYS)
    required_fields: tuple[str, ...] = ()
    listed_year: bool = True
    required_measures: tuple[str, ...] = ()

    def checks(self, codes: AllowedCodes) -> dict[str, Column]:
        """Return the eligibility predicates in check order, keyed by exclusion reason."""
        checks = {}
        if self.days:
            checks["bad_days"] = days_in_range(*self.days)
        if self.required_fields:
            checks["null_field"] = all_not_null(self.required_fields)
        checks["unlisted_make"] = codes.listed("make_id")
        if self.listed_year:
            checks["unlisted_year"] = codes.listed("model_year")
        if self.required_measures:
            checks["missing_measure"] = all_not_null(self.required_measures)
        return checks

    def condition(self, codes: AllowedCodes) -> Column:
        """Return a predicate that a listing passes every check."""
        return reduce(operator.and_, self.checks(codes).values())

    def prepare(self, listings: DataFrame, codes: AllowedCodes) -> DataFrame:
        """Filter to eligible listings and fill nulls in optional measures with zero."""
        return fill_missing(listings.filter(self.condition(codes)))


_ACTIVE_FIELDS = ("vehicle_id", *DAILY_FEATURES, "total_vehicles")

SALES = EligibilityRules()
SALES_OF_ANY_YEAR = EligibilityRules(listed_year=False)
COMPLETE_SALES = EligibilityRules(required_measures=MEASURES)
DAILY_LISTINGS = EligibilityRules(listed_year=False)
ACTIVE_LISTINGS = EligibilityRules(days=None, required_fields=_ACTIVE_FIELDS)
COMPLETE_ACTIVE_LISTINGS = EligibilityRules(
    days=None, required_fields=_ACTIVE_FIELDS, required_measures=MEASURES
)
