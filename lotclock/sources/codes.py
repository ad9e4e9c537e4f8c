"""Allowlists of make and model-year codes."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from lotclock.functions.literals import text_literal
from lotclock.operators.bounded import collect_bounded

# The make and model-year codes accepted by default. Every code ends in the capital letter O.
DEFAULT_MAKES = tuple("""
    20001O 20005O 20006O 20008O 20012O 20015O 20016O 20017O 20019O 20021O 20024O 20025O 20028O
    20030O 20032O 20035O 20038O 20041O 20042O 20044O 20049O 20052O 20053O 20061O 20064O 20066O
    20068O 20070O 20073O 20074O 20075O 20077O 20081O 20085O 20088O 20089O 44763O
    """.split())
DEFAULT_YEARS = tuple(f"{year}O" for year in range(2007, 2018))

CODED_FIELDS = ("make_id", "model_year")
MAX_CODES = 10_000


@dataclass(frozen=True)
class AllowedCodes:
    """Two small allowlists, applied as ``IN`` predicates that push down to the Parquet scan."""

    make_id: tuple[str, ...] = DEFAULT_MAKES
    model_year: tuple[str, ...] = DEFAULT_YEARS

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load the allowlists from a table with the columns ``field`` and ``code``."""
        rows = sorted(
            collect_bounded(table.select("field", "code"), MAX_CODES, "allowed codes")
        )
        return cls(
            *(tuple(code for f, code in rows if f == field) for field in CODED_FIELDS)
        )

    def listed(self, field: str, column: str | None = None) -> Column:
        """Build a predicate testing ``column`` (default ``field``) against the field's allowlist."""
        codes = ", ".join(map(text_literal, getattr(self, field)))
        return expr(f"{column or field} IN ({codes})" if codes else "false")


DEFAULT_CODES = AllowedCodes()
