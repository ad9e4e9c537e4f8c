"""Reports on listings excluded by the eligibility rules, by reason."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    regexp_replace,
    trim,
    when,
)

from lotclock.operators import eligibility
from lotclock.operators.eligibility import EXCLUSION_REASONS, EligibilityRules
from lotclock.operators.reshape import compute_once, explode_entries, union_all
from lotclock.sources.codes import CODED_FIELDS, AllowedCodes
from lotclock.warehouse import Warehouse

# Eligibility rules for each job, grouped by input source.
JOB_INPUTS = {
    "history": {
        "backtest_history": eligibility.SALES_OF_ANY_YEAR,
        "gbt_history": eligibility.SALES,
        "forest_history": eligibility.COMPLETE_SALES,
    },
    "daily": {"daily": eligibility.DAILY_LISTINGS},
    "active": {
        "gbt_active": eligibility.ACTIVE_LISTINGS,
        "forest_active": eligibility.COMPLETE_ACTIVE_LISTINGS,
    },
}


def build_exclusion_funnel(
    listings: DataFrame,
    rules_by_job: Mapping[str, EligibilityRules],
    codes: AllowedCodes,
) -> DataFrame:
    """Count listings by their first failed rule in a single pass, returning one row per job."""

    def classify(rules: EligibilityRules) -> Column:
        failures = (
            when(~check.eqNullSafe(True), reason)
            for reason, check in rules.checks(codes).items()
        )
        return coalesce(*failures, lit("kept"))

    def count_outcomes(job: str) -> dict[str, object]:
        counts = {
            f"n_{outcome}": count_if(col(f"_{job}") == outcome)
            for outcome in (*EXCLUSION_REASONS, "kept")
        }
        return {"job_input": job, "n_rows": count("*"), **counts}

    classified = compute_once(
        listings, {f"_{job}": classify(rules) for job, rules in rules_by_job.items()}
    )
    return classified.select(explode_entries(map(count_outcomes, rules_by_job)))


def find_unlisted_codes(listings: DataFrame, codes: AllowedCodes) -> DataFrame:
    """Find make and year codes missing from the allowlists and suggest likely corrections.

    Common typos are surrounding spaces and a trailing zero or lowercase o instead of uppercase O.
    """

    def is_allowed(column: str) -> Column:
        field = col("field_name")
        return coalesce(
            *(when(field == f, codes.listed(f, column)) for f in CODED_FIELDS)
        )

    field_codes = explode_entries(
        {"field_name": name, "code": col(name)} for name in CODED_FIELDS
    )
    return (
        listings.select("vehicle_id", field_codes)
        .filter(isnotnull("code") & ~is_allowed("code"))
        .groupBy("field_name", "code")
        .agg(
            count("*").alias("n_rows"), count_distinct("vehicle_id").alias("n_vehicles")
        )
        .withColumn("likely_code", regexp_replace(trim("code"), r"[0o]\z", "O"))
        .withColumn("likely_code", when(is_allowed("likely_code"), col("likely_code")))
    )


def _load_unfiltered_sources(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        "history": warehouse.history.records(),
        "daily": warehouse.daily.records(),
        "active": warehouse.table("active_listings"),
    }


def eligibility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings excluded by each eligibility rule for each job."""
    warehouse = Warehouse(spark, data_dir)
    return union_all(
        build_exclusion_funnel(df, JOB_INPUTS[name], warehouse.codes)
        for name, df in _load_unfiltered_sources(warehouse).items()
    )


def unlisted_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the codes rejected by the allowlists in each source, with likely typo corrections."""
    warehouse = Warehouse(spark, data_dir)
    return union_all(
        find_unlisted_codes(df, warehouse.codes).select(
            lit(name).alias("source_name"), "*"
        )
        for name, df in _load_unfiltered_sources(warehouse).items()
    )
