"""Listing column groups and shared constants."""

from datetime import date

# Categorical features (opaque string codes), in vector order.
CATEGORIES = ("dma_code", "make_id", "make_model_id", "model_year", "trim_id")

# Numeric features, in vector order. The daily feed doesn't report page views.
DAILY_MEASURES = ("mileage", "price", "photo_count")
MEASURES = (*DAILY_MEASURES, "vdp_views")

FEATURES = (*CATEGORIES, *MEASURES)
DAILY_FEATURES = (*CATEGORIES, *DAILY_MEASURES)
NUMERIC_FIELDS = (*MEASURES, "total_vehicles", "days")

# Valid label range (days on sale) for training and evaluation.
MIN_DAYS = 1
MAX_DAYS = 180

# Sentinel ID that upstream sources use for unidentified vehicles.
PLACEHOLDER_ID = "0"

# Marks an aggregated dimension in a report's rollup rows.
ALL = "ALL"

# Default forecast start date for warehouse queries.
DEFAULT_RUN_DATE = date(2017, 6, 12)
