"""DDL schemas for the warehouse tables."""

# Raw feed archive containing every delivered line, unchanged. ``line_id`` is unique.
FEED_LINES = (
    "line_id bigint, file_name string, feed_date date, landed_at timestamp, line string"
)

ACTIVE_LISTINGS = """
    vehicle_id string, snapshot_date date, dma_code string, mileage int, price int,
    photo_count int, vdp_views int, total_vehicles int, median_price int, make_id string,
    make_model_id string, model_year string, trim_id string, seller_notes string
"""

SCORE_LOG = """
    score_id bigint, run_date date, model_name string, split string, vehicle_id string,
    dma_code string, make_id string, days double, prediction double
"""

SAVED_TREES = """
    model_name string, tree_no int, node_no int, feature string, category string,
    threshold double, node_value double, tree_weight double
"""

ALLOWED_CODES = "code string, field string"

TABLES = {
    "history_feed": FEED_LINES,
    "daily_feed": FEED_LINES,
    "active_listings": ACTIVE_LISTINGS,
    "score_log": SCORE_LOG,
    "saved_trees": SAVED_TREES,
    "allowed_codes": ALLOWED_CODES,
}
