WITH kept AS (
    SELECT *
    FROM daily_records
    WHERE days >= 0
    QUALIFY line_id = max(line_id) OVER (PARTITION BY vehicle_id, feed_date)
),
spell_ends AS (
    SELECT vehicle_id, feed_date AS last_seen, price AS last_price, days AS last_days
    FROM kept
    QUALIFY coalesce(
        lead(feed_date) OVER (PARTITION BY vehicle_id ORDER BY feed_date) - feed_date > 3, true
    )
)
SELECT
    kept.vehicle_id, min(feed_date) AS first_seen, last_seen, count(*) AS n_days_seen, last_price,
    last_seen <= (SELECT max(feed_date) - 3 FROM daily_feed) AS sold,
    if(last_seen <= (SELECT max(feed_date) - 3 FROM daily_feed), last_days + 1, NULL) AS days_infer
FROM kept
ASOF JOIN spell_ends ON kept.vehicle_id = spell_ends.vehicle_id AND feed_date <= last_seen
GROUP BY kept.vehicle_id, last_seen, last_price, last_days
