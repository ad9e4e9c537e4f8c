WITH accepted AS (
    SELECT *
    FROM scored
    WHERE source = 'daily' AND model_name = 'gbt' AND list_count(numbers[1:3]) = 3
    QUALIFY feed_date = max(feed_date) OVER (PARTITION BY vehicle_id ORDER BY line_id)
)
SELECT
    line_id, vehicle_id, feed_date,
    lag(predicted_days) OVER arrival AS old_days, predicted_days AS new_days,
    lag(price) OVER arrival AS old_price, price AS new_price
FROM accepted
WINDOW arrival AS (PARTITION BY vehicle_id ORDER BY line_id)
QUALIFY old_days - new_days >= 5
