WITH newest AS (
    SELECT vehicle_id, features
    FROM listings_to_score
    WHERE source = 'daily'
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY feed_date DESC, line_id DESC) = 1
)
SELECT vehicle_id, feature_name, sum(credit) AS contribution
FROM (
    SELECT
        vehicle_id,
        lag(feature, 1, 'base') OVER walk AS feature_name,
        tree_weight * (node_value - lag(node_value, 1, 0) OVER walk) AS credit
    FROM newest JOIN walks USING (features)
    WHERE model_name = 'gbt'
    WINDOW walk AS (PARTITION BY vehicle_id, tree_no ORDER BY node_no)
)
GROUP BY ALL
