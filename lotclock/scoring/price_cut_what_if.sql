WITH RECURSIVE offers AS (
    SELECT *, floor(price * (100 - cut_percent) / 100) AS new_price
    FROM (
        SELECT *, unnest([2, 5, 10]) AS cut_percent
        FROM scored
        WHERE source = 'daily' AND model_name = 'gbt' AND price > 0
        QUALIFY row_number() OVER (
            PARTITION BY vehicle_id ORDER BY feed_date DESC, line_id DESC
        ) = 1
    )
),
new_walks AS (
    SELECT vehicle_id, cut_percent, saved_trees.*
    FROM offers JOIN saved_trees USING (model_name)
    WHERE node_no = 1
    UNION ALL
    SELECT vehicle_id, cut_percent, there.*
    FROM new_walks AS here
    JOIN offers USING (vehicle_id, cut_percent)
    JOIN saved_trees AS there
        ON there.model_name = here.model_name
        AND there.tree_no = here.tree_no
        AND there.node_no = 2 * here.node_no + if(
            CASE here.feature
                WHEN 'dma_code' THEN dma_code = here.category
                WHEN 'make_id' THEN make_id = here.category
                WHEN 'make_model_id' THEN make_model_id = here.category
                WHEN 'model_year' THEN model_year = here.category
                WHEN 'trim_id' THEN trim_id = here.category
                WHEN 'mileage' THEN mileage <= here.threshold
                WHEN 'price' THEN new_price <= here.threshold
                WHEN 'photo_count' THEN photo_count <= here.threshold
            END,
            0, 1
        )
    WHERE here.feature IS NOT NULL
),
repriced AS (
    SELECT vehicle_id, cut_percent, trunc(sum(term ORDER BY tree_no))::INT AS days_after
    FROM (
        SELECT vehicle_id, cut_percent, tree_no, arg_max(tree_weight * node_value, node_no) AS term
        FROM new_walks
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    vehicle_id, cut_percent, new_price, predicted_days AS days_before, days_after,
    predicted_days - days_after AS days_gained
FROM offers JOIN repriced USING (vehicle_id, cut_percent)
