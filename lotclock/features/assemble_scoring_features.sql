WITH unseen AS (
    SELECT line_id, count(*) AS n
    FROM daily_listings
    UNPIVOT (category_value FOR category_name IN (
        dma_code, make_id, make_model_id, model_year, trim_id
    ))
    ANTI JOIN vocabularies USING (category_name, category_value)
    WHERE category_value <> ''
    GROUP BY line_id
)
SELECT
    line_id, vehicle_id,
    (SELECT count(*) FROM vector_slots WHERE name <> 'vdp_views')::INT AS vector_size,
    coalesce(slots, []) AS slots,
    coalesce(slot_values, []) AS slot_values,
    coalesce(n, 0)::INT AS n_unseen
FROM daily_listings
LEFT JOIN vectors USING (feed_name, line_id)
LEFT JOIN unseen USING (line_id)
