SELECT
    line_id, side, days,
    (SELECT count(*) FROM vector_slots)::INT AS vector_size,
    coalesce(slots, []) AS slots,
    coalesce(slot_values, []) AS slot_values
FROM sales LEFT JOIN vectors USING (feed_name, line_id)
