SELECT
    feed_name, file_name, feed_date, count(*) AS n_lines,
    count(*) FILTER (verdict = 'header') AS n_headers,
    count(*) FILTER (verdict = 'short') AS n_short,
    count(*) FILTER (verdict = 'no_id') AS n_no_id,
    count(*) FILTER (verdict = 'record') AS n_records,
    n_records - count(DISTINCT line) FILTER (verdict = 'record') AS n_repeats,
    (epoch_us(max(landed_at)) // 86400000000 - (feed_date - DATE '1970-01-01'))::INT AS days_late
FROM split_lines
GROUP BY feed_name, file_name, feed_date
