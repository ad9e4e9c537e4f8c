SELECT feed_name, line_id, file_name, feed_date, verdict AS reason, line
FROM split_lines
WHERE verdict IN ('short', 'no_id')
