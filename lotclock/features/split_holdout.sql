SELECT line_id, vehicle_id, bucket_no, side FROM sales
