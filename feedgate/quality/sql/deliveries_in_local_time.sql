-- Five and a half hours ahead of UTC, to the second.
SELECT delivery_id, strftime(landed_at + INTERVAL 330 MINUTE, '%Y-%m-%d %H:%M:%S') AS local_time FROM deliveries
