-- The lines that have all fields and a readable day.
SELECT kind, customer_id, delivery_point_id, day AS date, product_id, quantity, loaded_at
FROM booked_lines
WHERE complete AND day IS NOT NULL
