-- The Bronze rows that have an event time and a client.
SELECT * FROM {timed_sales} WHERE client_id IS NOT NULL
