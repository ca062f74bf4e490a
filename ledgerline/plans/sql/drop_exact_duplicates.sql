-- Distinct app event rows.
SELECT DISTINCT * FROM app_events
