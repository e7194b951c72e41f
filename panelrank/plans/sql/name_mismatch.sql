-- Names found in only one extract.
WITH s AS (SELECT DISTINCT country_name FROM wellbeing_snapshot WHERE country_name IS NOT NULL),
h AS (SELECT DISTINCT country_name FROM wellbeing_history WHERE country_name IS NOT NULL)
SELECT country_name, 'snapshot_only' AS side FROM s WHERE country_name NOT IN (SELECT country_name FROM h)
UNION ALL
SELECT country_name, 'history_only' FROM h WHERE country_name NOT IN (SELECT country_name FROM s)
