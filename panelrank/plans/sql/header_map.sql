-- How each raw header is normalised.
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name AS raw_name,
       replace(lower(trim(column_name)), ' ', '_') AS normalized_name
FROM information_schema.columns
WHERE table_name IN ('wellbeing_snapshot', 'wellbeing_history')
