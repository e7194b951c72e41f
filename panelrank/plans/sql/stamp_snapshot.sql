-- Snapshot lines stamped with the report year, in the panel's five columns.
SELECT country_name, CAST(2021 AS INTEGER) AS year, ladder_score, logged_gdp_per_capita, healthy_life_expectancy
FROM wellbeing_snapshot
