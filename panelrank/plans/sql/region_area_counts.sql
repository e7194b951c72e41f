-- Per region value: lines and distinct names.
SELECT regional_indicator, count(*) AS lines, count(DISTINCT country_name) AS areas
FROM wellbeing_snapshot GROUP BY regional_indicator
