-- The ten first panel rows of each year by score then name.
WITH panel AS (
  SELECT country_name, CAST(2021 AS INTEGER) AS year, ladder_score, logged_gdp_per_capita, healthy_life_expectancy
  FROM wellbeing_snapshot
  UNION ALL
  SELECT country_name, year, life_ladder, log_gdp_per_capita, healthy_life_expectancy_at_birth
  FROM wellbeing_history
)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY ladder_score DESC NULLS LAST, country_name ASC NULLS LAST) AS INTEGER) AS position,
       country_name, ladder_score
FROM panel
QUALIFY position <= 10
