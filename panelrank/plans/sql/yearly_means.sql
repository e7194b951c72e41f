-- Per year: rows and the mean of each measure.
WITH panel AS (
  SELECT country_name, CAST(2021 AS INTEGER) AS year, ladder_score, logged_gdp_per_capita, healthy_life_expectancy
  FROM wellbeing_snapshot
  UNION ALL
  SELECT country_name, year, life_ladder, log_gdp_per_capita, healthy_life_expectancy_at_birth
  FROM wellbeing_history
)
SELECT year, count(*) AS rows, avg(ladder_score) AS mean_ladder_score,
       avg(logged_gdp_per_capita) AS mean_logged_gdp_per_capita, avg(healthy_life_expectancy) AS mean_healthy_life_expectancy
FROM panel GROUP BY year
