-- Per name over years after 2016: mean life expectancy and rows with a name.
WITH panel AS (
  SELECT country_name, CAST(2021 AS INTEGER) AS year, ladder_score, logged_gdp_per_capita, healthy_life_expectancy
  FROM wellbeing_snapshot
  UNION ALL
  SELECT country_name, year, life_ladder, log_gdp_per_capita, healthy_life_expectancy_at_birth
  FROM wellbeing_history
)
SELECT country_name, avg(healthy_life_expectancy) AS avg_healthy_life_expectancy, count(country_name) AS num_registers
FROM panel WHERE year > 2016 GROUP BY country_name
