-- All panel rows of names that led some year.
WITH panel AS (
  SELECT country_name, CAST(2021 AS INTEGER) AS year, ladder_score, logged_gdp_per_capita, healthy_life_expectancy
  FROM wellbeing_snapshot
  UNION ALL
  SELECT country_name, year, life_ladder, log_gdp_per_capita, healthy_life_expectancy_at_birth
  FROM wellbeing_history
),
r AS (SELECT *, rank() OVER (PARTITION BY year ORDER BY ladder_score DESC NULLS LAST) AS rk FROM panel)
SELECT * FROM panel WHERE country_name IN (SELECT country_name FROM r WHERE rk = 1 AND country_name IS NOT NULL)
