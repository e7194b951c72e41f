-- The name with the most year wins.
WITH panel AS (
  SELECT country_name, CAST(2021 AS INTEGER) AS year, ladder_score, logged_gdp_per_capita, healthy_life_expectancy
  FROM wellbeing_snapshot
  UNION ALL
  SELECT country_name, year, life_ladder, log_gdp_per_capita, healthy_life_expectancy_at_birth
  FROM wellbeing_history
),
r AS (SELECT *, rank() OVER (PARTITION BY year ORDER BY ladder_score DESC NULLS LAST) AS rk FROM panel)
SELECT country_name, count(*) AS wins FROM r WHERE rk = 1
GROUP BY country_name ORDER BY wins DESC, country_name ASC NULLS LAST LIMIT 1
