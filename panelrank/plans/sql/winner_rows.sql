-- The 2019 rows of the top mean life expectancy name.
WITH panel AS (
  SELECT country_name, CAST(2021 AS INTEGER) AS year, ladder_score, logged_gdp_per_capita, healthy_life_expectancy
  FROM wellbeing_snapshot
  UNION ALL
  SELECT country_name, year, life_ladder, log_gdp_per_capita, healthy_life_expectancy_at_birth
  FROM wellbeing_history
),
w AS (SELECT country_name, avg(healthy_life_expectancy) AS a FROM panel WHERE year > 2016 GROUP BY country_name
      ORDER BY a DESC NULLS LAST, country_name ASC NULLS LAST LIMIT 1)
SELECT country_name, year, healthy_life_expectancy FROM panel
WHERE year = 2019 AND country_name = (SELECT country_name FROM w)
