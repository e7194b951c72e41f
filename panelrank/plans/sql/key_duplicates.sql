-- (name, year) keys with more than one row: rows and distinct versions.
WITH panel AS (
  SELECT country_name, CAST(2021 AS INTEGER) AS year, ladder_score, logged_gdp_per_capita, healthy_life_expectancy
  FROM wellbeing_snapshot
  UNION ALL
  SELECT country_name, year, life_ladder, log_gdp_per_capita, healthy_life_expectancy_at_birth
  FROM wellbeing_history
),
v AS (SELECT country_name, year, ladder_score, logged_gdp_per_capita, healthy_life_expectancy, count(*) AS n
      FROM panel WHERE country_name IS NOT NULL AND year IS NOT NULL
      GROUP BY ALL)
SELECT country_name, year, sum(n)::BIGINT AS rows, count(*) AS versions FROM v GROUP BY country_name, year HAVING sum(n) > 1
