-- Mean logged GDP per year and its percent change from the previous year present.
WITH panel AS (
  SELECT country_name, CAST(2021 AS INTEGER) AS year, ladder_score, logged_gdp_per_capita, healthy_life_expectancy
  FROM wellbeing_snapshot
  UNION ALL
  SELECT country_name, year, life_ladder, log_gdp_per_capita, healthy_life_expectancy_at_birth
  FROM wellbeing_history
),
m AS (SELECT year, avg(logged_gdp_per_capita) AS mean FROM panel WHERE year IS NOT NULL GROUP BY year),
l AS (SELECT year, mean, lag(year) OVER (ORDER BY year) AS previous_year, lag(mean) OVER (ORDER BY year) AS pm FROM m)
SELECT year, mean, previous_year, CASE WHEN pm <> 0 THEN (mean - pm) / pm * 100 END AS pct_change FROM l
