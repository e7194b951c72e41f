-- Per year: rows with all three measures and the ladder score's correlation with GDP and life
-- expectancy (null with fewer than two rows).
WITH panel AS (
  SELECT country_name, CAST(2021 AS INTEGER) AS year, ladder_score, logged_gdp_per_capita, healthy_life_expectancy
  FROM wellbeing_snapshot
  UNION ALL
  SELECT country_name, year, life_ladder, log_gdp_per_capita, healthy_life_expectancy_at_birth
  FROM wellbeing_history
)
SELECT year, count(*) AS n,
       CASE WHEN count(*) > 1 THEN corr(ladder_score, logged_gdp_per_capita) END AS corr_gdp,
       CASE WHEN count(*) > 1 THEN corr(ladder_score, healthy_life_expectancy) END AS corr_life
FROM panel
WHERE ladder_score IS NOT NULL AND logged_gdp_per_capita IS NOT NULL AND healthy_life_expectancy IS NOT NULL
GROUP BY year
