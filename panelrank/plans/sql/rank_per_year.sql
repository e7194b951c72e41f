-- Every panel row with its rank inside its year.
WITH panel AS (
  SELECT country_name, CAST(2021 AS INTEGER) AS year, ladder_score, logged_gdp_per_capita, healthy_life_expectancy
  FROM wellbeing_snapshot
  UNION ALL
  SELECT country_name, year, life_ladder, log_gdp_per_capita, healthy_life_expectancy_at_birth
  FROM wellbeing_history
)
SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY ladder_score DESC NULLS LAST) AS INTEGER) AS year_rank
FROM panel
