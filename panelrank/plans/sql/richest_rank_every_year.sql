-- Per history year, the richest row and its happiness rank in that year.
WITH h AS (
  SELECT country_name, year, life_ladder AS ladder_score, log_gdp_per_capita AS logged_gdp_per_capita,
         healthy_life_expectancy_at_birth AS healthy_life_expectancy
  FROM wellbeing_history
),
r AS (SELECT *, rank() OVER (PARTITION BY year ORDER BY ladder_score DESC NULLS LAST) AS rk FROM h WHERE year IS NOT NULL)
SELECT year, country_name, logged_gdp_per_capita, ladder_score, CAST(rk AS INTEGER) AS happiness_ranking
FROM r
QUALIFY row_number() OVER (PARTITION BY year ORDER BY logged_gdp_per_capita DESC NULLS LAST, country_name ASC NULLS LAST, rk ASC) = 1
