-- The richest 2020 history row and its happiness rank among all 2020 rows.
WITH h AS (
  SELECT country_name, year, life_ladder AS ladder_score, log_gdp_per_capita AS logged_gdp_per_capita,
         healthy_life_expectancy_at_birth AS healthy_life_expectancy
  FROM wellbeing_history
),
y AS (SELECT * FROM h WHERE year = 2020),
r AS (SELECT *, rank() OVER (ORDER BY ladder_score DESC NULLS LAST) AS rk FROM y)
SELECT country_name, year, ladder_score, logged_gdp_per_capita, healthy_life_expectancy,
       CAST(rk AS INTEGER) AS happiness_ranking
FROM r ORDER BY logged_gdp_per_capita DESC NULLS LAST, country_name ASC NULLS LAST, rk ASC LIMIT 1
