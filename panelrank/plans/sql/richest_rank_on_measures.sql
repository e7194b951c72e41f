-- Rank of the richest 2020 row on ladder score and on life expectancy.
WITH h AS (
  SELECT country_name, year, life_ladder AS ladder_score, log_gdp_per_capita AS logged_gdp_per_capita,
         healthy_life_expectancy_at_birth AS healthy_life_expectancy
  FROM wellbeing_history
),
y AS (SELECT * FROM h WHERE year = 2020),
r AS (SELECT *, rank() OVER (ORDER BY ladder_score DESC NULLS LAST) AS rl,
                rank() OVER (ORDER BY healthy_life_expectancy DESC NULLS LAST) AS rh FROM y),
p AS (SELECT * FROM r ORDER BY logged_gdp_per_capita DESC NULLS LAST, country_name ASC NULLS LAST, rl ASC LIMIT 1)
SELECT 'ladder_score' AS measure, country_name, ladder_score AS value, CAST(rl AS INTEGER) AS rank FROM p
UNION ALL
SELECT 'healthy_life_expectancy', country_name, healthy_life_expectancy, CAST(rh AS INTEGER) FROM p
