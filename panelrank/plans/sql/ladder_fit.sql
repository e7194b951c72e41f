-- Least-squares fit of the score on logged GDP and life expectancy, via centred moments.
WITH panel AS (
  SELECT country_name, CAST(2021 AS INTEGER) AS year, ladder_score, logged_gdp_per_capita, healthy_life_expectancy
  FROM wellbeing_snapshot
  UNION ALL
  SELECT country_name, year, life_ladder, log_gdp_per_capita, healthy_life_expectancy_at_birth
  FROM wellbeing_history
),
u AS (SELECT * FROM panel WHERE ladder_score IS NOT NULL AND logged_gdp_per_capita IS NOT NULL AND healthy_life_expectancy IS NOT NULL),
m AS (SELECT count(*) AS n, avg(ladder_score) AS my, avg(logged_gdp_per_capita) AS m1, avg(healthy_life_expectancy) AS m2,
             var_pop(logged_gdp_per_capita) AS v11, var_pop(healthy_life_expectancy) AS v22,
             covar_pop(logged_gdp_per_capita, healthy_life_expectancy) AS v12,
             covar_pop(logged_gdp_per_capita, ladder_score) AS v1y, covar_pop(healthy_life_expectancy, ladder_score) AS v2y,
             var_pop(ladder_score) AS vyy FROM u),
b AS (SELECT *, (v22 * v1y - v12 * v2y) / (v11 * v22 - v12 * v12) AS b1,
                (v11 * v2y - v12 * v1y) / (v11 * v22 - v12 * v12) AS b2 FROM m)
SELECT my - b1 * m1 - b2 * m2 AS intercept, b1 AS coef_gdp, b2 AS coef_life, (b1 * v1y + b2 * v2y) / vyy AS r2, n
FROM b
