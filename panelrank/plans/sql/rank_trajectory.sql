-- Per name and year: best rank, previous ranked year and rank, and the change.
WITH panel AS (
  SELECT country_name, CAST(2021 AS INTEGER) AS year, ladder_score, logged_gdp_per_capita, healthy_life_expectancy
  FROM wellbeing_snapshot
  UNION ALL
  SELECT country_name, year, life_ladder, log_gdp_per_capita, healthy_life_expectancy_at_birth
  FROM wellbeing_history
),
r AS (SELECT *, rank() OVER (PARTITION BY year ORDER BY ladder_score DESC NULLS LAST) AS rk FROM panel),
b AS (SELECT country_name, year, CAST(min(rk) AS INTEGER) AS year_rank FROM r
      WHERE country_name IS NOT NULL AND year IS NOT NULL GROUP BY country_name, year)
SELECT country_name, year, year_rank,
       lag(year) OVER (PARTITION BY country_name ORDER BY year) AS previous_year,
       lag(year_rank) OVER (PARTITION BY country_name ORDER BY year) AS previous_rank,
       CAST(lag(year_rank) OVER (PARTITION BY country_name ORDER BY year) - year_rank AS INTEGER) AS rank_change
FROM b
