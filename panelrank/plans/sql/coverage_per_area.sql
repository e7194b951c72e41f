-- Per name: distinct years, first and last year, rows and gaps.
WITH panel AS (
  SELECT country_name, CAST(2021 AS INTEGER) AS year, ladder_score, logged_gdp_per_capita, healthy_life_expectancy
  FROM wellbeing_snapshot
  UNION ALL
  SELECT country_name, year, life_ladder, log_gdp_per_capita, healthy_life_expectancy_at_birth
  FROM wellbeing_history
),
c AS (SELECT country_name, count(DISTINCT year) AS years, min(year) AS first_year, max(year) AS last_year, count(*) AS rows
      FROM panel WHERE country_name IS NOT NULL AND year IS NOT NULL GROUP BY country_name)
SELECT *, last_year - first_year + 1 - years AS gaps FROM c
