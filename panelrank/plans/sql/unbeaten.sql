-- Rows of each year that no other row outdoes on all three measures.
WITH panel AS (
  SELECT country_name, CAST(2021 AS INTEGER) AS year, ladder_score, logged_gdp_per_capita, healthy_life_expectancy
  FROM wellbeing_snapshot
  UNION ALL
  SELECT country_name, year, life_ladder, log_gdp_per_capita, healthy_life_expectancy_at_birth
  FROM wellbeing_history
),
filled AS (SELECT DISTINCT * FROM panel WHERE country_name IS NOT NULL AND year IS NOT NULL
  AND ladder_score IS NOT NULL AND logged_gdp_per_capita IS NOT NULL AND healthy_life_expectancy IS NOT NULL)
SELECT * FROM filled p WHERE NOT EXISTS (
  SELECT 1 FROM filled q
  WHERE q.year = p.year AND q.ladder_score >= p.ladder_score AND q.logged_gdp_per_capita >= p.logged_gdp_per_capita
    AND q.healthy_life_expectancy >= p.healthy_life_expectancy
    AND (q.ladder_score > p.ladder_score OR q.logged_gdp_per_capita > p.logged_gdp_per_capita OR q.healthy_life_expectancy > p.healthy_life_expectancy))
