-- Per name: year of the highest score (ties to the latest), that score, years with a score.
WITH panel AS (
  SELECT country_name, CAST(2021 AS INTEGER) AS year, ladder_score, logged_gdp_per_capita, healthy_life_expectancy
  FROM wellbeing_snapshot
  UNION ALL
  SELECT country_name, year, life_ladder, log_gdp_per_capita, healthy_life_expectancy_at_birth
  FROM wellbeing_history
),
s AS (SELECT * FROM panel WHERE country_name IS NOT NULL AND year IS NOT NULL AND ladder_score IS NOT NULL),
b AS (SELECT country_name, year, ladder_score FROM s
      QUALIFY row_number() OVER (PARTITION BY country_name ORDER BY ladder_score DESC, year DESC) = 1),
y AS (SELECT country_name, count(DISTINCT year) AS years_scored FROM s GROUP BY country_name)
SELECT b.country_name, b.year AS best_year, b.ladder_score AS best_ladder, y.years_scored
FROM b JOIN y USING (country_name)
