-- Top-scoring rows of each (continent, year).
WITH panel AS (
  SELECT country_name, CAST(2021 AS INTEGER) AS year, ladder_score, logged_gdp_per_capita, healthy_life_expectancy
  FROM wellbeing_snapshot
  UNION ALL
  SELECT country_name, year, life_ladder, log_gdp_per_capita, healthy_life_expectancy_at_birth
  FROM wellbeing_history
),
regions AS (
  SELECT country_name, min(regional_indicator) AS regional_indicator
  FROM wellbeing_snapshot WHERE country_name IS NOT NULL GROUP BY country_name
),
labelled AS (
  SELECT p.*, CASE
    WHEN country_name IN ('Australia', 'New Zealand') THEN 'Oceania'
    WHEN contains(regional_indicator, 'Middle East')
         AND NOT coalesce(country_name IN ('Lybia', 'Morocco', 'Algeria', 'Tunisia', 'Palestinian Territories', 'Egypt'), false)
      THEN 'Asia'
    WHEN contains(regional_indicator, 'Africa') THEN 'Africa'
    WHEN contains(regional_indicator, 'America') THEN 'America'
    WHEN contains(regional_indicator, 'Asia') THEN 'Asia'
    WHEN contains(regional_indicator, 'Europe') THEN 'Europe'
    WHEN contains(regional_indicator, 'Commonwealth') THEN 'Unknown'
    ELSE 'Not classified'
  END AS continent
  FROM (SELECT panel.*, regions.regional_indicator FROM panel LEFT JOIN regions USING (country_name)) p
),
r AS (SELECT *, rank() OVER (PARTITION BY continent, year ORDER BY ladder_score DESC NULLS LAST) AS rk FROM labelled)
SELECT continent, year, country_name, ladder_score FROM r WHERE rk = 1
