-- Per continent: year-to-year transitions and how often a leader kept first place.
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
r AS (SELECT *, rank() OVER (PARTITION BY continent, year ORDER BY ladder_score DESC NULLS LAST) AS rk FROM labelled),
led AS (SELECT DISTINCT continent, year, country_name FROM r
        WHERE rk = 1 AND year IS NOT NULL AND country_name IS NOT NULL),
years AS (SELECT DISTINCT continent, year FROM labelled WHERE year IS NOT NULL),
steps AS (SELECT continent, year, lead(year) OVER (PARTITION BY continent ORDER BY year) AS next_year FROM years),
s2 AS (SELECT * FROM steps WHERE next_year IS NOT NULL),
kept AS (
  SELECT DISTINCT a.continent, a.year
  FROM led a
  JOIN s2 ON a.continent = s2.continent AND a.year = s2.year
  JOIN led b ON b.continent = a.continent AND b.year = s2.next_year AND b.country_name = a.country_name
)
SELECT s2.continent, count(*) AS transitions, count(kept.year) AS kept, count(kept.year) / count(*) AS kept_share
FROM s2 LEFT JOIN kept ON s2.continent = kept.continent AND s2.year = kept.year
GROUP BY s2.continent
