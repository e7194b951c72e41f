-- Each continent's mean score against the year before, split by what its areas did.
WITH panel AS (
  SELECT country_name, 2021 AS year, ladder_score FROM wellbeing_snapshot
  UNION ALL
  SELECT country_name, year, life_ladder FROM wellbeing_history
),
scores AS (
  SELECT country_name, year, avg(DISTINCT ladder_score) AS score FROM panel
  WHERE country_name IS NOT NULL AND year IS NOT NULL AND ladder_score IS NOT NULL GROUP BY ALL
),
placed AS (
  SELECT s.*, (SELECT arg_max({'region': r.regional_indicator}, r.from_year).region FROM wellbeing_regions r
               WHERE r.country_name = s.country_name AND r.from_year <= s.year) AS region
  FROM scores s
),
labelled AS (
  SELECT country_name, year, score, CASE
    WHEN country_name IN ('Australia', 'New Zealand') THEN 'Oceania'
    WHEN contains(region, 'Middle East')
         AND country_name NOT IN ('Lybia', 'Morocco', 'Algeria', 'Tunisia', 'Palestinian Territories', 'Egypt')
      THEN 'Asia'
    WHEN contains(region, 'Africa') THEN 'Africa'
    WHEN contains(region, 'America') THEN 'America'
    WHEN contains(region, 'Asia') THEN 'Asia'
    WHEN contains(region, 'Europe') THEN 'Europe'
    WHEN contains(region, 'Commonwealth') THEN 'Unknown'
    ELSE 'Not classified'
  END AS continent
  FROM placed
),
-- Every area of a continent-year beside its own line of the other year.
arrivals AS (
  SELECT a.continent, a.year, a.score, b.continent IS NOT NULL AS in_both, coalesce(b.continent = a.continent, false) AS stays
  FROM labelled a LEFT JOIN labelled b ON b.country_name = a.country_name AND b.year = a.year - 1
),
departures AS (
  SELECT b.continent, b.year + 1 AS year, b.score, a.continent IS NOT NULL AS in_both, coalesce(b.continent = a.continent, false) AS stays
  FROM labelled b LEFT JOIN labelled a ON b.country_name = a.country_name AND b.year = a.year - 1
),
now AS (SELECT *, avg(CASE WHEN stays THEN score END) OVER w AS stayers, count(*) OVER w AS n FROM arrivals WINDOW w AS (PARTITION BY continent, year)),
before AS (SELECT *, avg(CASE WHEN stays THEN score END) OVER w AS stayers, count(*) OVER w AS n FROM departures WINDOW w AS (PARTITION BY continent, year)),
a AS (
  SELECT continent, year, count(*) AS areas, avg(score) AS mean, any_value(stayers) AS stayers,
         sum(CASE WHEN NOT stays AND in_both THEN (score - stayers) / n ELSE 0 END) AS moved,
         sum(CASE WHEN NOT in_both THEN (score - stayers) / n ELSE 0 END) AS coverage
  FROM now GROUP BY ALL
),
b AS (
  SELECT continent, year, avg(score) AS mean, any_value(stayers) AS stayers,
         sum(CASE WHEN NOT stays AND in_both THEN (score - stayers) / n ELSE 0 END) AS moved,
         sum(CASE WHEN NOT in_both THEN (score - stayers) / n ELSE 0 END) AS coverage
  FROM before GROUP BY ALL
)
SELECT a.continent, a.year, a.areas, a.mean AS mean_score, a.mean - b.mean AS change, a.stayers - b.stayers AS from_stayers,
       CASE WHEN a.stayers IS NOT NULL THEN a.moved - b.moved END AS from_moved,
       CASE WHEN a.stayers IS NOT NULL THEN a.coverage - b.coverage END AS from_coverage
FROM a JOIN b USING (continent, year)
