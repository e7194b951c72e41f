-- Per year: leading rows before and after the revisions, and names leading on one side only.
WITH d AS (SELECT DISTINCT ON (revision_id) * FROM wellbeing_revisions),
k AS (SELECT *, lower(trim(country_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS area_key FROM d),
latest AS (
  SELECT area_key, year, indicator, value, received_at, revision_id,
         count(*) OVER (PARTITION BY area_key, year, indicator) AS revisions
  FROM k
  QUALIFY row_number() OVER (PARTITION BY area_key, year, indicator ORDER BY received_at DESC, revision_id DESC) = 1
),
hk AS (SELECT *, lower(trim(country_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS _key FROM wellbeing_history),
f AS (SELECT area_key, year, indicator, value FROM latest),
revised AS (
  SELECT hk.country_name, hk.year,
    CASE WHEN EXISTS (SELECT 1 FROM f WHERE f.area_key = hk._key AND f.year = hk.year AND f.indicator = 'life_ladder')
         THEN (SELECT value FROM f WHERE f.area_key = hk._key AND f.year = hk.year AND f.indicator = 'life_ladder') ELSE hk.life_ladder END AS life_ladder,
    CASE WHEN EXISTS (SELECT 1 FROM f WHERE f.area_key = hk._key AND f.year = hk.year AND f.indicator = 'log_gdp_per_capita')
         THEN (SELECT value FROM f WHERE f.area_key = hk._key AND f.year = hk.year AND f.indicator = 'log_gdp_per_capita') ELSE hk.log_gdp_per_capita END AS log_gdp_per_capita,
    CASE WHEN EXISTS (SELECT 1 FROM f WHERE f.area_key = hk._key AND f.year = hk.year AND f.indicator = 'social_support')
         THEN (SELECT value FROM f WHERE f.area_key = hk._key AND f.year = hk.year AND f.indicator = 'social_support') ELSE hk.social_support END AS social_support,
    CASE WHEN EXISTS (SELECT 1 FROM f WHERE f.area_key = hk._key AND f.year = hk.year AND f.indicator = 'healthy_life_expectancy_at_birth')
         THEN (SELECT value FROM f WHERE f.area_key = hk._key AND f.year = hk.year AND f.indicator = 'healthy_life_expectancy_at_birth') ELSE hk.healthy_life_expectancy_at_birth END AS healthy_life_expectancy_at_birth,
    CASE WHEN EXISTS (SELECT 1 FROM f WHERE f.area_key = hk._key AND f.year = hk.year AND f.indicator = 'freedom_to_make_life_choices')
         THEN (SELECT value FROM f WHERE f.area_key = hk._key AND f.year = hk.year AND f.indicator = 'freedom_to_make_life_choices') ELSE hk.freedom_to_make_life_choices END AS freedom_to_make_life_choices,
    CASE WHEN EXISTS (SELECT 1 FROM f WHERE f.area_key = hk._key AND f.year = hk.year AND f.indicator = 'generosity')
         THEN (SELECT value FROM f WHERE f.area_key = hk._key AND f.year = hk.year AND f.indicator = 'generosity') ELSE hk.generosity END AS generosity,
    CASE WHEN EXISTS (SELECT 1 FROM f WHERE f.area_key = hk._key AND f.year = hk.year AND f.indicator = 'perceptions_of_corruption')
         THEN (SELECT value FROM f WHERE f.area_key = hk._key AND f.year = hk.year AND f.indicator = 'perceptions_of_corruption') ELSE hk.perceptions_of_corruption END AS perceptions_of_corruption,
    CASE WHEN EXISTS (SELECT 1 FROM f WHERE f.area_key = hk._key AND f.year = hk.year AND f.indicator = 'positive_affect')
         THEN (SELECT value FROM f WHERE f.area_key = hk._key AND f.year = hk.year AND f.indicator = 'positive_affect') ELSE hk.positive_affect END AS positive_affect,
    CASE WHEN EXISTS (SELECT 1 FROM f WHERE f.area_key = hk._key AND f.year = hk.year AND f.indicator = 'negative_affect')
         THEN (SELECT value FROM f WHERE f.area_key = hk._key AND f.year = hk.year AND f.indicator = 'negative_affect') ELSE hk.negative_affect END AS negative_affect
  FROM hk
),
before_panel AS (
  SELECT country_name, CAST(2021 AS INTEGER) AS year, ladder_score FROM wellbeing_snapshot
  UNION ALL
  SELECT country_name, year, life_ladder FROM wellbeing_history
),
after_panel AS (
  SELECT country_name, CAST(2021 AS INTEGER) AS year, ladder_score FROM wellbeing_snapshot
  UNION ALL
  SELECT country_name, year, life_ladder FROM revised
),
lb AS (SELECT year, country_name FROM before_panel
       QUALIFY rank() OVER (PARTITION BY year ORDER BY ladder_score DESC NULLS LAST) = 1),
la AS (SELECT year, country_name FROM after_panel
       QUALIFY rank() OVER (PARTITION BY year ORDER BY ladder_score DESC NULLS LAST) = 1),
st AS (SELECT year, country_name, 1 AS b, 0 AS a FROM lb UNION ALL SELECT year, country_name, 0, 1 FROM la),
pn AS (SELECT year, country_name, sum(b) AS nb, sum(a) AS na FROM st GROUP BY year, country_name)
SELECT year, CAST(sum(nb) AS BIGINT) AS leaders_before, CAST(sum(na) AS BIGINT) AS leaders_after,
       count(*) FILTER (WHERE (nb = 0 OR na = 0) AND country_name IS NOT NULL) AS names_changed
FROM pn GROUP BY year
