-- The revised history and the snapshot as year 2021, merged to one line per area and year.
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
lines AS (
  SELECT * FROM revised
  UNION ALL
  SELECT country_name, 2021, ladder_score, logged_gdp_per_capita, social_support, healthy_life_expectancy, freedom_to_make_life_choices, generosity, perceptions_of_corruption, NULL, NULL FROM wellbeing_snapshot
)
SELECT country_name, CAST(year AS INTEGER) AS year,
  CASE WHEN count(DISTINCT life_ladder) = 1 THEN min(life_ladder) END AS life_ladder,
  CASE WHEN count(DISTINCT log_gdp_per_capita) = 1 THEN min(log_gdp_per_capita) END AS log_gdp_per_capita,
  CASE WHEN count(DISTINCT social_support) = 1 THEN min(social_support) END AS social_support,
  CASE WHEN count(DISTINCT healthy_life_expectancy_at_birth) = 1 THEN min(healthy_life_expectancy_at_birth) END AS healthy_life_expectancy_at_birth,
  CASE WHEN count(DISTINCT freedom_to_make_life_choices) = 1 THEN min(freedom_to_make_life_choices) END AS freedom_to_make_life_choices,
  CASE WHEN count(DISTINCT generosity) = 1 THEN min(generosity) END AS generosity,
  CASE WHEN count(DISTINCT perceptions_of_corruption) = 1 THEN min(perceptions_of_corruption) END AS perceptions_of_corruption,
  CASE WHEN count(DISTINCT positive_affect) = 1 THEN min(positive_affect) END AS positive_affect,
  CASE WHEN count(DISTINCT negative_affect) = 1 THEN min(negative_affect) END AS negative_affect,
  CAST((count(DISTINCT life_ladder) > 1)::INT + (count(DISTINCT log_gdp_per_capita) > 1)::INT + (count(DISTINCT social_support) > 1)::INT + (count(DISTINCT healthy_life_expectancy_at_birth) > 1)::INT + (count(DISTINCT freedom_to_make_life_choices) > 1)::INT + (count(DISTINCT generosity) > 1)::INT + (count(DISTINCT perceptions_of_corruption) > 1)::INT + (count(DISTINCT positive_affect) > 1)::INT + (count(DISTINCT negative_affect) > 1)::INT AS INTEGER) AS conflicts
FROM lines
WHERE country_name IS NOT NULL AND year IS NOT NULL AND coalesce(life_ladder, log_gdp_per_capita, social_support, healthy_life_expectancy_at_birth, freedom_to_make_life_choices, generosity, perceptions_of_corruption, positive_affect, negative_affect) IS NOT NULL
GROUP BY ALL
