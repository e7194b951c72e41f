-- Latest revision of each figure and its number of distinct revisions.
WITH d AS (SELECT DISTINCT ON (revision_id) * FROM wellbeing_revisions),
k AS (SELECT *, lower(trim(country_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS area_key FROM d),
latest AS (
  SELECT area_key, year, indicator, value, received_at, revision_id,
         count(*) OVER (PARTITION BY area_key, year, indicator) AS revisions
  FROM k
  QUALIFY row_number() OVER (PARTITION BY area_key, year, indicator ORDER BY received_at DESC, revision_id DESC) = 1
)
SELECT * FROM latest
