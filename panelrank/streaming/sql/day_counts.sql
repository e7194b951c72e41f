-- Per UTC day of arrival: distinct revisions, withdrawals among them, distinct area keys.
WITH d AS (SELECT DISTINCT ON (revision_id) * FROM wellbeing_revisions),
k AS (SELECT *, date_trunc('day', timezone('UTC', received_at)) AS day_start,
             lower(trim(country_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS area_key FROM d)
SELECT day_start, day_start + INTERVAL 1 DAY AS day_end, count(*) AS revisions,
       count(*) FILTER (WHERE value IS NULL) AS withdrawals, count(DISTINCT area_key) AS areas
FROM k GROUP BY day_start
