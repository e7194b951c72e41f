-- Per feed origin: records, distinct revisions, withdrawals, figures touched, first and last arrival.
WITH d AS (SELECT DISTINCT ON (revision_id) * FROM wellbeing_revisions),
k AS (SELECT *, lower(trim(country_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS area_key FROM d),
s AS (SELECT source, count(*) AS revisions, count(*) FILTER (WHERE value IS NULL) AS withdrawals,
             count(DISTINCT (area_key, year, indicator)) AS figures,
             min(received_at) AS first_received, max(received_at) AS last_received
      FROM k GROUP BY source),
r AS (SELECT source, count(*) AS records FROM wellbeing_revisions GROUP BY source)
SELECT s.source, r.records, s.revisions, s.withdrawals, s.figures, s.first_received, s.last_received
FROM s JOIN r USING (source)
