-- The snapshot line with the highest score, ties to the smallest name.
SELECT country_name, ladder_score FROM wellbeing_snapshot
ORDER BY ladder_score DESC NULLS LAST, country_name ASC NULLS LAST LIMIT 1
