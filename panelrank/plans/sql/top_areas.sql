-- The ten first snapshot lines by score then name, numbered.
SELECT CAST(row_number() OVER (ORDER BY ladder_score DESC NULLS LAST, country_name ASC NULLS LAST) AS INTEGER) AS position,
       country_name, ladder_score
FROM wellbeing_snapshot
QUALIFY position <= 10
