-- Snapshot lines of the Middle East and North Africa region, exactly.
SELECT regional_indicator, country_name, ladder_score FROM wellbeing_snapshot
WHERE regional_indicator = 'Middle East and North Africa'
