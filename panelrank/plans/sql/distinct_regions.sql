-- Distinct region values as stored.
SELECT DISTINCT regional_indicator FROM wellbeing_snapshot
