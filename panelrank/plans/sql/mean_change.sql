-- Mean logged GDP of 2020 history lines against the snapshot's, as a percent change.
WITH m AS (
  SELECT (SELECT avg(log_gdp_per_capita) FROM wellbeing_history WHERE year = 2020) AS base_mean,
         (SELECT avg(logged_gdp_per_capita) FROM wellbeing_snapshot) AS target_mean
), c AS (
  SELECT *, CASE WHEN base_mean <> 0 THEN (target_mean - base_mean) / base_mean * 100 END AS pct_change FROM m
)
SELECT base_mean, target_mean, pct_change,
       CASE WHEN pct_change > 0 THEN 'increase' WHEN pct_change < 0 THEN 'decrease'
            WHEN pct_change = 0 THEN 'unchanged' END AS direction
FROM c
