-- Percent change of each measure's mean from 2020 history lines to the snapshot.
WITH m AS (
  SELECT 'ladder_score' AS measure,
         (SELECT avg(life_ladder) FROM wellbeing_history WHERE year = 2020) AS base_mean,
         (SELECT avg(ladder_score) FROM wellbeing_snapshot) AS target_mean
  UNION ALL
  SELECT 'logged_gdp_per_capita',
         (SELECT avg(log_gdp_per_capita) FROM wellbeing_history WHERE year = 2020),
         (SELECT avg(logged_gdp_per_capita) FROM wellbeing_snapshot)
  UNION ALL
  SELECT 'healthy_life_expectancy',
         (SELECT avg(healthy_life_expectancy_at_birth) FROM wellbeing_history WHERE year = 2020),
         (SELECT avg(healthy_life_expectancy) FROM wellbeing_snapshot)
), c AS (
  SELECT *, CASE WHEN base_mean <> 0 THEN (target_mean - base_mean) / base_mean * 100 END AS pct_change FROM m
)
SELECT measure, base_mean, target_mean, pct_change,
       CASE WHEN pct_change > 0 THEN 'increase' WHEN pct_change < 0 THEN 'decrease'
            WHEN pct_change = 0 THEN 'unchanged' END AS direction
FROM c
