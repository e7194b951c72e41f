-- Per year: top score, runner-up score (second row in score order) and the gap.
WITH panel AS (
  SELECT country_name, CAST(2021 AS INTEGER) AS year, ladder_score, logged_gdp_per_capita, healthy_life_expectancy
  FROM wellbeing_snapshot
  UNION ALL
  SELECT country_name, year, life_ladder, log_gdp_per_capita, healthy_life_expectancy_at_birth
  FROM wellbeing_history
),
r AS (SELECT year, ladder_score, row_number() OVER (PARTITION BY year ORDER BY ladder_score DESC) AS pos
      FROM panel WHERE ladder_score IS NOT NULL)
SELECT year, max(ladder_score) FILTER (WHERE pos = 1) AS top_score,
       max(ladder_score) FILTER (WHERE pos = 2) AS runner_up_score,
       max(ladder_score) FILTER (WHERE pos = 1) - max(ladder_score) FILTER (WHERE pos = 2) AS margin
FROM r WHERE pos <= 2 GROUP BY year
