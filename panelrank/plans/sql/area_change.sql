-- Per name in both the 2020 history and the snapshot, the change of its mean score.
WITH b AS (SELECT country_name, avg(life_ladder) AS base FROM wellbeing_history
           WHERE year = 2020 AND country_name IS NOT NULL GROUP BY country_name),
t AS (SELECT country_name, avg(ladder_score) AS target FROM wellbeing_snapshot
      WHERE country_name IS NOT NULL GROUP BY country_name)
SELECT country_name, base, target, CASE WHEN base <> 0 THEN (target - base) / base * 100 END AS pct_change
FROM b JOIN t USING (country_name)
