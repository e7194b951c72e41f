-- Plain rank of each score, and the ranks that all score intervals allow.
WITH lines AS (
  SELECT DISTINCT country_name, ladder_score, lowerwhisker AS lo, upperwhisker AS hi FROM wellbeing_snapshot
  WHERE lowerwhisker <= ladder_score AND ladder_score <= upperwhisker
)
SELECT country_name, ladder_score,
       CAST(1 + (SELECT count(*) FROM lines o WHERE o.ladder_score > l.ladder_score) AS INTEGER) AS ladder_rank,
       CAST(1 + (SELECT count(*) FROM lines o WHERE o.lo > l.hi) AS INTEGER) AS best_rank,
       CAST((SELECT count(*) FROM lines) - (SELECT count(*) FROM lines o WHERE o.hi < l.lo) AS INTEGER) AS worst_rank
FROM lines l
