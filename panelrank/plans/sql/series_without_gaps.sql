-- Yearly series per area between its first and last year, gaps on the line between the nearest values.
WITH panel AS (
  SELECT country_name, 2021 AS year, ladder_score AS a, logged_gdp_per_capita AS b, healthy_life_expectancy AS c FROM wellbeing_snapshot
  UNION ALL
  SELECT country_name, year, life_ladder, log_gdp_per_capita, healthy_life_expectancy_at_birth FROM wellbeing_history
),
placed AS (SELECT * FROM panel WHERE country_name IS NOT NULL AND year IS NOT NULL),
own AS (SELECT country_name, year, avg(DISTINCT a) AS a, avg(DISTINCT b) AS b, avg(DISTINCT c) AS c FROM placed GROUP BY ALL),
spans AS (SELECT country_name, min(year) AS lo, max(year) AS hi FROM own GROUP BY ALL),
grid AS (
  SELECT s.country_name, y.year, o.a, o.b, o.c
  FROM spans s JOIN (SELECT DISTINCT year FROM own) y ON y.year BETWEEN s.lo AND s.hi
  LEFT JOIN own o ON o.country_name = s.country_name AND o.year = y.year
),
near AS (
  SELECT *,
    last_value(CASE WHEN a IS NOT NULL THEN {'y': year, 'v': a} END IGNORE NULLS) OVER before AS a0,
    first_value(CASE WHEN a IS NOT NULL THEN {'y': year, 'v': a} END IGNORE NULLS) OVER after AS a1,
    last_value(CASE WHEN b IS NOT NULL THEN {'y': year, 'v': b} END IGNORE NULLS) OVER before AS b0,
    first_value(CASE WHEN b IS NOT NULL THEN {'y': year, 'v': b} END IGNORE NULLS) OVER after AS b1,
    last_value(CASE WHEN c IS NOT NULL THEN {'y': year, 'v': c} END IGNORE NULLS) OVER before AS c0,
    first_value(CASE WHEN c IS NOT NULL THEN {'y': year, 'v': c} END IGNORE NULLS) OVER after AS c1
  FROM grid
  WINDOW before AS (PARTITION BY country_name ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         after AS (PARTITION BY country_name ORDER BY year ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
),
lines AS (
  SELECT *, a0.v + (a1.v - a0.v) * (year - a0.y) / (a1.y - a0.y) AS ea,
            b0.v + (b1.v - b0.v) * (year - b0.y) / (b1.y - b0.y) AS eb,
            c0.v + (c1.v - c0.v) * (year - c0.y) / (c1.y - c0.y) AS ec
  FROM near
)
SELECT country_name, year, coalesce(a, ea) AS ladder_score, coalesce(b, eb) AS logged_gdp_per_capita, coalesce(c, ec) AS healthy_life_expectancy,
       CAST((a IS NULL AND ea IS NOT NULL)::INT + (b IS NULL AND eb IS NOT NULL)::INT + (c IS NULL AND ec IS NOT NULL)::INT AS INTEGER) AS filled
FROM lines
