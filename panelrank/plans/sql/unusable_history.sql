-- History lines that cannot be used, with the first reason that holds.
WITH t AS (
  SELECT *, CASE WHEN country_name IS NULL THEN 'missing name'
                 WHEN year IS NULL THEN 'missing year'
                 WHEN coalesce(life_ladder, log_gdp_per_capita, social_support, healthy_life_expectancy_at_birth,
                               freedom_to_make_life_choices, generosity, perceptions_of_corruption,
                               positive_affect, negative_affect) IS NULL THEN 'no measures' END AS reason
  FROM wellbeing_history
)
SELECT * FROM t WHERE reason IS NOT NULL
