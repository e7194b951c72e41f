-- Every snapshot line with its continent.
SELECT regional_indicator, country_name, ladder_score, CASE
    WHEN country_name IN ('Australia', 'New Zealand') THEN 'Oceania'
    WHEN contains(regional_indicator, 'Middle East')
         AND NOT coalesce(country_name IN ('Lybia', 'Morocco', 'Algeria', 'Tunisia', 'Palestinian Territories', 'Egypt'), false)
      THEN 'Asia'
    WHEN contains(regional_indicator, 'Africa') THEN 'Africa'
    WHEN contains(regional_indicator, 'America') THEN 'America'
    WHEN contains(regional_indicator, 'Asia') THEN 'Asia'
    WHEN contains(regional_indicator, 'Europe') THEN 'Europe'
    WHEN contains(regional_indicator, 'Commonwealth') THEN 'Unknown'
    ELSE 'Not classified'
  END AS continent FROM wellbeing_snapshot
