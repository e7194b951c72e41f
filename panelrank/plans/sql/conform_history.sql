-- History lines in the panel's five columns.
SELECT country_name, year, life_ladder AS ladder_score, log_gdp_per_capita AS logged_gdp_per_capita,
       healthy_life_expectancy_at_birth AS healthy_life_expectancy
FROM wellbeing_history
