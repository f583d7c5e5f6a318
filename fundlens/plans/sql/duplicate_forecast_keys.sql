-- Model-year-fund keys with more than one forecast.
WITH f AS (SELECT lower(trim(model)) AS model, caldt::DATE AS caldt, year(caldt::DATE)::INTEGER AS evaluation_year, fundno,
         CASE WHEN isfinite(actual_alpha) THEN actual_alpha END AS actual_alpha,
         CASE WHEN isfinite(predicted_alpha) THEN predicted_alpha END AS predicted_alpha
  FROM model_forecasts)
SELECT model, evaluation_year, fundno, count(*)::BIGINT AS n FROM f GROUP BY ALL HAVING count(*) > 1
