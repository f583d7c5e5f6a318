-- MSE and RMSE per model and year, plus a pooled row per model.
WITH f AS (SELECT lower(trim(model)) AS model, caldt::DATE AS caldt, year(caldt::DATE)::INTEGER AS evaluation_year, fundno,
         CASE WHEN isfinite(actual_alpha) THEN actual_alpha END AS actual_alpha,
         CASE WHEN isfinite(predicted_alpha) THEN predicted_alpha END AS predicted_alpha
  FROM model_forecasts), ok AS (SELECT * FROM f WHERE actual_alpha IS NOT NULL AND predicted_alpha IS NOT NULL)
SELECT model, evaluation_year, count(*)::BIGINT AS n, avg((actual_alpha - predicted_alpha) ^ 2) AS mse,
       round_even(sqrt(avg((actual_alpha - predicted_alpha) ^ 2)), 6) AS rmse
FROM ok GROUP BY GROUPING SETS ((model, evaluation_year), (model))
