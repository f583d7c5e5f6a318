-- Forecast rank within model and year, best first, ties by fund id.
WITH f AS (SELECT lower(trim(model)) AS model, caldt::DATE AS caldt, year(caldt::DATE)::INTEGER AS evaluation_year, fundno,
         CASE WHEN isfinite(actual_alpha) THEN actual_alpha END AS actual_alpha,
         CASE WHEN isfinite(predicted_alpha) THEN predicted_alpha END AS predicted_alpha
  FROM model_forecasts)
SELECT model, evaluation_year, fundno, predicted_alpha,
       row_number() OVER (PARTITION BY model, evaluation_year ORDER BY predicted_alpha DESC NULLS LAST, fundno)::INTEGER AS rank,
       (count(*) OVER (PARTITION BY model, evaluation_year))::BIGINT AS n
FROM f
