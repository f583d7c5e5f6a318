-- Sign hits and misses per model.
WITH f AS (SELECT lower(trim(model)) AS model, caldt::DATE AS caldt, year(caldt::DATE)::INTEGER AS evaluation_year, fundno,
         CASE WHEN isfinite(actual_alpha) THEN actual_alpha END AS actual_alpha,
         CASE WHEN isfinite(predicted_alpha) THEN predicted_alpha END AS predicted_alpha
  FROM model_forecasts), ok AS (SELECT * FROM f WHERE actual_alpha IS NOT NULL AND predicted_alpha IS NOT NULL),
c AS (SELECT model, count_if(actual_alpha > 0)::BIGINT AS actual_pos, count_if(predicted_alpha > 0)::BIGINT AS predicted_pos,
             count_if(actual_alpha > 0 AND predicted_alpha > 0)::BIGINT AS tp,
             count_if(predicted_alpha > 0 AND actual_alpha < 0)::BIGINT AS fp,
             count_if(actual_alpha > 0 AND predicted_alpha < 0)::BIGINT AS fn
      FROM ok GROUP BY model)
SELECT *, round_even(CASE WHEN predicted_pos > 0 THEN tp / predicted_pos END, 4) AS precision,
       round_even(CASE WHEN actual_pos > 0 THEN tp / actual_pos END, 4) AS recall,
       round_even(CASE WHEN actual_pos > 0 THEN predicted_pos / actual_pos END, 4) AS overpredict_ratio
FROM c
