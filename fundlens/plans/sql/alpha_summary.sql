-- Mean and spread of realised alpha across funds per year.
WITH f AS (SELECT lower(trim(model)) AS model, caldt::DATE AS caldt, year(caldt::DATE)::INTEGER AS evaluation_year, fundno,
         CASE WHEN isfinite(actual_alpha) THEN actual_alpha END AS actual_alpha,
         CASE WHEN isfinite(predicted_alpha) THEN predicted_alpha END AS predicted_alpha
  FROM model_forecasts),
a AS (SELECT evaluation_year, fundno, first(actual_alpha) AS a FROM f WHERE actual_alpha IS NOT NULL GROUP BY ALL)
SELECT evaluation_year AS year, count(a)::BIGINT AS n, avg(a) AS mean_alpha,
       CASE WHEN count(a) >= 2 THEN stddev_samp(a) END AS sd_alpha,
       avg(a) - CASE WHEN count(a) >= 2 THEN stddev_samp(a) END AS lower,
       avg(a) + CASE WHEN count(a) >= 2 THEN stddev_samp(a) END AS upper
FROM a GROUP BY 1
