-- OLS squared error minus each candidate's, per date and fund, finite only.
WITH f AS (SELECT lower(trim(model)) AS model, caldt::DATE AS caldt, year(caldt::DATE)::INTEGER AS evaluation_year, fundno,
         CASE WHEN isfinite(actual_alpha) THEN actual_alpha END AS actual_alpha,
         CASE WHEN isfinite(predicted_alpha) THEN predicted_alpha END AS predicted_alpha
  FROM model_forecasts),
d AS (SELECT c.model AS candidate, b.caldt, b.fundno,
             (b.actual_alpha - b.predicted_alpha) ^ 2 - (c.actual_alpha - c.predicted_alpha) ^ 2 AS d_obs
      FROM f b JOIN f c ON b.caldt = c.caldt AND b.fundno = c.fundno
      WHERE b.model = 'ols' AND c.model <> 'ols')
SELECT * FROM d WHERE d_obs IS NOT NULL AND isfinite(d_obs)
