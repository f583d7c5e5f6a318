-- Monthly returns in the evaluation year of every selected fund.
WITH f AS (SELECT lower(trim(model)) AS model, caldt::DATE AS caldt, year(caldt::DATE)::INTEGER AS evaluation_year, fundno,
         CASE WHEN isfinite(actual_alpha) THEN actual_alpha END AS actual_alpha,
         CASE WHEN isfinite(predicted_alpha) THEN predicted_alpha END AS predicted_alpha
  FROM model_forecasts),
r AS (SELECT *, row_number() OVER (PARTITION BY model, evaluation_year ORDER BY predicted_alpha DESC NULLS LAST, fundno) AS rk,
             count(*) OVER (PARTITION BY model, evaluation_year) AS n FROM f),
pf AS (SELECT * FROM (VALUES ('Top 5%', 0.05::DOUBLE), ('Top 10%', 0.10::DOUBLE), ('Top 25%', 0.25::DOUBLE),
                             ('Top 50%', 0.50::DOUBLE), ('All Funds', NULL)) t(portfolio, frac)),
s AS (SELECT r.model, pf.portfolio, r.evaluation_year, r.fundno, r.rk::INTEGER AS rank
      FROM r CROSS JOIN pf WHERE pf.frac IS NULL OR r.rk <= ceil(pf.frac * r.n)),
m AS (SELECT DISTINCT crsp_fundno, crsp_portno,
         try_strptime(trim(caldt), '%d/%m/%Y')::DATE AS caldt,
         CASE WHEN regexp_full_match(replace(trim(mret), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN replace(trim(mret), ',', '')::DOUBLE END AS mret,
         CASE WHEN regexp_full_match(replace(trim(mtna), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN replace(trim(mtna), ',', '')::DOUBLE END AS mtna
  FROM fund_returns WHERE try_strptime(trim(caldt), '%d/%m/%Y') IS NOT NULL)
SELECT s.model, s.portfolio, s.evaluation_year, s.fundno, m.caldt, m.mret
FROM s LEFT JOIN m ON m.crsp_fundno = s.fundno AND year(m.caldt) = s.evaluation_year
