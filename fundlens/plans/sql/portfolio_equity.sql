-- Monthly equity and return of each model's portfolios, 2020 to 2025.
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
  FROM fund_returns WHERE try_strptime(trim(caldt), '%d/%m/%Y') IS NOT NULL),
u AS (SELECT s.model, s.portfolio, s.evaluation_year, s.fundno FROM s
      WHERE EXISTS (SELECT 1 FROM m WHERE m.crsp_fundno = s.fundno AND year(m.caldt) = s.evaluation_year AND month(m.caldt) = 1)),
h AS (SELECT u.model, u.portfolio, u.evaluation_year, u.fundno, m.caldt, m.mret
      FROM u JOIN m ON m.crsp_fundno = u.fundno AND year(m.caldt) = u.evaluation_year),
g AS (SELECT DISTINCT model, portfolio, evaluation_year, caldt FROM h),
x AS (SELECT u.model, u.portfolio, u.evaluation_year, u.fundno, g.caldt, h.mret, h.fundno IS NOT NULL AS present
      FROM u JOIN g ON u.model = g.model AND u.portfolio = g.portfolio AND u.evaluation_year = g.evaluation_year
      LEFT JOIN h ON h.model = u.model AND h.portfolio = u.portfolio AND h.evaluation_year = u.evaluation_year
                 AND h.fundno = u.fundno AND h.caldt = g.caldt),
a AS (SELECT *, bool_and(present) OVER (PARTITION BY model, portfolio, evaluation_year, fundno ORDER BY caldt
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS alive FROM x),
v AS (SELECT model, portfolio, evaluation_year, fundno, caldt, alive,
             0.99 * product(CASE WHEN alive THEN 1 + coalesce(mret, 0) ELSE 1 END)
                      OVER (PARTITION BY model, portfolio, evaluation_year, fundno ORDER BY caldt
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                  * CASE WHEN NOT alive OR month(caldt) = 12 THEN 0.99 ELSE 1 END AS value
      FROM a),
gg AS (SELECT model, portfolio, evaluation_year, caldt, avg(value) AS g FROM v
       WHERE evaluation_year BETWEEN 2020 AND 2025 GROUP BY ALL),
rr AS (SELECT *, g / coalesce(lag(g) OVER (PARTITION BY model, portfolio, evaluation_year ORDER BY caldt), 1) - 1 AS portfolio_return FROM gg),
ye AS (SELECT model, portfolio, evaluation_year, arg_max(g, caldt) AS g_last FROM gg GROUP BY ALL),
cy AS (SELECT model, portfolio, evaluation_year,
              coalesce(product(g_last) OVER (PARTITION BY model, portfolio ORDER BY evaluation_year
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS carry FROM ye)
SELECT rr.model, rr.portfolio, rr.caldt, rr.evaluation_year, cy.carry * rr.g AS portfolio_equity, rr.portfolio_return
FROM rr JOIN cy USING (model, portfolio, evaluation_year)
