-- Annualised mean and volatility of winsorised flows per fund-year, ten-month gate.
WITH m AS (SELECT DISTINCT crsp_fundno, crsp_portno,
         try_strptime(trim(caldt), '%d/%m/%Y')::DATE AS caldt,
         CASE WHEN regexp_full_match(replace(trim(mret), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN replace(trim(mret), ',', '')::DOUBLE END AS mret,
         CASE WHEN regexp_full_match(replace(trim(mtna), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN replace(trim(mtna), ',', '')::DOUBLE END AS mtna
  FROM fund_returns WHERE try_strptime(trim(caldt), '%d/%m/%Y') IS NOT NULL),
l AS (SELECT *, lag(mtna) OVER (PARTITION BY crsp_fundno ORDER BY caldt) AS prev FROM m),
fl AS (SELECT crsp_fundno, caldt,
              CASE WHEN prev <> 0 AND isfinite((mtna - prev * (1 + mret)) / prev) THEN (mtna - prev * (1 + mret)) / prev END AS flow
       FROM l),
q AS (SELECT caldt, quantile_cont(flow, 0.01) AS lo, quantile_cont(flow, 0.99) AS hi FROM fl WHERE flow IS NOT NULL GROUP BY caldt),
w AS (SELECT fl.crsp_fundno, fl.caldt,
             CASE WHEN fl.flow IS NOT NULL THEN least(greatest(fl.flow, q.lo), q.hi) END AS flow_w
      FROM fl LEFT JOIN q ON fl.caldt = q.caldt)
SELECT crsp_fundno, year(caldt)::INTEGER AS year, count(flow_w)::BIGINT AS n,
       CASE WHEN count(flow_w) >= 10 THEN 12 * avg(flow_w) END AS flow_ann,
       CASE WHEN count(flow_w) >= 10 THEN sqrt(12) * stddev_samp(flow_w) END AS flowvol_ann
FROM w GROUP BY 1, 2
