-- Monthly rows with the month's factors on the exact date and excess return.
WITH m AS (SELECT DISTINCT crsp_fundno, crsp_portno,
         try_strptime(trim(caldt), '%d/%m/%Y')::DATE AS caldt,
         CASE WHEN regexp_full_match(replace(trim(mret), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN replace(trim(mret), ',', '')::DOUBLE END AS mret,
         CASE WHEN regexp_full_match(replace(trim(mtna), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN replace(trim(mtna), ',', '')::DOUBLE END AS mtna
  FROM fund_returns WHERE try_strptime(trim(caldt), '%d/%m/%Y') IS NOT NULL),
f AS (SELECT try_strptime(dateff, '%d/%m/%Y')::DATE AS caldt, mktrf, smb, hml, rmw, cma, umd, rf FROM factor_returns)
SELECT m.crsp_fundno, m.caldt, m.mret, m.mtna, f.mktrf, f.smb, f.hml, f.rmw, f.cma, f.umd, f.rf,
       m.mret - f.rf AS rexcess
FROM m LEFT JOIN f ON m.caldt = f.caldt
