-- Monthly flow relative to the previous row's assets; non-finite gives null.
WITH m AS (SELECT DISTINCT crsp_fundno, crsp_portno,
         try_strptime(trim(caldt), '%d/%m/%Y')::DATE AS caldt,
         CASE WHEN regexp_full_match(replace(trim(mret), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN replace(trim(mret), ',', '')::DOUBLE END AS mret,
         CASE WHEN regexp_full_match(replace(trim(mtna), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN replace(trim(mtna), ',', '')::DOUBLE END AS mtna
  FROM fund_returns WHERE try_strptime(trim(caldt), '%d/%m/%Y') IS NOT NULL),
l AS (SELECT *, lag(mtna) OVER (PARTITION BY crsp_fundno ORDER BY caldt) AS prev FROM m)
SELECT crsp_fundno, caldt,
       CASE WHEN prev <> 0 AND isfinite((mtna - prev * (1 + mret)) / prev) THEN (mtna - prev * (1 + mret)) / prev END AS flow
FROM l
