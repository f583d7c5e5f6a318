-- Fund-month keys with several raw rows and how many distinct raw rows they hold.
WITH r AS (SELECT *, try_strptime(trim(caldt), '%d/%m/%Y')::DATE AS d FROM fund_returns)
SELECT crsp_fundno, d AS caldt, count(*)::BIGINT AS n_rows,
       count(DISTINCT (crsp_portno, caldt, mret, mtna))::BIGINT AS n_distinct
FROM r WHERE d IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
