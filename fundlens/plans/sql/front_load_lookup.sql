-- Front load in force per fund-month; 0 when none applies.
WITH k AS (SELECT DISTINCT crsp_fundno, try_strptime(trim(caldt), '%d/%m/%Y')::DATE AS caldt FROM fund_returns
           WHERE try_strptime(trim(caldt), '%d/%m/%Y') IS NOT NULL),
l AS (SELECT crsp_fundno, try_strptime(trim(begdt), '%Y-%m-%d')::DATE AS b, try_strptime(trim(enddt), '%Y-%m-%d')::DATE AS e, front_load
      FROM front_loads)
SELECT k.crsp_fundno, k.caldt, coalesce(max(l.front_load), 0.0) AS front_load
FROM k LEFT JOIN l ON l.crsp_fundno = k.crsp_fundno AND l.b <= k.caldt AND k.caldt <= l.e
GROUP BY 1, 2
