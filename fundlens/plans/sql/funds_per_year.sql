-- Distinct funds with monthly rows per calendar year.
SELECT year(try_strptime(trim(caldt), '%d/%m/%Y'))::INTEGER AS year,
       count(DISTINCT crsp_fundno)::BIGINT AS n_funds
FROM fund_returns
WHERE try_strptime(trim(caldt), '%d/%m/%Y') IS NOT NULL
GROUP BY 1
