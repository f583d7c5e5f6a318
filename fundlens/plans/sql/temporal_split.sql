-- Train, validate and test roles of years for each test year 2020 to 2025.
WITH y AS (SELECT DISTINCT year(try_strptime(trim(caldt), '%d/%m/%Y'))::INTEGER AS year FROM fund_profile
           WHERE year(try_strptime(trim(caldt), '%d/%m/%Y')) >= 2004),
t AS (SELECT range::INTEGER AS test_year FROM range(2020, 2026)),
e AS (SELECT t.test_year, y.year,
             row_number() OVER (PARTITION BY t.test_year ORDER BY y.year) AS rn,
             count(*) OVER (PARTITION BY t.test_year) AS k
      FROM t JOIN y ON y.year < t.test_year)
SELECT test_year, year, CASE WHEN rn <= floor(0.7 * k) THEN 'train' ELSE 'validate' END AS role, true AS refit FROM e
UNION ALL SELECT test_year, test_year, 'test', false FROM t
