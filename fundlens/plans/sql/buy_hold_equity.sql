-- Benchmark month-end price over the 2020-01-02 price, and its monthly return.
WITH p AS (SELECT DISTINCT try_strptime(trim(Date), '%m/%d/%Y')::DATE AS date, Price AS price FROM index_prices),
r AS (SELECT *, row_number() OVER (PARTITION BY date_trunc('month', date) ORDER BY date DESC) AS rn FROM p WHERE date IS NOT NULL),
e AS (SELECT date, price / (SELECT max(price) FROM p WHERE date = DATE '2020-01-02') AS equity
      FROM r WHERE rn = 1 AND date >= DATE '2020-01-01' AND date < DATE '2026-01-01')
SELECT date, equity, equity / lag(equity) OVER (ORDER BY date) - 1 AS qqq_return FROM e
