-- Latest benchmark row of each calendar month.
WITH p AS (SELECT DISTINCT try_strptime(trim(Date), '%m/%d/%Y')::DATE AS date, Price AS price FROM index_prices),
r AS (SELECT *, row_number() OVER (PARTITION BY date_trunc('month', date) ORDER BY date DESC) AS rn FROM p WHERE date IS NOT NULL)
SELECT date_trunc('month', date)::DATE AS month, date, price FROM r WHERE rn = 1
