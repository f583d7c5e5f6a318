-- Lenient and strict readings of each distinct raw return and asset text.
WITH v AS (SELECT 'mret' AS "column", mret AS raw FROM fund_returns UNION ALL SELECT 'mtna', mtna FROM fund_returns)
SELECT "column", raw,
       CASE WHEN regexp_extract(replace(trim(raw), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))', 1) <> ''
            THEN regexp_extract(replace(trim(raw), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))', 1)::DOUBLE END AS lenient,
       CASE WHEN regexp_full_match(trim(raw), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(raw)::DOUBLE END AS strict,
       count(*)::BIGINT AS n
FROM v GROUP BY 1, 2
