-- Highest front load per schedule over its tiers.
WITH l AS (SELECT DISTINCT * FROM front_loads)
SELECT crsp_fundno, try_strptime(trim(begdt), '%Y-%m-%d')::DATE AS begdt, try_strptime(trim(enddt), '%Y-%m-%d')::DATE AS enddt,
       max(front_load) AS front_load
FROM l WHERE try_strptime(trim(begdt), '%Y-%m-%d') IS NOT NULL GROUP BY 1, 2, 3
