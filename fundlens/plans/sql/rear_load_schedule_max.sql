-- Highest contingent deferred rear load per schedule.
WITH l AS (SELECT DISTINCT * FROM rear_loads)
SELECT crsp_fundno, try_strptime(trim(begdt), '%Y-%m-%d')::DATE AS begdt, try_strptime(trim(enddt), '%Y-%m-%d')::DATE AS enddt,
       max(rear_load) AS rear_load
FROM l WHERE try_strptime(trim(begdt), '%Y-%m-%d') IS NOT NULL AND trim(load_type) = 'C' GROUP BY 1, 2, 3
