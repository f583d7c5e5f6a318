-- Attributes z-scored within each report year; undefined values are 0.
WITH p AS (SELECT DISTINCT crsp_fundno, crsp_portno,
         try_strptime(trim(caldt), '%d/%m/%Y')::DATE AS caldt,
         try_strptime(trim(first_offer_dt), '%d/%m/%Y')::DATE AS first_offer_dt,
         try_strptime(trim(mgr_dt), '%d/%m/%Y')::DATE AS mgr_dt,
         CASE WHEN regexp_full_match(replace(trim(tna_latest), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN replace(trim(tna_latest), ',', '')::DOUBLE END AS tna_latest,
         per_com, per_pref, turn_ratio, exp_ratio, et_flag, index_fund_flag
  FROM fund_profile WHERE try_strptime(trim(caldt), '%d/%m/%Y') IS NOT NULL),
y AS (SELECT *, year(caldt)::INTEGER AS year FROM p),
s AS (SELECT year, avg(per_com) a1, stddev_samp(per_com) s1, avg(per_pref) a2, stddev_samp(per_pref) s2,
             avg(turn_ratio) a3, stddev_samp(turn_ratio) s3, avg(exp_ratio) a4, stddev_samp(exp_ratio) s4
      FROM y GROUP BY year)
SELECT crsp_fundno, caldt, y.year,
       CASE WHEN per_com IS NOT NULL AND s1 <> 0 THEN (per_com - a1) / s1 ELSE 0.0 END AS per_com_z,
       CASE WHEN per_pref IS NOT NULL AND s2 <> 0 THEN (per_pref - a2) / s2 ELSE 0.0 END AS per_pref_z,
       CASE WHEN turn_ratio IS NOT NULL AND s3 <> 0 THEN (turn_ratio - a3) / s3 ELSE 0.0 END AS turn_ratio_z,
       CASE WHEN exp_ratio IS NOT NULL AND s4 <> 0 THEN (exp_ratio - a4) / s4 ELSE 0.0 END AS exp_ratio_z
FROM y JOIN s ON y.year = s.year
