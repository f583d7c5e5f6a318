-- Reports that are neither exchange traded nor index funds; missing flags pass.
WITH p AS (SELECT DISTINCT crsp_fundno, crsp_portno,
         try_strptime(trim(caldt), '%d/%m/%Y')::DATE AS caldt,
         try_strptime(trim(first_offer_dt), '%d/%m/%Y')::DATE AS first_offer_dt,
         try_strptime(trim(mgr_dt), '%d/%m/%Y')::DATE AS mgr_dt,
         CASE WHEN regexp_full_match(replace(trim(tna_latest), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN replace(trim(tna_latest), ',', '')::DOUBLE END AS tna_latest,
         per_com, per_pref, turn_ratio, exp_ratio, et_flag, index_fund_flag
  FROM fund_profile WHERE try_strptime(trim(caldt), '%d/%m/%Y') IS NOT NULL)
SELECT crsp_fundno, caldt, et_flag, index_fund_flag FROM p
WHERE NOT coalesce(trim(et_flag) IN ('F', 'N'), false)
  AND NOT coalesce(trim(index_fund_flag) IN ('B', 'D', 'E'), false)
