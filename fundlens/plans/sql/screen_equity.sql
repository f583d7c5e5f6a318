-- Reports holding at least 70 percent common plus preferred after clamping.
WITH p AS (SELECT DISTINCT crsp_fundno, crsp_portno,
         try_strptime(trim(caldt), '%d/%m/%Y')::DATE AS caldt,
         try_strptime(trim(first_offer_dt), '%d/%m/%Y')::DATE AS first_offer_dt,
         try_strptime(trim(mgr_dt), '%d/%m/%Y')::DATE AS mgr_dt,
         CASE WHEN regexp_full_match(replace(trim(tna_latest), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN replace(trim(tna_latest), ',', '')::DOUBLE END AS tna_latest,
         per_com, per_pref, turn_ratio, exp_ratio, et_flag, index_fund_flag
  FROM fund_profile WHERE try_strptime(trim(caldt), '%d/%m/%Y') IS NOT NULL),
c AS (SELECT crsp_fundno, caldt,
             CASE WHEN per_com IS NULL THEN 0.0 ELSE least(greatest(per_com, 0.0), 100.0) END AS per_com,
             CASE WHEN per_pref IS NULL THEN 0.0 ELSE least(greatest(per_pref, 0.0), 100.0) END AS per_pref
      FROM p)
SELECT crsp_fundno, caldt, per_com, per_pref, per_com + per_pref AS equity_share FROM c
WHERE per_com + per_pref >= 70
