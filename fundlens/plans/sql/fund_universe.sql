-- Monthly history of every fund passing all three screens in some report.
WITH p AS (SELECT DISTINCT crsp_fundno, crsp_portno,
         try_strptime(trim(caldt), '%d/%m/%Y')::DATE AS caldt,
         try_strptime(trim(first_offer_dt), '%d/%m/%Y')::DATE AS first_offer_dt,
         try_strptime(trim(mgr_dt), '%d/%m/%Y')::DATE AS mgr_dt,
         CASE WHEN regexp_full_match(replace(trim(tna_latest), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN replace(trim(tna_latest), ',', '')::DOUBLE END AS tna_latest,
         per_com, per_pref, turn_ratio, exp_ratio, et_flag, index_fund_flag
  FROM fund_profile WHERE try_strptime(trim(caldt), '%d/%m/%Y') IS NOT NULL),
m AS (SELECT DISTINCT crsp_fundno, crsp_portno,
         try_strptime(trim(caldt), '%d/%m/%Y')::DATE AS caldt,
         CASE WHEN regexp_full_match(replace(trim(mret), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN replace(trim(mret), ',', '')::DOUBLE END AS mret,
         CASE WHEN regexp_full_match(replace(trim(mtna), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN replace(trim(mtna), ',', '')::DOUBLE END AS mtna
  FROM fund_returns WHERE try_strptime(trim(caldt), '%d/%m/%Y') IS NOT NULL),
ok AS (
  SELECT DISTINCT crsp_fundno FROM p
  WHERE (12 * (year(caldt) - year(first_offer_dt)) + month(caldt) - month(first_offer_dt)) >= 36
    AND tna_latest >= 5
    AND NOT coalesce(trim(et_flag) IN ('F', 'N'), false)
    AND NOT coalesce(trim(index_fund_flag) IN ('B', 'D', 'E'), false)
    AND (CASE WHEN per_com IS NULL THEN 0.0 ELSE least(greatest(per_com, 0.0), 100.0) END
         + CASE WHEN per_pref IS NULL THEN 0.0 ELSE least(greatest(per_pref, 0.0), 100.0) END) >= 70)
SELECT crsp_fundno, caldt, mret, mtna FROM m WHERE crsp_fundno IN (SELECT crsp_fundno FROM ok)
