-- Reports of funds at least 36 months old with at least 5 million in assets.
WITH p AS (SELECT DISTINCT crsp_fundno, crsp_portno,
         try_strptime(trim(caldt), '%d/%m/%Y')::DATE AS caldt,
         try_strptime(trim(first_offer_dt), '%d/%m/%Y')::DATE AS first_offer_dt,
         try_strptime(trim(mgr_dt), '%d/%m/%Y')::DATE AS mgr_dt,
         CASE WHEN regexp_full_match(replace(trim(tna_latest), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN replace(trim(tna_latest), ',', '')::DOUBLE END AS tna_latest,
         per_com, per_pref, turn_ratio, exp_ratio, et_flag, index_fund_flag
  FROM fund_profile WHERE try_strptime(trim(caldt), '%d/%m/%Y') IS NOT NULL),
a AS (SELECT *, (12 * (year(caldt) - year(first_offer_dt)) + month(caldt) - month(first_offer_dt))::INTEGER AS age_months FROM p)
SELECT crsp_fundno, caldt, age_months, tna_latest FROM a WHERE age_months >= 36 AND tna_latest >= 5
