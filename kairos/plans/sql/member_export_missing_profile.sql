-- NULLs per column of the raw member export.
WITH t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE member_id IS NULL) AS member_id, count(*) FILTER (WHERE list_id IS NULL) AS list_id,
  count(*) FILTER (WHERE email IS NULL) AS email, count(*) FILTER (WHERE member_rating IS NULL) AS member_rating,
  count(*) FILTER (WHERE optin_time IS NULL) AS optin_time, count(*) FILTER (WHERE confirm_time IS NULL) AS confirm_time,
  count(*) FILTER (WHERE last_changed IS NULL) AS last_changed, count(*) FILTER (WHERE unsub_time IS NULL) AS unsub_time,
  count(*) FILTER (WHERE status IS NULL) AS status, count(*) FILTER (WHERE cc IS NULL) AS cc,
  count(*) FILTER (WHERE notes IS NULL) AS notes
  FROM optin_members)
SELECT feature, n_missing::BIGINT AS n_missing, CASE WHEN n = 0 THEN 0.0 ELSE n_missing / n END AS pct_missing
FROM (UNPIVOT t ON member_id, list_id, email, member_rating, optin_time, confirm_time, last_changed, unsub_time,
      status, cc, notes INTO NAME feature VALUE n_missing)
