-- Revenue per site grouped by the nearer month boundary of each week (ties go up).
WITH kept AS (
  SELECT property_id, purchased_at, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue, loaded_at
  FROM weekly_revenue
  QUALIFY row_number() OVER (PARTITION BY property_id, purchased_at ORDER BY loaded_at DESC NULLS LAST,
    CASE WHEN isnan(revenue) THEN NULL ELSE revenue END DESC NULLS LAST) = 1),
b AS (SELECT *, date_trunc('month', purchased_at)::DATE AS lo, (date_trunc('month', purchased_at) + INTERVAL 1 MONTH)::DATE AS hi FROM kept)
SELECT property_id, CASE WHEN purchased_at - lo < hi - purchased_at THEN lo ELSE hi END AS purchased_at, sum(revenue) AS revenue
FROM b GROUP BY ALL
