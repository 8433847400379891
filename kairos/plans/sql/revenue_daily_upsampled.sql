-- Kept weekly revenue on a daily grid from the first day of each site's first month; inserted days NULL.
WITH kept AS (
  SELECT property_id, purchased_at, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue, loaded_at
  FROM weekly_revenue
  QUALIFY row_number() OVER (PARTITION BY property_id, purchased_at ORDER BY loaded_at DESC NULLS LAST,
    CASE WHEN isnan(revenue) THEN NULL ELSE revenue END DESC NULLS LAST) = 1),
b AS (SELECT property_id, date_trunc('month', min(purchased_at))::DATE AS lo, max(purchased_at) AS hi FROM kept GROUP BY ALL),
days AS (SELECT property_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS purchased_at FROM b)
SELECT d.property_id, d.purchased_at, k.revenue FROM days d LEFT JOIN kept k USING (property_id, purchased_at)
