-- Weekly revenue per site on a regular Sunday grid, missing weeks as 0.
WITH kept AS (
  SELECT property_id, purchased_at, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue, loaded_at
  FROM weekly_revenue
  QUALIFY row_number() OVER (PARTITION BY property_id, purchased_at ORDER BY loaded_at DESC NULLS LAST,
    CASE WHEN isnan(revenue) THEN NULL ELSE revenue END DESC NULLS LAST) = 1),
weekly AS (SELECT property_id, (purchased_at - CAST(dayofweek(purchased_at) AS INTEGER))::DATE AS purchased_at, sum(revenue) AS revenue
           FROM kept GROUP BY ALL),
b AS (SELECT property_id, min(purchased_at) AS lo, max(purchased_at) AS hi FROM weekly GROUP BY ALL),
spine AS (SELECT property_id, unnest(generate_series(lo, hi, INTERVAL 7 DAY))::DATE AS purchased_at FROM b)
SELECT s.property_id, s.purchased_at, CASE WHEN w.property_id IS NULL THEN 0.0 ELSE w.revenue END AS revenue
FROM spine s LEFT JOIN weekly w USING (property_id, purchased_at)
