-- Each week's revenue beside its month's mean, in long form.
WITH kept AS (
  SELECT property_id, purchased_at, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue, loaded_at
  FROM weekly_revenue
  QUALIFY row_number() OVER (PARTITION BY property_id, purchased_at ORDER BY loaded_at DESC NULLS LAST,
    CASE WHEN isnan(revenue) THEN NULL ELSE revenue END DESC NULLS LAST) = 1),
w AS (SELECT property_id, purchased_at, revenue,
             avg(revenue) OVER (PARTITION BY property_id, date_trunc('month', purchased_at)) AS revenue_mean FROM kept)
SELECT property_id, purchased_at, name, value
FROM w UNPIVOT INCLUDE NULLS (value FOR name IN (revenue, revenue_mean))
