-- Revenue per site and calendar month, labelled with the month's last day.
WITH kept AS (
  SELECT property_id, purchased_at, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue, loaded_at
  FROM weekly_revenue
  QUALIFY row_number() OVER (PARTITION BY property_id, purchased_at ORDER BY loaded_at DESC NULLS LAST,
    CASE WHEN isnan(revenue) THEN NULL ELSE revenue END DESC NULLS LAST) = 1)
SELECT property_id, last_day(purchased_at) AS purchased_at, sum(revenue) AS revenue FROM kept GROUP BY ALL
