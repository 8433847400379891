-- Every day from each list's first to its last opt-in.
WITH b AS (SELECT list_id, min(optin_time) AS lo, max(optin_time) AS hi FROM optin_members WHERE optin_time IS NOT NULL GROUP BY ALL)
SELECT list_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS optin_time FROM b
