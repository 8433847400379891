-- Each list's three busiest opt-in days with their share of the list's opt-ins.
WITH counts AS (SELECT list_id, optin_time, count(DISTINCT member_id)::BIGINT AS optins
                FROM optin_members WHERE optin_time IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY optins DESC, optin_time) AS rank,
                  optins / sum(optins) OVER (PARTITION BY list_id) AS share FROM counts)
SELECT list_id, rank::INTEGER AS rank, optin_time, optins, share FROM ranked WHERE rank <= 3
