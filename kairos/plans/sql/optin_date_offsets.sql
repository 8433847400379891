-- Each distinct (member, opt-in day) shifted by calendar periods.
WITH p AS (SELECT DISTINCT member_id, optin_time FROM optin_members WHERE optin_time IS NOT NULL)
SELECT member_id, optin_time, (optin_time + INTERVAL 42 DAY)::DATE AS plus_6_weeks,
       (optin_time - INTERVAL 1 DAY)::DATE AS minus_1_day, (optin_time + INTERVAL 1 MONTH)::DATE AS plus_1_month,
       (optin_time - INTERVAL 1 YEAR)::DATE AS minus_1_year
FROM p
