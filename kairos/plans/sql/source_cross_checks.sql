-- Rows of each raw table that a rule applies to, and those that break it.
WITH m AS (SELECT o.*, a.list_id AS found, a.created_on FROM optin_members o LEFT JOIN audiences a USING (list_id)),
p AS (SELECT s.list_id, a.list_id AS found FROM properties s LEFT JOIN audiences a USING (list_id)),
h AS (
  SELECT w.property_id, s.property_id AS found, s.launched_on,
    CASE WHEN regexp_full_match(trim(dateHour), '[0-9]{10}') THEN try_strptime(trim(dateHour), '%Y%m%d%H')
         WHEN regexp_full_match(trim(dateHour), '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(dateHour), '%Y-%m-%d-%H')
    END::DATE AS day
  FROM web_hours w LEFT JOIN properties s USING (property_id)),
r AS (SELECT w.property_id, w.purchased_at, s.property_id AS found FROM weekly_revenue w LEFT JOIN properties s USING (property_id))
SELECT 'optin_members' AS source, 'known_list' AS rule, count(list_id) AS checked, count(*) FILTER (list_id IS NOT NULL AND found IS NULL) AS failed FROM m
UNION ALL SELECT 'optin_members', 'optin_after_creation', count(optin_time - created_on), count(*) FILTER (optin_time < created_on) FROM m
UNION ALL SELECT 'optin_members', 'confirm_after_optin', count(confirm_time - optin_time), count(*) FILTER (confirm_time < optin_time) FROM m
UNION ALL SELECT 'optin_members', 'unsub_after_optin', count(unsub_time - optin_time), count(*) FILTER (unsub_time < optin_time) FROM m
UNION ALL SELECT 'properties', 'known_list', count(list_id), count(*) FILTER (list_id IS NOT NULL AND found IS NULL) FROM p
UNION ALL SELECT 'web_hours', 'known_site', count(property_id), count(*) FILTER (property_id IS NOT NULL AND found IS NULL) FROM h
UNION ALL SELECT 'web_hours', 'traffic_after_launch', count(day - launched_on), count(*) FILTER (day < launched_on) FROM h
UNION ALL SELECT 'weekly_revenue', 'known_site', count(property_id), count(*) FILTER (property_id IS NOT NULL AND found IS NULL) FROM r
UNION ALL SELECT 'weekly_revenue', 'sunday_label', count(purchased_at), count(*) FILTER (dayofweek(purchased_at) <> 0) FROM r
