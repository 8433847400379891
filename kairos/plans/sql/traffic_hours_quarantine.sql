-- Hourly rows whose hour text is missing or unparseable.
WITH parsed AS (
  SELECT property_id, dateHour, extracted_at,
    CASE WHEN regexp_full_match(trim(dateHour), '[0-9]{10}') THEN try_strptime(trim(dateHour), '%Y%m%d%H')
         WHEN regexp_full_match(trim(dateHour), '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(dateHour), '%Y-%m-%d-%H')
    END AS hour
  FROM web_hours)
SELECT property_id, dateHour, extracted_at, CASE WHEN dateHour IS NULL THEN 'null' ELSE 'unparseable' END AS reason
FROM parsed WHERE hour IS NULL
