-- Per site, the days of January 2011.
SELECT property_id, (DATE '2011-01-01' + i::INT)::DATE AS date FROM properties, range(0, 31) r(i)
