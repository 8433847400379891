-- Per site, the days after 2011-01-31 up to one month later.
SELECT property_id, (DATE '2011-01-31' + i::INT)::DATE AS date FROM properties, range(1, 29) r(i)
