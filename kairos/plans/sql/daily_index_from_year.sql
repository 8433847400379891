-- Per site, 100 consecutive days from 2011-01-01.
SELECT property_id, (DATE '2011-01-01' + i::INT)::DATE AS date FROM properties, range(0, 100) r(i)
