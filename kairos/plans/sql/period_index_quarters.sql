-- Per site, the quarter starts of 2011.
SELECT property_id, (DATE '2011-01-01' + to_months(3 * i::INT))::DATE AS date FROM properties, range(0, 4) r(i)
