-- Per site, four quarterly steps after 2011-10-01.
SELECT property_id, (DATE '2011-10-01' + to_months(3 * i::INT))::DATE AS date FROM properties, range(1, 5) r(i)
