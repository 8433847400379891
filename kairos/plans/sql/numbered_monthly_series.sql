-- Per site, 100 monthly dates from January 2011 with their running number.
SELECT property_id, (DATE '2011-01-01' + to_months(i::INT - 1))::DATE AS date, i::BIGINT AS values
FROM properties, range(1, 101) r(i)
