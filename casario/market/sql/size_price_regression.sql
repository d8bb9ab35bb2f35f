SELECT region, listings, CASE WHEN is_determined THEN slope END AS slope,
       CASE WHEN is_determined THEN intercept END AS intercept,
       CASE WHEN is_determined THEN r2 END AS r2
FROM (
    SELECT region, count(*) AS listings,
           count(*) >= 3 AND count(DISTINCT price) > 1 AND count(DISTINCT size) > 1 AS is_determined,
           regr_slope(ln(price), ln(size)) AS slope,
           regr_intercept(ln(price), ln(size)) AS intercept, regr_r2(ln(price), ln(size)) AS r2
    FROM measured_listings
    WHERE regexp_full_match(size_text, '[0-9]+m²')
    GROUP BY region)
