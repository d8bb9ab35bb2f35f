SELECT price_bin, region, count(*) AS count FROM clean GROUP BY price_bin, region
