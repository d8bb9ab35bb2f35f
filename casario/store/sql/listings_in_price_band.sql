SELECT record_id, region, url, price, size FROM clean WHERE price BETWEEN 100000 AND 500000
