SELECT record_id, region, name, description, url, price, size FROM clean
