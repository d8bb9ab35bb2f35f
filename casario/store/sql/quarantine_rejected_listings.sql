SELECT record_id, region, url, size_text, reason FROM sightings WHERE reason IS NOT NULL
