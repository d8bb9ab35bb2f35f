SELECT record_id, name, description, numberOfRooms, numberOfBathroomsTotal, numberOfBedrooms,
       tourBookingPage, url, size_text AS floorSize, addressLocality, addressRegion, postalCode,
       streetAddress, latitude, longitude, region, price_text AS price
FROM sightings
