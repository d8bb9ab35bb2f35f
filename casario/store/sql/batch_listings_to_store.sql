SELECT name, description, counts[1] AS numberOfRooms, counts[2] AS numberOfBathroomsTotal,
       counts[3] AS numberOfBedrooms, tourBookingPage, url, size AS floorSize, addressLocality,
       addressRegion, postalCode, streetAddress, latitude, longitude, region, price
FROM clean
