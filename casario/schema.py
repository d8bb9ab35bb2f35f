"""Explicit schemas. Jobs never infer a schema, so a malformed file cannot cause schema drift."""

# A JSON-LD record from a result page, using the schema.org vocabulary. All record types share
# these 13 fields, with @type as the discriminator. Every leaf is a string; all fields are nullable.
RECORD_SCHEMA = """struct<
    `@context`: string,
    `@type`: string,
    description: string,
    image: string,
    itemListElement: array<struct<
        `@type`: string, item: struct<`@id`: string, name: string>, position: string>>,
    location: string,
    logo: string,
    name: string,
    object: struct<
        `@type`: string,
        address: struct<
            `@type`: string, addressCountry: struct<`@type`: string, name: string>,
            addressLocality: string, addressRegion: string, postalCode: string,
            streetAddress: string>,
        description: string,
        floorSize: struct<`@type`: string, unitCode: string, unitText: string>,
        geo: struct<`@type`: string, latitude: string, longitude: string>,
        name: string,
        numberOfBathroomsTotal: string,
        numberOfBedrooms: string,
        numberOfRooms: string,
        tourBookingPage: string,
        url: string>,
    offers: struct<
        `@type`: string, highPrice: string, lowPrice: string, offerCount: string,
        priceCurrency: string>,
    participant: struct<`@type`: string, name: string, url: string>,
    sameAs: array<string>,
    url: string>"""

# Values of @type: a flat for sale, a page's price range, and a page's breadcrumb trail.
SELL_ACTION = "SellAction"
PRODUCT = "Product"
BREADCRUMB_LIST = "BreadcrumbList"

# Column types of the clean listing table, in column order.
LISTING_TYPES = {
    "name": "string",
    "description": "string",
    "numberOfRooms": "int",
    "numberOfBathroomsTotal": "int",
    "numberOfBedrooms": "int",
    "tourBookingPage": "string",
    "url": "string",
    "floorSize": "int",
    "addressLocality": "string",
    "addressRegion": "string",
    "postalCode": "string",
    "streetAddress": "string",
    "latitude": "string",
    "longitude": "string",
    "region": "string",
    "price": "int",
}
LISTING_COLUMNS = list(LISTING_TYPES)
LISTING_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in LISTING_TYPES.items()
)
