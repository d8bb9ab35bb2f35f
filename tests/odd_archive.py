"""Generate a small test archive with a high proportion of edge cases.

All data is synthetic, including the deliberately corrupted JSON and HTML. One listing is a hot key
with a third of the observations, rows are duplicated, timestamps tie, and each table spans
several files.
"""

import json
import random
from collections.abc import Iterator, Sequence
from pathlib import Path

from tests.builders import (
    append_to_archive,
    fetch_row,
    file_row,
    to_landing_json,
    record_row,
)

WEEKS = 6
HOT_LISTING_ID = 7

FILE_NAMES = [
    "results_orla alta_2.json",
    "results_015_3.json",
    "results_vale_fundo_4.json",
    "results_Sul_1.json",
    "results_são+100%_1.json",
    "results_a/b=c:d_99999999999.json",
    "results_norte_2 (1).json",
    "results__5.json",
    "results.json",
    "_sul_1.json",
]
URLS = [
    None,
    "",
    "/lancamento/id-{id}/",
    "/a-rs{price}/id-{id}/",
    "/a-RS0/id-{id}/",
    "/a-RS00{price}/id-00{id}/",
    "/a-RS-RS{price}-RS5/id-{id}/?from=/id-3",
    "/a-RS99999999999/id-{id}/",
    "/a-RS2147483647/id-{id}/",
    "/a-45m2-RS{price}/",
    "/a-RS{price}/id-0/",
    "/a-RS{price}/id-9223372036854775807/",
    "/a-RS{price}/id-9223372036854775808/",
]
SIZES = [
    None,
    "",
    "--m²",
    "31 a 64m²",
    "64a31 m2",
    "48,5m²",
    "0m²",
    "m²",
    " 50m² ",
    "５０m²",
]
SIZES += ["50m²\n", "99999999999m²", "2147483647m²"]
ROOMS = [None, "", "1 a 2", " 2 ", "1.7", "3+", "dois", "-1", "1e3", "99999999999"]
COORDINATES = [
    None,
    "",
    " ",
    "0",
    "0.0",
    "-23,5",
    "-2355",
    "91",
    "-23.50",
    "abc",
    "NaN",
    "1e1",
]
POSTAL_CODES = [
    None,
    "",
    "00000-000",
    "00000-001",
    "01037786",
    " 01037-786 ",
    "1037-786",
]
STREETS = [
    None,
    "",
    ", 5",
    "Endereço indisponível",
    "Rua Sem Número, s/n",
    " RUA  AÇAÍ ,12 A",
]
STREETS += ["Rua Açaí, 12"]
DESCRIPTIONS = [
    None,
    "",
    "Com PISCINA e varanda.",
    "Piscinas, minivaranda, éelevador; academia!",
    'Diz "ótimo" \\ 🏠\r\n<b>reformado</b>, 1.250 m² de lazer e 62 M2 úteis',
    "lorem " * 2_000 + "mobiliado, 73m²",
]
TITLES = [
    None,
    "Apto por R$ 185.000,00",
    "r$0",
    "R$ a combinar, r$  99.",
    "R$ " + "9" * 20,
]
ADVERTISERS = [
    None,
    {"url": None},
    {"url": " "},
    {"url": " HTTPS://Portal.example/a1 "},
]
OFFER_NUMBERS = [None, "", "0", "1.234", "12a", "150000", "9" * 20]
MALFORMED_FILES = [
    "",
    " \n",
    "null",
    "7",
    '"text"',
    "[1]",
    "[null]",
    "{'@type': 'SellAction'}",
]
MALFORMED_BLOCKS = [
    "",
    " ",
    '{"a": 1,}',
    "{'a': 1}",
    '{"a": "x\ny"}',
    '{"a": NaN}',
    "{} {}",
    "{",
]
EDGE_CASE_BLOCKS = [
    "null",
    "7",
    '"text"',
    "[]",
    '{"@type": 7}',
    '{"@type": ["SellAction"]}',
]
SCRIPTS = [
    "<SCRIPT id=x TYPE='application/ld+json'>\n {} \n</SCRIPT >",
    "<script type=application/ld+json async>{}</script>",
    '<!-- <script type="application/ld+json">{}</script> -->',
    '<script type="Application/LD+JSON">{}</script>',
    '<script data-type="application/ld+json">{}</script>',
]
SEARCH_FIELDS = ["search_id", "region", "city", "state_code", "min_price", "max_price"]
SEARCHES = [
    (1, "sul", "Porto", "AA", 150_000, 400_000),
    (2, "015", None, "AA", None, 300_000),
    (3, "sul", "Porto", None, 300_000, 200_000),
    (9, "never crawled", "Vila", "BB", None, None),
]


class _MarketDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def mostly(self, default: object, edge_cases: Sequence) -> object:
        return self.random.choice(edge_cases) if self.random.random() < 0.2 else default

    def flat(self, week: int) -> dict:
        randrange = self.random.randrange
        mostly = self.mostly
        listing_id = (
            HOT_LISTING_ID if randrange(3) == 0 else 10 + 12 * week + randrange(40)
        )
        price = (listing_id % 11 + 1) * 50_000 * mostly(100, [90, 95, 96, 1_000]) // 100
        url = mostly("/a-RS{price}/id-{id}/", URLS)
        size = mostly(f"{40 + listing_id % 5 * 5}m²", SIZES)
        point = [
            f"{-46.6 - listing_id % 7 * 0.004:.5f}",
            f"{-23.5 - listing_id % 13 * 0.006:.5f}",
        ]
        raw_latitude, raw_longitude = mostly(
            point, [point[::-1], ["0", "0"], self.random.choices(COORDINATES, k=2)]
        )
        address = {
            "addressLocality": mostly("Porto", [None, ""]),
            "postalCode": mostly(f"0103{listing_id % 4}-786", POSTAL_CODES),
            "streetAddress": mostly(f"Rua Açaí, {listing_id % 15}", STREETS),
        }
        listing = {
            "name": mostly(f"Apto por R$ {price}", TITLES),
            "description": mostly(
                f"Planta {listing_id % 50} com varanda", DESCRIPTIONS
            ),
            "url": url and url.format(id=listing_id, price=price),
            "numberOfRooms": mostly(str(listing_id % 3), ROOMS),
            "floorSize": mostly({"unitText": size}, [None, {}]),
            "address": mostly(address, [address, None]),
            "geo": {"latitude": raw_latitude, "longitude": raw_longitude},
        }
        return {
            "@type": mostly(
                "SellAction", ["SellAction"] * 6 + ["RentAction", "sellaction", None]
            ),
            "object": mostly(listing, [listing] * 6 + [None]),
            "participant": mostly(
                {"url": f"https://portal.example/a{listing_id % 3}"}, ADVERTISERS
            ),
        }

    def page(self, week: int) -> list[dict]:
        choice = self.random.choice
        offers = {
            name: choice(OFFER_NUMBERS)
            for name in ("lowPrice", "highPrice", "offerCount")
        }
        positions = ["1", "2", "02", "10", "x", "1234567890", None]
        paths = ["/", "/a", "/A", None]
        breadcrumbs = [
            {
                "position": choice(positions),
                "item": {"@id": path, "name": choice(["É", "Z", None])},
            }
            for path in self.random.choices(paths, k=self.random.randrange(5))
        ]
        item_list = self.mostly(breadcrumbs, [None, [None, *breadcrumbs]])
        return [
            *(self.flat(week) for _ in range(self.random.randrange(16))),
            *(
                {"@type": "Product", "offers": choice([offers, None, {}])}
                for _ in range(2)
            ),
            {"@type": "BreadcrumbList", "itemListElement": item_list},
            {"@type": "Organization", "sameAs": choice([None, [], ["a", None]])},
        ]

    def deliveries(self, count: int) -> Iterator[dict]:
        """Yield landing file metadata: timing, search ID and file name. Search 3 skips weeks."""
        for _ in range(count):
            search_id = self.random.choice([1, 1, 1, 2, 3, 4])
            week = self.random.randrange(WEEKS)
            yield {
                "week": week - week % 2 if search_id == 3 else week,
                "seconds": 45 * self.random.randrange(6),
                "delay": self.mostly(5, [-0.5, 3_600, 3_600.5, 9 * 86_400]),
                "search_id": search_id,
                "file_name": self.random.choice(
                    ["results_sul_1.json"] * 6 + FILE_NAMES
                ),
            }

    def page_records(self) -> list[dict]:
        rows = []
        for file_id, metadata in enumerate(self.deliveries(110)):
            for jsonld in self.mostly(
                self.page(metadata["week"]), [[None], self.page(0)]
            ):
                rows.append(record_row(len(rows), jsonld, file_id=file_id, **metadata))
        rows.append(record_row(len(rows), None, week=WEEKS, search_id=2))
        return rows + self.random.choices(rows, k=60) + rows[:3] * 30

    def landing_files(self) -> list[dict]:
        rows = []
        for file_id, metadata in enumerate(self.deliveries(70)):
            records = self.page(metadata["week"])
            extra = self.flat(WEEKS)
            drifted = {
                **extra,
                "score": 1.5,
                "tags": [[True, {"a": {"b": [{"c": ["deep"]}]}}], {}],
            }
            drifted["object"] = {
                **(extra["object"] or {}),
                "numberOfRooms": 2.5,
                "URL": "x",
            }
            text = to_landing_json(records)
            variants = [
                [],
                extra,
                [drifted, drifted],
                [*records, [extra]],
                json.dumps(records),
            ]
            variants += [
                text[: len(text) // 2],
                text[:-1],
                self.random.choice(MALFORMED_FILES),
            ]
            rows.append(
                file_row(file_id, self.random.choice([text] * 6 + variants), **metadata)
            )
        return rows

    def html(self, week: int) -> str:
        records = self.page(week)
        bodies = [
            json.dumps(record, ensure_ascii=self.mostly(False, [True]))
            for record in records
        ]
        bodies += self.random.sample(
            [*MALFORMED_BLOCKS, *EDGE_CASE_BLOCKS, json.dumps(records[:1])], 2
        )
        default_template = '<script type="application/ld+json">{}</script>'
        return "<html>" + "\n".join(
            self.mostly(default_template, SCRIPTS).format(body) for body in bodies
        )

    def fetched_pages(self) -> list[dict]:
        choice, rows = self.random.choice, []
        for fetch_id in range(90):
            week, html = choice([0, 1]), self.html(0)
            row = fetch_row(
                fetch_id,
                self.mostly(
                    html, [None, "", "<html>Robot?</html>", html[: len(html) // 2]]
                ),
                page=choice([-1, 0, 1, 1, 1, 2, 2, 3, 5, 6, 40]),
                week=week,
                seconds=1_800 * self.random.randrange(9) + choice([0, 0, 0.5]),
                status=choice([200, 200, 200, 200, 404, 503, None]),
                search_id=choice([1, 1, 2]),
                region=choice(
                    ["sul", "sul", "015", "vale_fundo", "orla alta", "../é+%20", ""]
                ),
            )
            rows.append(row)
        return rows


def write(archive_dir: Path, seed: int) -> str:
    """Write the four tables and return the archive path."""
    generator = _MarketDataGenerator(seed)
    searches = [
        dict(zip(SEARCH_FIELDS, search), base_url="/comprar/") for search in SEARCHES
    ]
    append_to_archive(archive_dir, "crawl_searches", searches)
    for table in ("page_records", "landing_files", "fetched_pages"):
        rows = getattr(generator, table)()
        generator.random.shuffle(rows)
        for part in range(3):
            append_to_archive(archive_dir, table, rows[part::3])
    return str(archive_dir)
