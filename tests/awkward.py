"""A small synthetic dataset covering the edge cases that the schemas allow.

A third of the rows are skewed to one shoe. Keys are negative or exceed 32 bits, prices include
rounding ties and boundary values, dates span a century, and some facts reference unknown shoes.
"""

import json
import random
from datetime import date, timedelta

from solemart.sources.dataset import SCHEMAS
from tests.support import (
    envelope,
    parse_utc_timestamp,
    listing_item,
    make_listing_response,
)

TERMS = [
    "Ridge 4 Ember",
    "ridge 4 ember",
    "Ridge 4 (Ember)",
    "Écru Trail",
    "藍",
    "紅",
    "Quen & Tarro's 50%/Half",
    *(f"Gale {number}" for number in range(12)),
]
SHOE_KEYS = [2**40, -7, 0, *range(10, 10 + len(TERMS) - 3)]
UNKNOWN_TERM = "Unheard Of"
UNKNOWN_SHOE_KEY = 999

BUSY_SEASONS = [
    date(2023, 1, 1),
    date(2023, 3, 1),
    date(2024, 6, 10),
    date(2024, 8, 20),
]
SALE_PRICES = [0, 0.01, 160.04, 160, 159.96, 80, 200, 333.33, 99999999.99]
RETAIL_PRICES = [160, 160, 80, 0.01, 0, None, 99999999.99]

DATE_TEXTS = [
    "2023-1-5",
    "1/5/2023",
    "3/4/68",
    "3/4/69",
    "\t2024-02-29\xa0",
    "2/30/2023",
    "",
    None,
]
MONEY_TEXTS = [
    "$1,097.00",
    "160.045",
    "-50",
    "1.240,00",
    ".5",
    "7.",
    "0",
    "1.2.3",
    "n/a",
    None,
]
REGIONS = [
    'Old "Coast", North',
    "two\nlines",
    "cr\r\nlf\r",
    '""',
    "\\",
    " Île ",
    "Unknown",
    "",
]


class EdgeCaseData:
    """Edge-case data generator, seeded so that every run builds the same tables."""

    def __init__(self, seed=7):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.number = self.random.randrange

    def tables(self):
        """Return each table's rows, generated by the method of the same name."""
        return {name: list(getattr(self, name)()) for name in SCHEMAS}

    def skewed(self, values):
        return values[0] if self.random.random() < 1 / 3 else self.pick(values)

    def mostly(self, common_value, *rare_values):
        return self.pick([*[common_value] * 9, *rare_values])

    def delivered(self, row):
        return [row] * self.pick([1, 1, 2])

    def ids(self, count):
        """Return unique IDs in random order, some negative and most exceeding 32 bits."""
        return [
            number * 2**31 + 5
            for number in self.random.sample(range(-9, 2 * count), count)
        ]

    def day(self):
        if self.random.random() < 0.004:
            return self.pick([date(1969, 12, 31), date(2068, 3, 4)])
        return self.pick(BUSY_SEASONS) + timedelta(days=self.number(-5, 40))

    def moment(self):
        offset = timedelta(
            hours=3 * self.number(-60, 60), microseconds=self.pick([0, 0, 0, 1])
        )
        return parse_utc_timestamp("2024-09-01T00:00:00") + offset

    def attributes(self):
        brand = self.pick(["Aldo", "Aldo", "aldo", "Unknown", "", None])
        return (
            brand,
            self.pick(["Low", "Low", "High", None]),
            self.pick(["M", None]),
            None,
            None,
        )

    def exchange_rates(self):
        currencies = ["GBP", "GBP", "EUR", "gbp", "USD"]
        rates = [0.8, 0.000001, 0, -1, None, 9999]
        for i in range(120):
            day = BUSY_SEASONS[i % 4] + timedelta(days=i % 7 * 5)
            yield from [(i, currencies[i % 5], day, rates[i % 6])] * (1 + i % 2)

    def dim_shoes(self):
        for key, term in zip(SHOE_KEYS, TERMS, strict=True):
            yield key, term, *self.attributes(), self.moment()

    def dim_drops(self):
        releases = sorted(
            {(self.skewed(SHOE_KEYS[:-2]), self.day()) for _ in range(45)}
        )
        for key, (shoe_key, day) in zip(self.ids(len(releases)), releases, strict=True):
            retail_price = 160 if shoe_key == SHOE_KEYS[0] else self.pick(RETAIL_PRICES)
            yield key, shoe_key, day, retail_price, self.pick(
                ["general", "limited", "collab"]
            ), "US"

    def fact_sales(self):
        for i, key in enumerate(self.ids(1500)):
            yield (
                key,
                self.skewed([*SHOE_KEYS[:-1], UNKNOWN_SHOE_KEY]),
                self.pick(["stockx", "stockx", "ebay", "ebay", "eBay"]),
                f"sale-{i}",
                self.pick(
                    ["Gale 410 V3 Size9.5", "9.5W", "sz9.5", "½9 _10 11", "", None]
                ),
                self.pick(SALE_PRICES) if i % 2 else self.number(15000, 17000) / 100,
                self.pick(["USD", "USD", "USD", "usd", "EUR"]),
                self.day(),
                self.pick(["New", "Worn", "Unknown", "", None]),
                self.pick([9, 9.5, -1, 999.9, None]),
                self.moment(),
            )

    def fact_social_posts(self):
        for i, key in enumerate(self.ids(300)):
            subreddit = self.pick(["sneakers", "SNEAKERS", "ÉCRU", "unknown", None])
            engagement = self.pick([-3, 0, 7, 7, 2**31 - 1]), self.pick([0, 2])
            shoe_key = self.skewed([*SHOE_KEYS[:6], UNKNOWN_SHOE_KEY])
            yield key, shoe_key, f"post-{i}", subreddit, None, *engagement, self.moment(), self.moment()

    def fact_search_interest(self):
        shoe_keys = [*SHOE_KEYS[:3], SHOE_KEYS[-1], UNKNOWN_SHOE_KEY]
        geos = ["US", "US", "us"]
        points = sorted(
            {(self.skewed(shoe_keys), self.day(), self.pick(geos)) for _ in range(900)}
        )
        for key, (shoe_key, day, geo) in zip(
            self.ids(len(points)), points, strict=True
        ):
            interest = 50 if shoe_key == SHOE_KEYS[1] else self.pick([0, 33, 100])
            yield key, shoe_key, day, interest, geo, self.moment()

    def sales_export(self):
        for row_id in self.ids(400):
            name = self.pick(["-", "--", "\u3000"]).join(
                self.skewed([*TERMS, UNKNOWN_TERM]).split()
            )
            yield (
                row_id,
                self.pick(DATE_TEXTS),
                self.pick([" Aldo ", "", None]),
                self.mostly(name, f"-{name}\t", "--", None),
                self.pick([*MONEY_TEXTS, "99999999.995"]),
                self.pick(MONEY_TEXTS),
                self.pick(DATE_TEXTS),
                self.pick(["9.55", " -9 ", "1e1", "8D", "1000", None]),
                self.pick([*REGIONS, None]),
            )

    def listing(self, response_id):
        return listing_item(
            self.pick(
                [f"sale-{self.number(1450, 1900)}", f"repeated-in-{response_id}"]
            ),
            title=self.mostly("Gale US 10.5", "Gale", None),
            price=self.pick(["1.005", " 2e2 ", "160", "160", "-4", "1,000", "1e9"]),
            currency=self.pick(["USD", "EURO", None]),
            end_time=self.mostly("2024-11-12T23:59:59-08:00", "2024-02-30T00:00"),
            conditions=self.pick([["Worn"], ["New"], None, []]),
        )

    def listing_responses(self):
        for response_id in self.ids(40):
            body = make_listing_response(
                [self.listing(response_id) for _ in range(self.number(14))]
            )
            search = self.skewed([*TERMS, UNKNOWN_TERM]), self.moment()
            yield from self.delivered(
                (response_id, *search, self.mostly(body, body[:-2], None))
            )

    def post_results(self):
        for result_id in self.ids(700):
            search = (
                self.skewed(TERMS[:2]),
                self.mostly("sneakers", "SNEAKERS"),
                "2024-10-01",
            )
            post = self.pick(["a", "b", None]), None, self.pick([-1, None]), 1
            epoch_seconds = self.mostly(
                1730093780.25, 0.0, 1.7e12, -1.0, float("nan"), None
            )
            yield from self.delivered((result_id, *search, *post, epoch_seconds))

    def interest_pulls(self):
        for pull_id in self.ids(90):
            start = date(2024, 8, 1) + timedelta(days=self.number(20))
            points = [
                (
                    self.mostly(start + timedelta(days=offset), start, None),
                    self.pick([0, 10, 35, 100, 100, 140, None]),
                    self.pick([False, False, None, None, True]),
                )
                for offset in range(self.number(14))
            ]
            pull = (
                pull_id,
                self.skewed(TERMS[:7]),
                self.pick(["US", None, "DE"]),
                self.moment(),
            )
            yield from self.delivered(
                (*pull, self.pick([points, points, [None, *points], None]))
            )

    def landed_record(self, source):
        """Build a record with every source's fields. Only those of ``source`` should be used."""
        return {
            "search_term": self.skewed([*TERMS, UNKNOWN_TERM, " Gale 1", ""]),
            "source_item_id": self.mostly(
                f"sale-{self.number(1470, 1600)}", *["hot"] * 4
            ),
            "brand": self.pick(["Halvex", " ", "", None]),
            "title": self.pick(["A title", "", None]),
            "sold_price": self.pick([0, 1.005, 160.0]),
            "retail_price": self.pick([0, 150, None]),
            "currency": "GBP",
            "sold_date": self.pick(["2024-12-07", "1969-03-04"]),
            "release_date": self.pick([str(self.day()), "2020-01-01", None]),
            "source_post_id": f"post-{self.number(280, 330)}",
            "score": self.pick([-1, 4]),
            "num_comments": 0,
            "created_utc": "2024-12-03T19:53:02+05:30",
            "point_date": str(self.day()),
            "interest": self.pick([0, 9]) if source == "trends" else 101,
            "geo": "US",
        }

    def landing_files(self):
        for i in range(48):
            source = self.pick(["stockx", "ebay", "reddit", "trends"])
            records = [self.landed_record(source) for _ in range(self.number(12))]
            body = envelope(source, records)
            name = f"{source}_{self.pick('aBé')}_{i}.json"
            yield (
                self.mostly(name, f"old_{name}", f"{name}.bak"),
                self.mostly(body, body[:-3], "{}", json.dumps({"records": records})),
            )

    def curated_shoes(self):
        for term in [*TERMS[::2], "Curated Only", "curated only"]:
            yield term, *self.attributes()

    def curated_drops(self):
        for entry_id in self.ids(60):
            yield (
                entry_id,
                self.skewed([*TERMS, "Curated Only", "Draft", None]),
                self.pick([self.day(), date(2023, 1, 5), None]),
                self.pick([160, 0, -1, None]),
                self.pick(["general", "collab", "limited", "Limited", None]),
            )
