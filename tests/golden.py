"""Golden dataset: a synthetic five-shoe warehouse whose expected results were computed by hand."""

LOADED_AT = "2020-06-01T00:00:00"

SHOES = [
    {"shoe_key": key, "search_term": term, "brand": "Aldo", "created_at": LOADED_AT}
    for key, term in enumerate(["Alpha", "Beta", "Gamma", "Delta", "Epsilon"], start=1)
]

# Alpha was restocked at a different price, Gamma has no release, and Delta's retail price is 0.
DROPS = [
    (1, 1, "2020-03-01", 200, "general", "US"),
    (2, 1, "2020-01-01", 100, "general", "US"),
    (3, 2, "2020-02-01", 160, "limited", "US"),
    (4, 4, "2020-01-15", 0, "collab", "US"),
    (5, 5, "2020-05-01", 120, "general", "US"),
]


def make_sale(key, shoe_key, day, price, size=None):
    """Build a ``fact_sales`` row for an export sale in USD."""
    return (
        key,
        shoe_key,
        "stockx",
        f"sale-{key}",
        None,
        price,
        "USD",
        day,
        "New",
        size,
        LOADED_AT,
    )


SALES = [
    make_sale(1, 1, "2020-01-11", 150, 9),
    make_sale(2, 1, "2020-04-03", 200, 9),
    make_sale(3, 1, "2020-04-04", 300, 10),
    make_sale(4, 1, "2020-04-10", 300),
    make_sale(5, 1, "2020-04-10", 80, 10),
    make_sale(6, 1, "2020-04-11", 0, 9),
    make_sale(7, 2, "2020-01-30", 160.04, 8),
    make_sale(8, 2, "2020-02-02", 160, 8),
    make_sale(9, 3, "2020-02-01", 500),
    make_sale(10, 4, "2020-02-01", 50),
]

TABLES = {"dim_shoes": SHOES, "dim_drops": DROPS, "fact_sales": SALES}
