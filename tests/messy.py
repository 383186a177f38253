"""Generate small source tables with many ties, nulls, duplicates and hot keys.

All names, emails and payloads are synthetic, and many are deliberately corrupted.
"""

import json
import random
from datetime import datetime, timedelta

from pantrylens.plans.reports.nutrition import COOKIE_RECIPES

NAMED_CITY_ENTRIES = [
    ("CHICAGO", "IL", 1.0, 0.5),
    ("GARY", "IN", 1.0, 1.5),
    ("GARY", "IN", None, None),
    ("OAKLAND", "CA", 0.0, 1.0),
    ("OAKLAND", "CA", 4.0, 4.0),
    (" oakland", "ca", 0.0, 1.0),
    ("PLEASANT HILL", "CA", 2.0, 1.0),
    ("ASHLAND", "KY", None, 3.0),
    ("ASHLAND", "KY", 2.5, 3.0),
    ("NOWHERE", "TX", None, None),
    ("EAST END", "AK", 60.0, 179.9),
    ("WEST END", "AK", 60.1, -179.8),
    ("POLE", "AK", 90.0, 10.0),
    ("NEAR POLE", "AK", 89.7, -130.0),
    ("FAR SIDE", "HI", -1.03, -179.41),
    ("CAÑÓN", "TX", 3.0, 0.5),
    ("AB", "TX", 3.0, 0.5),
    ("", "TX", 0.5, 0.5),
    (None, "TX", 0.5, 1.0),
    ("STATELESS", None, 0.5, 1.5),
]

TAGS = [
    "baked",
    "Baked ",
    "easy",
    "fried",
    "raw",
    "sautéed",
    "spicy",
    "Zesty",
    "",
    " ",
    None,
]
FOODS = [f"food {letter}" for letter in "abcdefghijklmnopqrstuvwxyz"]
FAT_VALUES = [
    "9g",
    "10g",
    "2.5g",
    "0.5 g",
    "-1.5g",
    "3",
    ".5g",
    "4G",
    "5mg",
    "3,5g",
    "1e2g",
    "",
    None,
]
EVENT_NAMES = ["search", "view_recipe", "save_recipe", "pageview", "view_recipe"]

MALFORMED_PAYLOADS = [
    None,
    "",
    "[]",
    "{}",
    "null",
    '"search"',
    '{"event": "search"',
    '{"event": "search"} and more',
    '{"event": "search"}, {"event": "search"}',
    "{'event': 'search'}",
    '{"event": "search", "event": "view_recipe"}',
    '{"Event": "search"}',
    '{"event": null}',
    '[{"event": "search"}]',
    '{"origin": {"event": "search"}, "event": "pageview"}',
    '{\n "\\u0065vent": "view\\u005frecipe", "recipe_id": "r\\u0031"\n}\n',
]

# Gaps between events at and around the time thresholds for bursts, search outcomes and visits.
EVENT_GAPS_SECONDS = [
    0,
    0,
    0.2,
    0.9,
    5,
    60,
    60,
    300,
    600,
    600.000001,
    1800,
    1800.000001,
    30_000,
]
ARRIVAL_DELAYS_SECONDS = [0, 0, 0, 0, 1, -5, 3600, 3600.000001, 200_000, 700_000]


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def maybe_null(value, null_rate=0.08):
        return None if rng.random() < null_rate else value

    def add_text_noise(text):
        if text is None:
            return None
        variants = [text, text, text.lower(), text.title(), f" {text} "]
        variants += [f"{text}\t", text[1:] + "x"]
        return maybe_null(rng.choices(variants, [4, 4, 3, 3, 2, 0.5, 1])[0], 0.03)

    # Place cities on a grid to create distance ties.
    grid_degrees = [0.0, 0.5, 1.0, 3.0]
    grid_cities = [
        (
            f"TOWN {rng.randrange(25)}",
            rng.choice(["TX", "NY"]),
            *rng.choices(grid_degrees, k=2),
        )
        for _ in range(40)
    ]
    cities = NAMED_CITY_ENTRIES + grid_cities
    locations = (
        [entry[:2] for entry in cities] + [("CONCORD", "KY")] + [("OAKLAND", "CA")] * 20
    )

    def random_location():
        city, state = rng.choice(locations)
        return add_text_noise(city), add_text_noise(state)

    def random_customer_id():
        return maybe_null(7 if rng.random() < 0.2 else rng.randrange(-3, 70))

    def add_array_noise(values):
        return maybe_null(
            [
                rng.choice([add_text_noise(value), value, value, value])
                for value in values
            ]
        )

    base_lists = [rng.sample(FOODS, rng.choice([0, 1, 4, 5, 8, 10])) for _ in range(14)]
    ingredient_lists = [
        rng.choice(base_lists) + rng.choices(FOODS, k=rng.randrange(2))
        for _ in range(60)
    ]
    ingredient_lists += [['"food a"', "food a", "Food B", "", None, '""']] * 12
    recipe_names = [*COOKIE_RECIPES, "pie", "Pie", "éclair", None]
    emails = ["a@example.com", " A@example.com", "n/a", "", None]
    return {
        "us_cities": [(100 + i, *entry) for i, entry in enumerate(cities)],
        "customer_data": [
            (
                i,
                add_text_noise(rng.choice(["Ann", "Bo", ""])),
                add_text_noise(rng.choice(["Ash", "Öst", "Birch"])),
                (
                    rng.choice(emails)
                    if i % 4 == 0
                    else f"{rng.randrange(80)}@example.com"
                ),
            )
            for i in range(-3, 60)
        ],
        "customer_address": _add_duplicates(
            rng, [(random_customer_id(), *random_location()) for _ in range(130)]
        ),
        "customer_survey": _add_duplicates(
            rng,
            [
                (
                    random_customer_id(),
                    maybe_null(rng.randrange(13)),
                    maybe_null(rng.random() < 0.7),
                )
                for _ in range(250)
            ],
        ),
        "supplier_info": [
            (i, maybe_null(f"Shop {i % 9}"), *random_location())
            for i in rng.sample(range(99), 36)
        ],
        "recipe_tags": list(enumerate(TAGS)),
        "recipe": [
            (
                f"r{i}",
                rng.choice(recipe_names),
                add_array_noise(
                    rng.choices([*TAGS[:6], "", None, "other"], k=rng.randrange(5))
                ),
                add_array_noise(ingredients),
            )
            for i, ingredients in enumerate(ingredient_lists)
        ],
        "nutrition": [
            (
                i,
                add_text_noise(
                    rng.choice([*FOODS[:20], ""])
                    + rng.choice([", raw", " , dried, cut", ""])
                ),
                maybe_null(rng.randrange(500)),
                rng.choice(FAT_VALUES),
            )
            for i in range(50)
        ],
        "website_activity": _add_duplicates(
            rng, _generate_events(rng, random_customer_id, maybe_null)
        ),
        "home_recipe": [
            (
                i,
                rng.choice([None, *[i - 1] * 4, 0, rng.randrange(130)]) if i else None,
                None,
                add_array_noise(rng.choice(ingredient_lists)),
            )
            for i in range(120)
        ],
    }


def _generate_events(rng: random.Random, random_customer_id, maybe_null) -> list[tuple]:
    event_ids = iter(rng.sample(range(-(10**7), 10**7), 2000))
    sessions = [("hot", 350), (None, 30), ("", 5), ("robot", 70), ("undated", 6)]
    sessions += [(f"s{i}", rng.randrange(1, 12)) for i in range(70)]
    rows = []
    for session_id, num_events in sessions:
        start = rng.choice([datetime(2024, 3, 10, 1, 40), datetime(2024, 3, 3, 23, 50)])
        event_time = start + timedelta(days=rng.choice([0, 0, 1, 2, 9]))
        customer_id = random_customer_id()
        for _ in range(num_events):
            event_time += timedelta(
                seconds=rng.choice(
                    [0, 2, 2, 3] if session_id == "robot" else EVENT_GAPS_SECONDS
                )
            )
            payload = {
                "event": rng.choice(EVENT_NAMES),
                "recipe_id": maybe_null(
                    f"r{rng.choice([1, 2, 10, 99, rng.randrange(72)])}", 0.15
                ),
                "terms": rng.choice(["pie", " Pie ", "pie\t", "sauté", " ", None]),
            }
            rows.append(
                (
                    next(event_ids),
                    session_id,
                    rng.choice(
                        [
                            customer_id,
                            customer_id,
                            customer_id,
                            None,
                            random_customer_id(),
                        ]
                    ),
                    maybe_null(event_time, 1 if session_id == "undated" else 0.06),
                    (
                        rng.choice(MALFORMED_PAYLOADS)
                        if rng.random() < 0.12
                        else json.dumps(payload)
                    ),
                    event_time + timedelta(seconds=rng.choice(ARRIVAL_DELAYS_SECONDS)),
                )
            )
    return rows


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows_with_duplicates = (
        rows + rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * 40
    )
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates
