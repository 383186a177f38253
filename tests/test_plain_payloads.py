"""Test that the fast path for plain payloads returns the same values as the JSON parser."""

import json
import random

from pyspark.sql.functions import col

from pantrylens.functions import payload
from tests.support import assert_same_rows, create_dataframe, collect_rows


def test_plain_payload_fast_path_matches_json_parser(spark, monkeypatch):
    # The payloads are synthetic, and most of them are deliberately corrupted.
    rng, payloads = random.Random(0), [None, "", "{}"]
    tokens = [
        "event",
        "Event",
        "terms",
        "my event",
        "events",
        "",
        ":",
        ": x",
        "{a}",
        "é",
        *"abcde",
    ]
    for _ in range(1500):
        whitespace = rng.choice(["", " ", "\n\t"])
        fields = [
            (rng.choice(tokens), rng.choice(tokens))
            for _ in range(rng.choice([1, 2, 3, 9]))
        ]
        text = (
            "{"
            + ",".join(
                f'{whitespace}"{key}":{whitespace}"{value}"' for key, value in fields
            )
            + "}"
        )
        pos = rng.randrange(len(text) + 1)
        payloads += [
            text,
            text[:pos] + text[pos + 1 :],
            text[:pos] + rng.choice('"\\,} \n') + text[pos:],
        ]
    events_df = create_dataframe(
        spark, zip(payloads), f"{payload.PAYLOAD_COLUMN} string"
    )
    plain_rows = collect_rows(
        events_df.filter(col(payload.PAYLOAD_COLUMN).rlike(payload._plain_pattern()))
    )
    assert len(plain_rows) > 1000 and all(json.loads(text) for (text,) in plain_rows)

    actual = collect_rows(payload.with_payload_fields(events_df, "event", "terms"))
    monkeypatch.setattr(payload, "_plain_pattern", lambda: "(?!)")
    assert_same_rows(
        actual, collect_rows(payload.with_payload_fields(events_df, "event", "terms"))
    )
