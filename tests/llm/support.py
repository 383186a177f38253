"""Small test corpora and reference implementations of the operators. All text is synthetic."""

import random
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from pantrylens.llm.tokens import Vocabulary
from tests.support import create_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ta to te na ni mo mu ra ro".split(),
    "bb": "sch ber gen lich ung ver ach pfe ßen ör".split(),
    "cc": "да ни ко ве ло ст ра жи пе чу".split(),
}

# Column names that collide with the operators' internal columns.
CLASHING_NAMES = (
    """bucket cell chunk copies copy epoch ids key length n_words piece rank rest row
    score size spans _part a.b""".split()
)


def prose(rng: random.Random, words: int, lang: str = "aa") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_texts_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_dataframe(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CLASHING_NAMES])


def edge_case_texts(rng: random.Random) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, a duplicate row, and duplicate and null ids."""
    duplicate_row = (904, prose(rng, 30))
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\v\f\r"),
        (903, prose(rng, 60_000)),
        duplicate_row,
        duplicate_row,
        (905, prose(rng, 20)),
        (905, prose(rng, 25)),
        (None, prose(rng, 20)),
        (
            -7,
            "ΟΔΥΣΣΕΥΣ it's\u00a0e\u0301 \u0301x 語 12.5 \x01 a\x01 <|endoftext|> \U0001f600\x1c.",
        ),
    ]


def reference_token_ids(
    vocabulary: Vocabulary, texts: Iterable[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = [
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    ]
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assert_each_token_once(
    pieces: list[tuple], doc_ids: list, token_id_lists: list[list[int]]
) -> None:
    """Assert that packed pieces have valid checksums and contain each token once, at its offset."""
    token_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, _, content in pieces:
        ids = np.frombuffer(content, "<u4").tolist()
        assert (len(ids), zlib.crc32(content)) == (length, checksum)
        token_counts.update(
            (doc_id, doc_tokens, *token) for token in enumerate(ids, start)
        )
    documents = zip(doc_ids, token_id_lists)
    assert token_counts == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in documents
        for token in enumerate(ids)
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> Mapping[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = low
    return {node: find_root(node) for node in parent}


def reference_periodic_runs(
    words: list[str], min_words: int = 24, min_repeats: int = 3
) -> list[tuple]:
    """Return (start, length, smallest period) for each periodic run, sorted by start and period."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for lag in range(1, len(words) // min_repeats + 1):
        match_mask = np.concatenate([[False], codes[:-lag] == codes[lag:], [False]])
        spans = np.flatnonzero(match_mask[1:] != match_mask[:-1]).reshape(-1, 2) + [
            0,
            lag,
        ]
        is_long_enough = spans[:, 1] - spans[:, 0] >= max(min_words, min_repeats * lag)
        for start, end in spans[is_long_enough].tolist():
            periods.setdefault((start, end - start), lag)
    return sorted(
        [(*span, lag) for span, lag in periods.items()], key=lambda run: run[::2]
    )


def reference_collapse_runs(words: list[str], runs: list[tuple]) -> list[str]:
    dropped_indices = {
        start + offset
        for start, length, period in runs
        for offset in range(period, length)
    }
    return [word for index, word in enumerate(words) if index not in dropped_indices]
