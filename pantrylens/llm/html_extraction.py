"""Extract the main text of web pages by classifying blocks with a recurrent sequence labeller.

Based on Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model"
(2020). Each leaf block is encoded as a vector of its hashed tag path, its hashed words and a few
numeric features. A bidirectional LSTM processes the blocks in document order, so every prediction
has the whole page as context.
"""

import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pantrylens.llm import lstm
from pantrylens.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_bounds,
)
from pantrylens.llm.frames import collect_training_sample, with_computed_columns
from pantrylens.llm.html_blocks import (
    BLOCK_TAGS,
    FAR,
    FIRST_ARTICLE,
    LANDMARK,
    MOST_TEXT,
    Block,
    PathMarker,
    join_blocks,
    flag_shared_lines,
    split_blocks,
)
from pantrylens.llm.html_examples import (
    Example,
    SyntheticPageGenerator,
    label_by_markup,
)
from pantrylens.llm.html_names import (
    ARTICLE_NAMES,
    BOILERPLATE_NAMES,
    BOILERPLATE_WORDS,
)
from pantrylens.llm.words import Words

# Number of hash buckets for the names on a block's path and for the block's words.
NAME_BUCKETS = 64
WORD_BUCKETS = 32

# Size of each slice of pages labelled together, in bytes of HTML.
PAGE_SLICE_BYTES = 1 << 20

# Each tag has three features: as the block's own tag, on the block's path, and around a landmark.
_TAG_INDEX = {tag: index for index, tag in enumerate(sorted(BLOCK_TAGS))}

# Each family of well-known names has one feature per position at which a name can occur: at a given
# distance, in an element with a given scope, or in an inline phrase.
_NAME_FAMILIES = [
    ARTICLE_NAMES,
    BOILERPLATE_WORDS,
    *[names.split() for names in BOILERPLATE_NAMES.values()],
]
_SCOPES = (LANDMARK, FIRST_ARTICLE, MOST_TEXT, FIRST_ARTICLE | MOST_TEXT)
_NUM_POSITIONS = FAR + 1 + len(_SCOPES) + 1

_NUM_PATH_FEATURES = (
    3 * len(_TAG_INDEX) + len(_NAME_FAMILIES) * _NUM_POSITIONS + NAME_BUCKETS
)
_NUM_NUMERIC_FEATURES = 7
NUM_FEATURES = _NUM_PATH_FEATURES + WORD_BUCKETS + _NUM_NUMERIC_FEATURES

# Approximate number of blocks per training batch. Pages are never split across batches.
_BATCH_BLOCKS = 640


def train_block_labeller(
    pages: DataFrame,
    max_pages: int = 400,
    max_bytes: int = 8 << 20,
    composed_pages: int = 2000,
    steps: int = 500,
    seed: int = 0,
) -> lstm.Weights:
    """Train the labeller on a sample of at most ``max_pages`` pages and ``max_bytes`` of ``html``.

    No labels are required: see :mod:`pantrylens.llm.html_examples`. If the input is empty, the
    labeller is trained only on the ``composed_pages`` synthetic pages.
    """
    html_df = pages.select(col("html").cast("string")).dropna()
    sample = collect_training_sample(html_df, "html", max_pages, max_bytes)
    parsed_pages = [split_blocks(html) for html in sample["html"].to_pylist()]
    generator = SyntheticPageGenerator(
        [block.text for blocks in parsed_pages for block in blocks], seed
    )
    examples = [
        *map(label_by_markup, parsed_pages),
        *[generator.example() for _ in range(composed_pages)],
    ]
    batches = _iter_training_batches(
        [example for example in examples if example and example[0]], seed
    )
    return lstm.train(
        lstm.init_weights(NUM_FEATURES, 32, 24, seed), batches, steps, 0.01
    )


def extract_main_text(pages: DataFrame, labeller: lstm.Weights) -> DataFrame:
    """Add a ``text`` column with the article blocks extracted from ``html``, one per line.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null
    or empty pages and pages without an article yield an empty string. Long pages are not truncated,
    and malformed HTML is tolerated. Every row is returned, including duplicates, and its result
    depends only on its own HTML. Other columns are preserved, but an existing ``text`` column is
    replaced. Empty input produces empty output.
    """
    labeller_bc = pages.sparkSession.sparkContext.broadcast(labeller)

    def extract_batch(html_pages: pa.Array) -> list:
        return [
            pa.array(
                extract_main_text_batch(html_pages.to_pylist(), labeller_bc.value),
                pa.string(),
            )
        ]

    return with_computed_columns(
        pages, "html", "text string", extract_batch, PAGE_SLICE_BYTES
    )


def extract_main_text_batch(
    html_pages: Sequence[str | None], labeller: lstm.Weights
) -> list[str]:
    """Return the main text of each page in a small batch."""
    pages = [split_blocks(html) for html in html_pages]
    offsets = lengths_to_offsets([len(blocks) for blocks in pages])
    features = _BlockFeatures([block for blocks in pages for block in blocks]).of(
        slice(None)
    )
    content_masks = np.split(
        lstm.predict(labeller, features, offsets) >= 0.5, offsets[1:-1]
    )
    return list(map(join_blocks, pages, content_masks))


class _BlockFeatures:
    """Feature vectors for a list of blocks. Most blocks share a path, so paths are deduplicated."""

    def __init__(self, blocks: list[Block]):
        in_line = flag_shared_lines(blocks)
        path_index = {}
        path_keys = [
            (block.tag, block.path, shares_line)
            for block, shares_line in zip(blocks, in_line)
        ]
        self._path = np.array(
            [path_index.setdefault(key, len(path_index)) for key in path_keys], int
        )
        self._paths = np.array(
            [_encode_path_features(*key) for key in path_index], np.float32
        )

        words = Words.of(pa.array([block.text for block in blocks], pa.string()))
        buckets = (words.distinct_hashes() % WORD_BUCKETS).astype(np.int64)[words.codes]
        flat_indices = offsets_to_row_indices(words.bounds) * WORD_BUCKETS + buckets
        counts = np.bincount(
            flat_indices, minlength=len(blocks) * WORD_BUCKETS
        ).reshape(-1, WORD_BUCKETS)
        tag_transitions = np.array(
            [(block.closed, block.opened) for block in blocks]
        ).reshape(-1, 2)
        block_features = [
            counts / (words.lengths[:, None] + 4),
            np.log(words.lengths) / 2 - 1,
            [2 * block.link_share for block in blocks],
            np.log1p(tag_transitions),
            tag_transitions > 1,
            in_line,
        ]
        self._own = np.column_stack(block_features).astype(np.float32)

    def of(self, block_indices: np.ndarray | slice) -> np.ndarray:
        """Return a feature matrix with one row per selected block."""
        path_features = self._paths.reshape(-1, _NUM_PATH_FEATURES)
        return np.hstack(
            [path_features[self._path[block_indices]], self._own[block_indices]]
        )


@lru_cache(maxsize=4096)
def _encode_path_features(
    tag: str, path: frozenset[PathMarker], in_line: bool
) -> np.ndarray:
    tags = np.zeros((3, len(_TAG_INDEX)))
    families = np.zeros((len(_NAME_FAMILIES), _NUM_POSITIONS))
    hashed_names = np.zeros(NAME_BUCKETS)
    if tag in _TAG_INDEX:
        tags[0, _TAG_INDEX[tag]] = 1
    in_phrase = in_line and not any(
        word in _TAG_INDEX and not distance for word, distance, _ in path
    )
    for marker in path:
        if marker.word in _TAG_INDEX:
            tags[2 if marker.scope & LANDMARK else 1, _TAG_INDEX[marker.word]] = 1
        elif marker.word.startswith("."):
            families[
                _get_family_indices(marker.word[1:]),
                _get_position_index(marker, in_phrase),
            ] = 2
            if not marker.scope & LANDMARK:
                hashed_names[zlib.crc32(marker.word.encode()) % NAME_BUCKETS] = 1
    hashed_names /= 4 * max(hashed_names.sum(), 1) ** 0.5
    return np.concatenate(
        [tags.ravel(), families.ravel(), hashed_names], dtype=np.float32
    )


@lru_cache(maxsize=4096)
def _get_family_indices(name: str) -> np.ndarray:
    return np.flatnonzero([name in family for family in _NAME_FAMILIES])


def _get_position_index(marker: PathMarker, in_phrase: bool) -> int:
    if in_phrase and not marker.distance:
        return _NUM_POSITIONS - 1
    if not marker.scope:
        return marker.distance
    return FAR + 1 + _SCOPES.index(marker.scope & LANDMARK or marker.scope)


def _iter_training_batches(
    examples: list[Example], seed: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield shuffled batches of whole pages indefinitely."""
    features = _BlockFeatures([block for blocks, _ in examples for block in blocks])
    labels = np.array([label for _, page_labels in examples for label in page_labels])
    lengths = np.array([len(blocks) for blocks, _ in examples], int)
    offsets = lengths_to_offsets(lengths)
    rng = np.random.default_rng(seed)
    while len(lengths):
        # Bucket pages by length, since the longest page in a batch determines the step time.
        order = np.argsort(lengths * rng.uniform(1, 1.6, len(lengths)))
        batches = np.split(
            order, run_bounds(np.cumsum(lengths[order]) // _BATCH_BLOCKS)[1:-1]
        )
        for page_indices in map(batches.__getitem__, rng.permutation(len(batches))):
            block_indices = concat_ranges(offsets[page_indices], lengths[page_indices])
            yield features.of(block_indices), lengths_to_offsets(
                lengths[page_indices]
            ), labels[block_indices]
