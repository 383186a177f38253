"""Fuzzy string joins based on Levenshtein edit distance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein


def edit_distance_join(
    queries: DataFrame,
    reference: DataFrame,
    query_col: str,
    reference_col: str,
    keys: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Return distinct pairs with equal ``keys`` and a distance (``edits``) of at most ``max_edits``.

    Each reference string is split into ``max_edits + 1`` segments, so any match contains at least
    one segment unchanged, near its original offset. Query strings probe the segment index with the
    substrings that could match (Li et al., "Pass-Join", 2011), and only those pairs are compared.
    """
    num_segments = max_edits + 1
    explode_segments = f"explode(sequence(0, {max_edits:d})) AS _piece"
    segment_start = f"int(_length * _piece DIV {num_segments})"
    segment_length = f"int(_length * (_piece + 1) DIV {num_segments}) - {segment_start}"
    index = reference.selectExpr(
        "*", f"length({reference_col}) AS _length", explode_segments
    ).selectExpr(
        "*",
        f"substring({reference_col}, {segment_start} + 1, {segment_length}) AS _part",
    )

    remaining_edits = f"({max_edits} - _piece)"
    probes = (
        queries.selectExpr(
            "*", f"explode(sequence(-{max_edits}, {max_edits})) AS _longer"
        )
        .selectExpr("*", f"length({query_col}) - _longer AS _length", explode_segments)
        .selectExpr("*", "explode(sequence(-_piece, _piece)) AS _shift")
        .filter(
            f"_length >= 0 AND abs(_shift - _longer) <= {remaining_edits} AND {segment_start} + _shift >= 0"
        )
        .selectExpr(
            "*",
            f"substring({query_col}, {segment_start} + _shift + 1, {segment_length}) AS _part",
        )
    )
    # Given a threshold, levenshtein exits early and returns -1 when the distance exceeds it.
    return (
        probes.join(index.hint("shuffle_hash"), [*keys, "_length", "_piece", "_part"])
        .drop("_longer", "_length", "_piece", "_shift", "_part")
        .withColumn(
            "edits", levenshtein(query_col, reference_col, max_edits).cast("long")
        )
        .filter("edits >= 0")
        .distinct()
    )
