"""Test home recipe lineage with deep chains, high fan-out and cycles."""

from pantrylens.plans import catalog
from tests.support import assert_same_rows, write_source


def test_lineage_handles_deep_chains_high_fan_out_and_cycles(spark, tmp_path):
    chain = [(i, i - 1 if i else None, ["salt", f"spice {i}"]) for i in range(33)]
    siblings = [(i, 16, [' "Salt"', "SALT", None, ""]) for i in range(100, 400)]
    orphans = [(500, 999, None), (501, 500, []), (502, 501, ["egg"])]
    cycles = [(600, 600), (601, 602), (602, 603), (603, 601), (604, 603), (605, 604)]
    rows = [
        (i, parent, None, ingredients)
        for i, parent, ingredients in chain + siblings + orphans
    ]
    rows += [(i, parent, None, ["egg"]) for i, parent in cycles]

    expected = [
        (i, 0, i, 32 - i + 300 * (i <= 16), 1 / 3 if i else 1.0) for i in range(33)
    ]
    expected += [(i, 0, 17, 0, 0.5) for i, _, _ in siblings]
    expected += [(500, 500, 0, 2, None), (501, 500, 1, 1, None), (502, 500, 2, 0, 0.0)]
    expected += [(i, None, None, None, None) for i, _ in cycles]
    result_df = catalog.home_recipe_lineage(
        spark, write_source(tmp_path, home_recipe=rows)
    )
    assert_same_rows(result_df, expected)
