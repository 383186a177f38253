"""Tests for the six standard reports on tables small enough to verify by hand.

All cities lie on the equator, where a degree is 69.1082 miles. Names and emails are fictitious.
"""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from pantrylens.functions.geo import EarthConstants
from pantrylens.plans import reports
from pantrylens.sources.schemas import SchemaError
from pantrylens.sources.tables import Tables
from tests.support import assert_same_rows, make_event_row, collect_rows, write_source

APPROX_MILES_PER_DEGREE = pytest.approx(69.1082, abs=1e-4)

TABLES = {
    "us_cities": [
        (1, "ALPHA", "AA", 0.0, 0.0),
        (2, "BETA", "AA", 0.0, 1.0),
        (3, "GAMMA", "BB", 0.0, -1.0),
        (4, "TWIN", "BB", 0.0, 5.0),
        (5, "TWIN", "BB", 0.0, 7.0),
    ],
    "customer_address": [
        (1, " alpha ", "aa"),
        (2, "Gamma", "BB "),
        (3, "twin", "bb"),
        (4, "Nowhere", "ZZ"),
        (5, "Beta", "AA"),
    ],
    "customer_data": [
        (1, "Ann", "Ash", "a@example.com"),
        (2, "Bo", "Birch", "b@example.com"),
        (3, "Cy", "Cedar", "c@example.com"),
        (4, "Di", "Dale", "d@example.com"),
    ],
    "supplier_info": [
        (10, "S10", "Alpha", "aa"),
        (11, "S11", "Beta", "aa"),
        (12, "S12", "Gamma ", "bb"),
        (13, "S13", "Twin", "bb"),
        (14, "S14", "Nowhere", "zz"),
    ],
    "recipe_tags": [(1, "baked"), (2, "fried"), (3, "raw"), (4, "spicy")],
    "customer_survey": [
        (1, 1, False),
        (1, 2, True),
        (1, 3, True),
        (1, 4, True),
        (3, 3, True),
        (3, 4, True),
        (4, 1, True),
    ],
    "recipe": [
        ("1", "pie", ["baked", "fried"], ["flour", ' "sugar"']),
        ("2", "bun", ["baked"], ["flour", "salt"]),
        ("3", "tea", [], ["water"]),
        ("4", "pie", None, ["sugar"]),
    ],
    "nutrition": [
        (1, "Flour, white", 360, "9g"),
        (2, "Flour, rye", 330, "10g"),
        (3, "Sugar, brown", 380, "2.5g"),
        (4, "Salt", 5, "1g"),
    ],
    "website_activity": [
        make_event_row(1, "s1", "2024-01-01 10:00:00.900", "search"),
        make_event_row(2, "s1", "2024-01-01 10:00:05"),
        make_event_row(
            3, "s1", "2024-01-01 10:00:10.100", "view_recipe", recipe_id="r2"
        ),
        make_event_row(4, "s2", "2024-01-01 23:59:50", "search"),
        make_event_row(5, "s2", "2024-01-02 00:00:10", "view_recipe", recipe_id="r1"),
        make_event_row(6, "s3", "2024-01-02 09:00:00", "view_recipe", recipe_id="r3"),
        make_event_row(7, "s3", "2024-01-02 09:00:30", "search"),
        make_event_row(8, "s4", "2024-01-03 23:59:59"),
        make_event_row(9, "s4", "2024-01-04 00:00:01", "view_recipe", recipe_id="r9"),
    ],
}

AREA_PARAMS = {
    "regions": {"AA": ["ALPHA", "BETA"], "BB": ["TWIN"], "ZZ": ["NOWHERE"]},
    "anchors": {"alpha": ("ALPHA", "AA"), "beta": ("BETA", "AA")},
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("by-hand"), **TABLES)


def test_nearest_supplier_skips_untrimmed_supplier_cities_and_unmatched_customers(
    spark, source
):
    assert collect_rows(reports.nearest_supplier(spark, source)) == [
        (1, "Ann", "Ash", "a@example.com", 10, "S10", 0.0),
        (2, "Bo", "Birch", "b@example.com", 10, "S10", APPROX_MILES_PER_DEGREE),
        (3, "Cy", "Cedar", "c@example.com", 13, "S13", 0.0),
    ]


def test_nearest_supplier_accepts_dataframes_and_custom_distance_unit(spark, source):
    source_dfs = Tables(spark, source).open_all()
    result = reports.nearest_supplier(
        spark, source_dfs, earth=EarthConstants(metres_per_mile=1000)
    )
    assert [row[-1] for row in collect_rows(result)] == pytest.approx([0, 111.19508, 0])


def test_recommendation_includes_inactive_answers_and_duplicate_cities(spark, source):
    ann_row = (1, "Ann", "a@example.com", "baked", "fried", "raw", "bun")
    assert collect_rows(reports.preference_recommendation(spark, source)) == [
        ann_row,
        (3, "Cy", "c@example.com", "raw", "raw", "spicy", None),
    ]
    assert collect_rows(
        reports.preference_recommendation(spark, source, dedupe_cities=True)
    ) == [
        ann_row,
        (3, "Cy", "c@example.com", "raw", "spicy", None, None),
    ]


def test_affected_customers_keeps_incomplete_rows(spark, source):
    result = reports.affected_customers(spark, source, **AREA_PARAMS)
    assert result.columns[-2:] == ["alpha_distance_miles", "beta_distance_miles"]
    expected = [
        ("Ann Ash", "ALPHA", "AA", 3, 0, 69),
        ("Di Dale", "NOWHERE", "ZZ", 1, None, None),
        (None, "BETA", "AA", None, 69, 0),
        ("Cy Cedar", "TWIN", "BB", 2, 346, 276),
        ("Cy Cedar", "TWIN", "BB", 2, 484, 415),
    ]
    assert_same_rows(result, expected)
    deduped_df = reports.affected_customers(
        spark, source, dedupe_cities=True, **AREA_PARAMS
    )
    assert_same_rows(deduped_df, expected[:-1])


@pytest.mark.parametrize(
    ("anchor", "rows"), [(("Alpha", "AA"), 0), (("TWIN", "BB"), 10)]
)
def test_missing_anchor_returns_no_rows_and_duplicate_anchor_fans_out(
    spark, source, anchor, rows
):
    area_params = AREA_PARAMS | {"anchors": {"depot": anchor}}
    assert reports.affected_customers(spark, source, **area_params).count() == rows


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [("bun", 360, 9), ("pie", 1120, 15)]),
        ({"strict": True}, [("bun", 360, 9), ("pie", 1120, 15)]),
        ({"numeric_fat": True}, [("bun", 360, 10), ("pie", 1120, 16)]),
        ({"keep_plain_names": True}, [("bun", 365, 10), ("pie", 1120, 15)]),
    ],
)
def test_recipe_nutrition(spark, source, options, expected):
    result = reports.recipe_nutrition(
        spark, source, names=["bun", "pie", "tea"], **options
    )
    assert collect_rows(result) == expected


def test_unparseable_fat_is_skipped_by_default_and_raises_in_strict_mode(
    spark, tmp_path
):
    source = write_source(
        tmp_path, **TABLES | {"nutrition": [(1, "Flour, fine", 100, "5mg")]}
    )
    assert collect_rows(reports.recipe_nutrition(spark, source, names=["bun"])) == [
        ("bun", 100, None)
    ]
    with pytest.raises(PySparkException, match="Unreadable quantity: '5mg'"):
        reports.recipe_nutrition(spark, source, names=["bun"], strict=True).collect()


def test_backup_supplier_keeps_ties_and_other_sites_of_same_supplier(spark, source):
    nearest_rows = [
        (10, "S10", "Alpha, aa", "Beta, aa", 69),
        (10, "S10", "Alpha, aa", "Gamma , bb", 69),
        (11, "S11", "Beta, aa", "Alpha, aa", 69),
        (12, "S12", "Gamma , bb", "Alpha, aa", 69),
    ]
    self_match = (13, "S13", "Twin, bb", "Twin, bb", 138)
    assert_same_rows(
        reports.backup_supplier(spark, source), [*nearest_rows, self_match, self_match]
    )
    assert_same_rows(
        reports.backup_supplier(spark, source, dedupe_cities=True),
        [*nearest_rows, (13, "S13", "Twin, bb", "Beta, aa", 276)],
    )


@pytest.mark.parametrize("strict", [False, True])
def test_daily_report_applies_date_attribution_per_metric(spark, source, strict):
    assert_same_rows(
        reports.daily_session_report(spark, source, strict=strict),
        [
            (date(2024, 1, 1), 2, 15.0, 2.0, "r2"),
            (date(2024, 1, 2), 1, 30.0, 0.0, "r1"),
            (date(2024, 1, 3), 1, 2.0, None, None),
        ],
    )


def test_daily_report_raises_on_malformed_payload_in_strict_mode(spark, tmp_path):
    # Synthetic case: a truncated payload on a row that no metric needs to read.
    *leading_fields, payload, received_at = make_event_row(10, None, None)
    events = [*TABLES["website_activity"], (*leading_fields, payload[:-3], received_at)]
    source = write_source(tmp_path, website_activity=events)
    assert reports.daily_session_report(spark, source).count() == 4
    with pytest.raises(PySparkException, match="Malformed JSON payload"):
        reports.daily_session_report(spark, source, strict=True).collect()


@pytest.mark.parametrize(
    ("report", "keys"),
    [
        (reports.nearest_supplier, ["last_name", "first_name"]),
        (reports.preference_recommendation, ["email"]),
        (reports.recipe_nutrition, ["recipe_name"]),
        (reports.backup_supplier, ["supplier_name"]),
    ],
)
def test_reports_are_sorted_with_nulls_last(spark, messy, report, keys):
    sort_keys = [
        [(row[key] is None, row[key] or "") for key in keys]
        for row in report(spark, messy).collect()
    ]
    assert len(sort_keys) > 3 and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("name", reports.__all__)
def test_reports_raise_schema_error_on_missing_column(spark, source, name):
    source_dfs = Tables(spark, source).open_all()
    incomplete_dfs = {
        table: df.drop(df.columns[-1]) for table, df in source_dfs.items()
    }
    with pytest.raises(SchemaError, match=r"Table \w+: column \w+ is missing"):
        getattr(reports, name)(spark, incomplete_dfs)
