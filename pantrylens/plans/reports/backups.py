"""Report of the nearest backup for each supplier that runs out of stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, explode, lit, sequence

from pantrylens.functions.geo import EARTH, EarthConstants
from pantrylens.functions.numbers import round_to_long
from pantrylens.functions.text import joined
from pantrylens.operators.geocoding import (
    PLACE_KEYS,
    canonical_places,
    clean_gazetteer,
    with_place_keys,
)
from pantrylens.operators.relational import collapse_duplicates, skew_join
from pantrylens.operators.spatial import nearest_nonzero_join
from pantrylens.sources.scratch import materialize
from pantrylens.sources.tables import Source, Tables

_BACKUP_PLACE_COLUMNS = ["backup_city", "backup_state"]


def backup_supplier(
    spark: SparkSession,
    source: Source,
    *,
    dedupe_cities: bool = False,
    earth: EarthConstants = EARTH
) -> DataFrame:
    """Find each supplier's nearest backup at another location and its distance in whole miles.

    A supplier is geocoded to every gazetteer entry for its city and state, so it can be its own
    backup; ``dedupe_cities`` uses only the first entry. The result has one row per supplier and
    pair of entries at the minimum nonzero distance. Suppliers with no such pair are dropped. Rows
    are sorted by supplier name.
    """
    tables = Tables(spark, source)
    gazetteer = (canonical_places if dedupe_cities else clean_gazetteer)(
        tables["us_cities"]
    )
    suppliers = with_place_keys(
        tables["supplier_info"], "supplier_city", "supplier_state"
    ).withColumn("location_main", joined("supplier_city", ", ", "supplier_state"))

    sites = gazetteer.join(
        suppliers.select(*PLACE_KEYS).distinct(), PLACE_KEYS, "left_semi"
    )
    # Materialize because the sites are used on both sides of the nearest-neighbor join.
    sites = materialize(sites.select(*PLACE_KEYS, "city_id", "lat", "lon"), "places")
    nearest_sites = nearest_nonzero_join(
        sites,
        sites.select(*PLACE_KEYS, "lat", "lon").toDF(
            *_BACKUP_PLACE_COLUMNS, "lat", "lon"
        ),
        PLACE_KEYS,
        earth,
    )
    # Backups with the same location string yield duplicate rows. Collapse them for the joins and
    # explode them again at the end.
    backups = suppliers.select(*PLACE_KEYS, "location_main").toDF(
        *_BACKUP_PLACE_COLUMNS, "location_backup"
    )
    nearest_backups = nearest_sites.join(
        collapse_duplicates(backups), _BACKUP_PLACE_COLUMNS
    )
    return (
        skew_join(suppliers, nearest_backups, PLACE_KEYS)
        .select(
            "supplier_id",
            "supplier_name",
            "location_main",
            "location_backup",
            round_to_long("miles").alias("travel_miles"),
            "copies",
        )
        .orderBy(asc_nulls_last("supplier_name"), "supplier_id")
        .withColumn("copies", explode(sequence(lit(1), "copies")))
        .drop("copies")
    )
