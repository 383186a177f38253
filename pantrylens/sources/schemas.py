"""Schema definitions and validation for the source tables."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_json
from pyspark.sql.types import StructType

from pantrylens.functions.payload import parse_string_array

# The first column of each table is its ID.
COLUMNS = {
    "customer_data": {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
    },
    "customer_address": {
        "customer_id": "bigint",
        "customer_city": "string",
        "customer_state": "string",
    },
    "customer_survey": {
        "customer_id": "bigint",
        "tag_id": "bigint",
        "is_active": "boolean",
    },
    "supplier_info": {
        "supplier_id": "bigint",
        "supplier_name": "string",
        "supplier_city": "string",
        "supplier_state": "string",
    },
    "us_cities": {
        "city_id": "bigint",
        "city_name": "string",
        "state_abbr": "string",
        "lat": "double",
        "lon": "double",
    },
    "recipe_tags": {"tag_id": "bigint", "tag_property": "string"},
    "recipe": {
        "recipe_id": "string",
        "recipe_name": "string",
        "tag_list": "array<string>",
        "ingredients": "array<string>",
    },
    "nutrition": {
        "id": "bigint",
        "ingredient_name": "string",
        "calories": "bigint",
        "total_fat": "string",
    },
    "website_activity": {
        "event_id": "bigint",
        "session_id": "string",
        "customer_id": "bigint",
        "event_timestamp": "timestamp_ntz",
        "event_details": "string",
        "received_at": "timestamp_ntz",
    },
}

# Optional tables that the reports do not require.
OPTIONAL_COLUMNS = {
    "home_recipe": {
        "home_recipe_id": "bigint",
        "based_on_id": "bigint",
        "written_at": "timestamp_ntz",
        "ingredients": "array<string>",
    },
}

# Source types for which an array column must be parsed from JSON.
_JSON_ENCODED_TYPES = ("string", "variant")

# Source types that can be converted to each declared type.
_COMPATIBLE_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("float",),
    "timestamp_ntz": ("timestamp",),
    "array<string>": _JSON_ENCODED_TYPES,
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has an incompatible type."""


def check_schema(
    table: str,
    actual_schema: StructType,
    column_mapping: Mapping[str, str],
    file: str | None = None,
) -> None:
    """Validate the schema, raising a :class:`SchemaError` that lists every mismatch.

    Extra columns are allowed. Throughout this module, ``column_mapping`` maps ``<table>.<column>``
    to the column's name in the source.
    """
    errors = []
    for _, declared_type, source_name, source_type in _resolve_columns(
        table, actual_schema, column_mapping
    ):
        if source_type is None:
            errors.append(f"column {source_name} is missing")
        elif source_type not in (
            declared_type,
            *_COMPATIBLE_TYPES.get(declared_type, ()),
        ):
            errors.append(f"column {source_name} is {source_type}, not {declared_type}")
    if errors:
        raise SchemaError(
            f"Table {table}: {'; '.join(errors)}" + (f" in {file}" if file else "")
        )


def build_read_schema(
    table: str, actual_schema: StructType, column_mapping: Mapping[str, str]
) -> str:
    """Return the declared schema as DDL, with source column names and source types for JSON arrays."""
    return ", ".join(
        f"`{source_name}` {source_type if source_type in _JSON_ENCODED_TYPES else declared_type}"
        for _, declared_type, source_name, source_type in _resolve_columns(
            table, actual_schema, column_mapping
        )
    )


def conform_to_schema(
    table: str, df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Rename and cast a validated DataFrame to the declared schema. Malformed arrays fail the job."""
    columns = list(_resolve_columns(table, df.schema, column_mapping))
    if (
        df.dtypes
        == [column[:2] for column in columns]
        == [column[2:] for column in columns]
    ):
        return df
    select_exprs = []
    for column, declared_type, source_name, source_type in columns:
        value = col(f"`{source_name}`")
        if source_type != declared_type and source_type in _JSON_ENCODED_TYPES:
            value = parse_string_array(
                to_json(value) if source_type == "variant" else value,
                f"{table}.{source_name}",
            )
        select_exprs.append(value.cast(declared_type).alias(column))
    return df.select(select_exprs)


def _resolve_columns(
    table: str, actual_schema: StructType, column_mapping: Mapping[str, str]
) -> Iterator[tuple[str, str, str, str | None]]:
    """Yield each column's declared name and type, then its source name and type (None if missing)."""
    source_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    for column, declared_type in (COLUMNS | OPTIONAL_COLUMNS)[table].items():
        source_name = column_mapping.get(f"{table}.{column}", column)
        yield column, declared_type, source_name, source_types.get(source_name.lower())
