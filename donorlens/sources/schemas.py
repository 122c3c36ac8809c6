"""Schema definitions and validation for the input tables. All columns are nullable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.errors import MissingTableError, SchemaError

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "visits": {"donor_id": "bigint", "visit_date": "date", "birth_date": "int"},
    "visits_earlier": {"donor_id": "bigint", "visit_date": "date", "birth_date": "int"},
    "donations_state": {"date": "date", "state": "string", "daily": "bigint"},
    "newdonors_state": {"date": "date", "state": "string", "total": "string"},
    "donations_facility": {"date": "date", "hospital": "string", "daily": "bigint"},
    "newdonors_facility": {"date": "date", "hospital": "string", "total": "string"},
    "deliveries": {
        "sha": "string",
        "feed_id": "bigint",
        "commit": "struct<author:struct<date:string>,message:string>",
        "files": "array<struct<filename:string,raw_url:string>>",
    },
    "downloads": {"raw_url": "string", "status_code": "int", "body": "string"},
    "polls": {
        "poll_id": "bigint",
        "feed_id": "bigint",
        "polled_at": "timestamp_ntz",
        "response": "string",
    },
    "processed_deliveries": {"feed_id": "bigint", "sha": "string"},
}

# Published daily count tables. Each has a date, a location and a count column, in that order.
DAILY_TABLES = (
    "donations_state",
    "newdonors_state",
    "donations_facility",
    "newdonors_facility",
)

# Source types that can be losslessly upcast to each declared type.
_NARROWER_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
}


def get_column_types(table_name: str) -> dict[str, str]:
    """Return the table's column names and types in schema order."""
    if table_name not in TABLE_SCHEMAS:
        raise MissingTableError(f"No table named '{table_name}' is declared")
    return TABLE_SCHEMAS[table_name]


def get_schema_ddl(table_name: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(
        f"`{name}` {data_type}"
        for name, data_type in get_column_types(table_name).items()
    )


def require_columns(df: DataFrame, table_name: str, *columns: str) -> None:
    """Raise ``SchemaError`` if any required columns are missing, naming the table and the columns."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise SchemaError(
            f"Table '{table_name}' lacks the column(s) {', '.join(missing_cols)}"
        )


def enforce_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Validate the DataFrame against the table's schema and select the declared columns, upcasting as needed."""
    expected_types = get_column_types(table_name)
    actual_types = dict(df.dtypes)
    require_columns(df, table_name, *expected_types)
    for name, data_type in expected_types.items():
        if actual_types[name] != data_type and actual_types[
            name
        ] not in _NARROWER_TYPES.get(data_type, ()):
            raise SchemaError(
                f"Column '{name}' of table '{table_name}' is {actual_types[name]}, not {data_type}"
            )
    return df.select(
        [
            name if actual_types[name] == data_type else F.col(name).cast(data_type)
            for name, data_type in expected_types.items()
        ]
    )
