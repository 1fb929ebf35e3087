"""Schemas of the eleven source tables and their foreign key relationships."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_BIGINT = LongType()
_BOOLEAN = BooleanType()
_DATE = DateType()
_DOUBLE = DoubleType()
_STRING = StringType()
_TIMESTAMP = TimestampType()
_TIMESTAMP_NTZ = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a source table has a missing column or a data type mismatch."""


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "reference_dates": _schema(
        date=_DATE,
        year=_BIGINT,
        month_week=_STRING,
        month_name_year=_STRING,
        first_day_of_month=_DATE,
        last_day_of_month=_DATE,
        last_day_of_iso_week=_DATE,
    ),
    "brands": _schema(id=_BIGINT, name=_STRING, deleted_at=_TIMESTAMP),
    "channels": _schema(id=_BIGINT, name=_STRING),
    "mar_reasons": _schema(id=_BIGINT, text=_STRING),
    "stores": _schema(
        id=_BIGINT, name=_STRING, alternative_name=_STRING, is_online_sales=_BOOLEAN
    ),
    "merchants": _schema(
        id=_BIGINT, store_id=_BIGINT, brand_id=_BIGINT, channel_id=_BIGINT
    ),
    "mar_items": _schema(
        merchant_id=_BIGINT,
        date=_DATE,
        item_name=_STRING,
        availability_percentage=_DOUBLE,
        mar_reason_id=_BIGINT,
        synced_at=_TIMESTAMP,
    ),
    "platform_orders": _schema(
        external_id=_STRING,
        merchant_id=_BIGINT,
        ordered_at=_TIMESTAMP,
        status=_STRING,
        kitchen_preparation_duration=_BIGINT,
        cancel_proposer=_STRING,
        cancel_reason=_STRING,
        synced_at=_TIMESTAMP,
    ),
    "salesorders": _schema(
        reference_external_id=_STRING,
        store_id=_BIGINT,
        channel_id=_BIGINT,
        ordered_at=_TIMESTAMP,
        accepted_at=_TIMESTAMP_NTZ,
        ready_at=_TIMESTAMP_NTZ,
        status=_STRING,
        deleted_at=_TIMESTAMP,
        synced_at=_TIMESTAMP,
    ),
    "salesorder_brands": _schema(
        reference_external_id=_STRING,
        store_id=_BIGINT,
        brand_id=_BIGINT,
        channel_id=_BIGINT,
        ordered_at=_TIMESTAMP,
        status=_STRING,
        synced_at=_TIMESTAMP,
    ),
    "reviews": _schema(
        id=_BIGINT,
        store_id=_BIGINT,
        reviewed_at=_TIMESTAMP,
        is_valid_complaint=_BOOLEAN,
        review_category=_STRING,
        rating=_BIGINT,
        review_text=_STRING,
        synced_at=_TIMESTAMP,
    ),
}

# Maps each fact table to its event-time column.
EVENT_TIME_COLUMNS = {
    "mar_items": "date",
    "platform_orders": "ordered_at",
    "salesorders": "ordered_at",
    "salesorder_brands": "ordered_at",
    "reviews": "reviewed_at",
}
FACT_TABLES = tuple(EVENT_TIME_COLUMNS)

# Maps each dimension table to the foreign key column that references its unique `id`.
FOREIGN_KEYS = {
    "stores": "store_id",
    "merchants": "merchant_id",
    "brands": "brand_id",
    "channels": "channel_id",
    "mar_reasons": "mar_reason_id",
}

# The dimensions that, unlike stores and merchants, do not grow with the business.
SMALL_DIMENSIONS = ("brands", "channels", "mar_reasons")


def validate_schema(
    table: str, actual_schema: StructType, file: str | None = None
) -> None:
    """Raise `SchemaError` on missing columns or type mismatches. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(
            f"{table}: {'; '.join(errors)}" + (f" in {file}" if file else "")
        )
