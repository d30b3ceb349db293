"""Bronze layer: parse landed lines into rows, without cleaning and without losing any field of a well-formed record."""

from __future__ import annotations

from collections import defaultdict
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from airledger.domain import LOAD_TIME
from airledger.functions.columns import array_literal, quote_identifier
from airledger.functions.instants import parse_instant
from airledger.functions.numbers import parse_number
from airledger.functions.strict_json import (
    is_bare_token,
    is_object,
    parse_fields,
    token_text,
)
from airledger.layers.names import RESCUED, field_to_column, column_to_field
from airledger.operators.projection import with_columns_once
from airledger.sources.store import BATCH_COLUMN

# Expected fields of every landed record. Timestamps and the value remain strings until silver.
LANDING_SCHEMA = (
    StructType()
    .add("time_from", StringType())
    .add("time_to", StringType())
    .add("variable", StringType())
    .add("value", StringType())
    .add("station_name", StringType())
    .add("station_eoi", StringType())
    .add("latitude", DoubleType())
    .add("longitude", DoubleType())
    .add("kommune", StringType())
    .add("ingested_at_utc", StringType())
)

BLANK = "blank"
RECORD = "record"
CORRUPT = "corrupt"

# Supported sources of a row's load time: processing time, file landing time, or run start time.
PROCESSING_TIME, LANDING_TIME, RUN_TIME = LOAD_CLOCKS = ("processing", "landing", "run")

_METADATA_COLUMNS = (LOAD_TIME, RESCUED, BATCH_COLUMN)

_INTEGER_PATTERN = r"^-?\d+\z"
# Every integer below this limit is exactly representable as a double.
_DOUBLE_EXACT_INT_LIMIT = float(2**53)


def _line_kind(is_record: Column) -> Column:
    return (
        F.when(is_record, RECORD)
        .when(F.col("line").rlike(r"^\s*\z"), BLANK)
        .otherwise(CORRUPT)
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the `kind` of each `line`: record if it is a single JSON object, otherwise blank or corrupt."""
    return with_columns_once(lines, {"kind": _line_kind(is_object(F.col("line")))})


def _extra_entries(fields: Column) -> Column:
    def parse_entry(entry: Column) -> Column:
        token = entry["value"]
        return F.struct(
            entry["key"].alias("key"),
            token_text(token).alias("value"),
            is_bare_token(token).alias("bare"),
        )

    def is_extra(entry: Column) -> Column:
        return ~entry["key"].isin(LANDING_SCHEMA.names) & entry["value"].isNotNull()

    return F.transform(F.filter(F.map_entries(fields), is_extra), parse_entry)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the `kind` of each `line` and extract each record's fields as strings.

    Each landing schema field gets its own column. Other non-null fields are collected in `extras`, with their `key`,
    their `value`, and a `bare` flag for unquoted values (numbers and booleans).
    """
    fields = F.col("fields")
    tokens = {name: fields[name] for name in LANDING_SCHEMA.names}
    parsed = with_columns_once(lines, {"fields": parse_fields(F.col("line"))})
    extracted = parsed.withColumns(
        {
            "kind": _line_kind(fields.isNotNull()),
            **tokens,
            "extras": _extra_entries(fields),
        }
    )
    return extracted.withColumns(
        {name: token_text(F.col(name)) for name in tokens}
    ).drop("fields")


def with_load_time(
    df: DataFrame, clock: str = PROCESSING_TIME, column: str = LOAD_TIME
) -> DataFrame:
    """Add the load timestamp, which silver uses to order the versions of a forecast.

    Backfills use the landing or run clock, which require `landed_at` and are deterministic across reruns.
    A record with an unparseable run timestamp falls back to its landing time.
    """
    timestamps_by_clock = {
        PROCESSING_TIME: F.current_timestamp(),
        LANDING_TIME: F.col("landed_at"),
        RUN_TIME: F.coalesce(parse_instant("ingested_at_utc"), "landed_at"),
    }
    return df.withColumn(column, timestamps_by_clock[clock])


def get_added_fields(schema: StructType) -> list[StructField]:
    """Return the fields of a bronze schema that were added by schema evolution."""
    return [
        field
        for field in schema
        if field.name not in (*LANDING_SCHEMA.names, *_METADATA_COLUMNS)
    ]


def _cast_text(text: Column, data_type: DataType) -> Column:
    if data_type == BooleanType():
        return F.when(text.isin("true", "false"), text == "true")
    return parse_number(text) if data_type == DoubleType() else text.try_cast(data_type)


def _loses_precision(text: Column) -> Column:
    """Return whether the text is an integer that could lose precision as a double."""
    return (
        (F.length(text) > 15)
        & text.rlike(_INTEGER_PATTERN)
        & (F.abs(text.try_cast("double")) >= _DOUBLE_EXACT_INT_LIMIT)
    )


def discover_fields(parsed: DataFrame, known_schema: StructType) -> list[StructField]:
    """Infer a column for each new field with at least one non-null value. Field names are case-insensitive.

    Numbers are inferred as doubles unless that would lose precision, since later values may be fractional. A field
    whose values are always quoted, such as a postal code, remains a string.
    """
    entries = parsed.select(F.inline("extras")).withColumn("name", F.lower("key"))
    known_names = [
        *LANDING_SCHEMA.names,
        *(column_to_field(field.name) for field in get_added_fields(known_schema)),
    ]
    text = F.col("value")
    type_checks = {
        BooleanType(): text.isin("true", "false"),
        DoubleType(): parse_number(text).isNotNull() & ~_loses_precision(text),
        LongType(): text.rlike(_INTEGER_PATTERN) & text.try_cast("long").isNotNull(),
    }
    new_fields = entries.filter(
        ~F.array_contains(array_literal(known_names, "string"), F.col("name"))
    ).groupBy("name")
    results = sorted(
        new_fields.agg(
            *(F.bool_or("bare") & F.bool_and(check) for check in type_checks.values())
        ).collect()
    )
    return [
        StructField(
            field_to_column(name), next(compress(type_checks, matches), StringType())
        )
        for name, *matches in results
    ]


def _rescued(added_fields: list[StructField]) -> Column:
    """Return rescued data as JSON: values that cannot be stored losslessly, or whose name collides with an earlier field."""
    names_by_type = defaultdict(list)
    for field in added_fields:
        names_by_type[field.dataType].append(column_to_field(field.name))

    def rescue_extra(entry: Column, index: Column) -> Column:
        name = F.get("extra_names", index)
        text = entry["value"]
        is_lossless = F.lit(False)
        for data_type, names in names_by_type.items():
            is_castable = (
                F.array_contains(array_literal(names, "string"), name)
                & _cast_text(text, data_type).isNotNull()
            )
            is_lossless |= (
                is_castable & ~_loses_precision(text)
                if data_type == DoubleType()
                else is_castable
            )
        return F.when(
            ~is_lossless | (F.array_position("extra_names", name) <= index),
            entry.dropFields("bare"),
        )

    def rescue_failed_cast(field: StructField) -> Column:
        text = F.col(field.name)
        entry = F.struct(F.lit(field.name).alias("key"), text.alias("value"))
        return F.when(
            text.isNotNull() & _cast_text(text, field.dataType).isNull(), entry
        )

    failed_casts = F.array(
        *(
            rescue_failed_cast(field)
            for field in LANDING_SCHEMA
            if field.dataType != StringType()
        )
    )
    return F.nullif(
        F.to_json(
            F.array_compact(F.concat(failed_casts, F.transform("extras", rescue_extra)))
        ),
        F.lit("[]"),
    )


def _added_column_sql(index: int, field: StructField) -> str:
    """Return the SQL expression for an added column. Using strings lets thousands be passed to Spark in one call."""
    value_sql = f"added[{index}]"
    if field.dataType == BooleanType():
        value_sql = f"IF({value_sql} IN ('true', 'false'), {value_sql}, NULL)"
    return f"try_cast({value_sql} AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"


def build_bronze_rows(
    parsed: DataFrame, schema: StructType = LANDING_SCHEMA
) -> DataFrame:
    """Convert the records in parsed, timestamped lines to rows with the landing and added columns of `schema`."""

    def get_extra_value(name: Column) -> Column:
        return F.get("extras", (F.array_position("extra_names", name) - 1).cast("int"))[
            "value"
        ]

    added_fields = get_added_fields(schema)
    records = parsed.filter(F.col("kind") == RECORD).withColumn(
        "extra_names", F.transform("extras.key", F.lower)
    )
    projected = records.select(
        *(
            _cast_text(F.col(field.name), field.dataType).alias(field.name)
            for field in LANDING_SCHEMA
        ),
        F.transform(
            array_literal(
                [column_to_field(field.name) for field in added_fields], "string"
            ),
            get_extra_value,
        ).alias("added"),
        LOAD_TIME,
        _rescued(added_fields).alias(RESCUED),
    )
    added_exprs = (
        _added_column_sql(index, field) for index, field in enumerate(added_fields)
    )
    return projected.selectExpr(*LANDING_SCHEMA.names, *added_exprs, LOAD_TIME, RESCUED)


def describe_added_fields(bronze: DataFrame) -> DataFrame:
    """Report each added field's stored type, earliest load time with a value, and non-null and null counts."""
    added_fields = get_added_fields(bronze.schema)
    not_null_flags = F.expr(
        f"array({', '.join(f'{quote_identifier(field.name)} IS NOT NULL' for field in added_fields)})"
    )
    exploded = bronze.select(
        LOAD_TIME,
        F.posexplode(not_null_flags.cast("array<boolean>")).alias(
            "number", "is_filled"
        ),
    )
    index = F.col("number")
    is_filled = F.col("is_filled")
    field_stats = exploded.groupBy(index).agg(
        array_literal(
            [column_to_field(field.name) for field in added_fields], "string"
        )[index].alias("field"),
        array_literal(
            [field.dataType.simpleString() for field in added_fields], "string"
        )[index].alias("stored_type"),
        F.min(F.when(is_filled, F.col(LOAD_TIME))).alias("first_landed_at"),
        F.count_if(is_filled).alias("n_filled"),
        F.count_if(~is_filled).alias("n_null"),
    )
    return field_stats.drop("number")
