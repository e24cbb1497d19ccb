"""Declared schemas of the source tables, the source files and the marts.

Every boundary declares its types; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

STORE_MASTER = T.StructType(
    [
        T.StructField("store_id", T.LongType(), False),
        T.StructField("store_type", T.StringType()),
        T.StructField("assortment", T.StringType()),
        T.StructField("competition_distance", T.DoubleType()),
        T.StructField("store_name", T.StringType()),
    ]
)

STORE_DAYS = T.StructType(
    [
        T.StructField("store_id", T.LongType(), False),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("sale_date", T.DateType(), False),
        T.StructField("sales", T.LongType()),
        T.StructField("customers", T.LongType()),
        T.StructField("open_flag", T.IntegerType()),
        T.StructField("promo", T.IntegerType()),
        T.StructField("state_holiday", T.StringType()),
        T.StructField("school_holiday", T.IntegerType()),
        T.StructField("extracted_at", T.TimestampNTZType(), False),
    ]
)

POS_RECEIPTS = T.StructType(
    [
        T.StructField("receipt_id", T.LongType(), False),
        T.StructField("store_id", T.LongType(), False),
        T.StructField("till_no", T.IntegerType()),
        T.StructField("rung_at", T.TimestampNTZType(), False),
        T.StructField("uploaded_at", T.TimestampNTZType(), False),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("units", T.IntegerType()),
        T.StructField("promo", T.IntegerType()),
    ]
)

PUBLIC_HOLIDAYS = T.StructType(
    [
        T.StructField("holiday_date", T.DateType(), False),
        T.StructField("code", T.StringType(), False),
        T.StructField("holiday_name", T.StringType(), False),
    ]
)

SOURCE_SCHEMAS = {
    "store_master": STORE_MASTER,
    "store_days": STORE_DAYS,
    "pos_receipts": POS_RECEIPTS,
    "public_holidays": PUBLIC_HOLIDAYS,
}

# Headers of the store-day source file, in file order, and the landing names
# they map to.
SALES_FILE_HEADERS = {
    "Store": "store_id",
    "DayOfWeek": "day_of_week",
    "Date": "sale_date",
    "Sales": "sales",
    "Customers": "customers",
    "Open": "open_flag",
    "Promo": "promo",
    "StateHoliday": "state_holiday",
    "SchoolHoliday": "school_holiday",
    "ExtractedAt": "extracted_at",
}

# Headers of the store source file and their landing names.
STORE_FILE_HEADERS = {
    "Store": "store_id",
    "StoreType": "store_type",
    "Assortment": "assortment",
    "CompetitionDistance": "competition_distance",
}


def renamed(schema: T.StructType, mapping: dict[str, str]) -> T.StructType:
    """``schema`` with each field named by the key that maps to it in ``mapping``."""
    back = {v: k for k, v in mapping.items()}
    return T.StructType(
        [T.StructField(back.get(f.name, f.name), f.dataType, True) for f in schema.fields]
    )


SALES_FILE = renamed(STORE_DAYS, SALES_FILE_HEADERS)
