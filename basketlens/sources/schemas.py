"""Declared schemas of the raw inputs.

Every raw file is read with one of these schemas; a file that lacks a declared
column or stores it with another type is rejected instead of silently read as
nulls.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TRANSACTION_DATA = _schema(
    ("household_key", T.LongType()),
    ("BASKET_ID", T.LongType()),
    ("DAY", T.IntegerType()),
    ("PRODUCT_ID", T.LongType()),
    ("QUANTITY", T.LongType()),
    ("SALES_VALUE", MONEY),
    ("STORE_ID", T.LongType()),
    ("RETAIL_DISC", MONEY),
    ("TRANS_TIME", T.IntegerType()),
    ("WEEK_NO", T.IntegerType()),
    ("COUPON_DISC", MONEY),
    ("COUPON_MATCH_DISC", MONEY),
)

PRODUCT = _schema(
    ("PRODUCT_ID", T.LongType()),
    ("MANUFACTURER", T.LongType()),
    ("DEPARTMENT", T.StringType()),
    ("BRAND", T.StringType()),
    ("COMMODITY_DESC", T.StringType()),
    ("SUB_COMMODITY_DESC", T.StringType()),
    ("CURR_SIZE_OF_PRODUCT", T.StringType()),
)

HH_DEMOGRAPHIC = _schema(
    ("AGE_DESC", T.StringType()),
    ("MARITAL_STATUS_CODE", T.StringType()),
    ("INCOME_DESC", T.StringType()),
    ("HOMEOWNER_DESC", T.StringType()),
    ("HH_COMP_DESC", T.StringType()),
    ("HOUSEHOLD_SIZE_DESC", T.StringType()),
    ("KID_CATEGORY_DESC", T.StringType()),
    ("household_key", T.LongType()),
)

CAMPAIGN_DESC = _schema(
    ("DESCRIPTION", T.StringType()),
    ("CAMPAIGN", T.LongType()),
    ("START_DAY", T.IntegerType()),
    ("END_DAY", T.IntegerType()),
)

CAMPAIGN_TABLE = _schema(
    ("DESCRIPTION", T.StringType()),
    ("household_key", T.LongType()),
    ("CAMPAIGN", T.LongType()),
)

COUPON = _schema(
    ("COUPON_UPC", T.LongType()),
    ("PRODUCT_ID", T.LongType()),
    ("CAMPAIGN", T.LongType()),
)

COUPON_REDEMPT = _schema(
    ("household_key", T.LongType()),
    ("DAY", T.IntegerType()),
    ("COUPON_UPC", T.LongType()),
    ("CAMPAIGN", T.LongType()),
)

# Promotion codes are nominal text, never numbers.
CAUSAL_DATA = _schema(
    ("PRODUCT_ID", T.LongType()),
    ("STORE_ID", T.LongType()),
    ("WEEK_NO", T.IntegerType()),
    ("display", T.StringType()),
    ("mailer", T.StringType()),
)

MODEL_SPECS = _schema(
    ("spec_id", T.LongType()),
    ("received_at", T.TimestampNTZType()),
    ("spec_json", T.StringType()),
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "transaction_data": TRANSACTION_DATA,
    "product": PRODUCT,
    "hh_demographic": HH_DEMOGRAPHIC,
    "campaign_desc": CAMPAIGN_DESC,
    "campaign_table": CAMPAIGN_TABLE,
    "coupon": COUPON,
    "coupon_redempt": COUPON_REDEMPT,
    "causal_data": CAUSAL_DATA,
    "model_specs": MODEL_SPECS,
}

# The eight retail inputs of the core model (the spec documents feed the catalog only).
RETAIL_INPUTS = (
    "transaction_data",
    "product",
    "hh_demographic",
    "campaign_desc",
    "campaign_table",
    "coupon",
    "coupon_redempt",
    "causal_data",
)
