"""Schemas of the shop's raw inputs and stored tables.

Streams and JSON parsing always use these explicit schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


LAUNCH_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs"]

STARTUP_LOGS = StructType(
    [StructField("msg_offset", LongType())]
    + _strings(*LAUNCH_FIELDS)
    + [StructField("ts", LongType())]
)

EVENT_LOGS = StructType(
    [StructField("msg_offset", LongType())]
    + _strings("type", "mid", "uid", "os", "appid", "area", "evid")
    + [
        StructField("pgid", IntegerType()),
        StructField("npgid", IntegerType()),
        StructField("itemid", IntegerType()),
        StructField("ts", LongType()),
    ]
)

LOG_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("received_ms", LongType()),
        StructField("body", StringType()),
    ]
)

# The 18 order columns as they travel on the wire: every value is text.
ORDER_COLUMNS = [
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
    "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
    "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no", "trade_body",
]

ORDER_INFO = StructType([StructField("msg_offset", LongType())] + _strings(*ORDER_COLUMNS))

ORDER_DETAIL = StructType(
    _strings("order_detail_id", "order_id", "sku_id", "sku_name")
    + [StructField("order_price", DecimalType(18, 2)), StructField("sku_num", LongType()), StructField("create_time", StringType())]
)

ORDER_MESSAGE = StructType(_strings(*ORDER_COLUMNS))

CHANGE_COLUMN = StructType([StructField("name", StringType()), StructField("value", StringType())])

CHANGE_ENTRIES = StructType(
    [
        StructField("seq", LongType()),
        StructField("exec_ms", LongType()),
        StructField("entry_type", StringType()),
        StructField("db_name", StringType()),
        StructField("table_name", StringType()),
        StructField("event_type", StringType()),
        StructField(
            "rows",
            ArrayType(StructType([StructField("after", ArrayType(CHANGE_COLUMN))])),
        ),
    ]
)

DAU_COLUMNS = LAUNCH_FIELDS + ["ts", "log_date", "log_hour"]

DAU_TABLE = StructType(
    _strings(*LAUNCH_FIELDS)
    + [
        StructField("ts", LongType()),
        StructField("log_date", DateType()),
        StructField("log_hour", StringType()),
    ]
)

DAU_STORED = StructType([StructField("msg_offset", LongType())] + DAU_TABLE.fields)

STORED_ORDER_COLUMNS = ORDER_COLUMNS + ["create_date", "create_hour"]

STORED_ORDER = StructType(
    [StructField(c, DecimalType(18, 2) if c == "total_amount" else StringType()) for c in ORDER_COLUMNS]
    + [StructField("create_date", DateType()), StructField("create_hour", StringType())]
)
