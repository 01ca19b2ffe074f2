"""Column lists and types of the warehouse's tables.

The flat record layout is fixed: 13 nullable columns bound by position.
The star has one fact and five dimensions; the
card surrogate key is a 64-bit integer so that it cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 flat columns, in file order, with their types.
FLAT_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("pid", T.IntegerType()),
    ("pname", T.StringType()),
    ("age", T.IntegerType()),
    ("gender", T.StringType()),
    ("cardno", T.StringType()),
    ("card_brand", T.StringType()),
    ("card_type", T.StringType()),
    ("tdate", T.TimestampNTZType()),
    ("amount", T.DoubleType()),
    ("ttc", T.IntegerType()),
    ("trans_type", T.StringType()),
    ("mcc", T.IntegerType()),
    ("merchant_city", T.StringType()),
)
FLAT_COLUMNS: tuple[str, ...] = tuple(name for name, _ in FLAT_FIELDS)
FLAT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLAT_FIELDS])

# Header line of a well-formed delivered file.
FEED_HEADER = "|".join(FLAT_COLUMNS)

# Order that numbers flat records (transaction ids): time first, then the
# remaining columns so that only identical records tie.
TID_ORDER: tuple[str, ...] = (
    "tdate", "pid", "cardno", "amount", "ttc", "mcc", "pname", "age",
    "gender", "card_brand", "card_type", "trans_type", "merchant_city",
)

# Card identity: the triple that the card dimension numbers.
CARD_TRIPLE: tuple[str, ...] = ("cardno", "card_brand", "card_type")

# Star tables, in the order they are written, with their columns.
FACT_COLUMNS = ("tid", "pid", "cid", "ttc", "mcc", "date_key", "tdate", "amount")
STAR_TABLES: dict[str, tuple[str, ...]] = {
    "Fact": FACT_COLUMNS,
    "DimCustomers": ("pid", "pname", "age", "gender"),
    "DimDate": ("date_key", "date", "year", "quarter", "month", "month_name", "day"),
    "DimTransTypes": ("ttc", "trans_type"),
    "DimCards": ("cid", "cardno", "card_brand", "card_type"),
    "DimMerchants": ("mcc", "merchant_city"),
}

# Raw feed landing table: one row per physical line of a delivered file.
FEED_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("file_name", T.StringType()),
    ("line_no", T.IntegerType()),
    ("line", T.StringType()),
    ("received_at", T.TimestampNTZType()),
)
FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_FIELDS])

# Parsed feed records: source columns followed by the 13 typed fields.
FEED_RECORD_COLUMNS: tuple[str, ...] = ("file_name", "line_no", "received_at") + FLAT_COLUMNS

# Column types of the stored star tables, for reading text exports back.
STAR_DDL: dict[str, str] = {
    "Fact": "tid bigint, pid int, cid bigint, ttc int, mcc int, date_key int, tdate timestamp_ntz, amount double",
    "DimCustomers": "pid int, pname string, age int, gender string",
    "DimDate": "date_key int, date date, year int, quarter int, month int, month_name string, day int",
    "DimTransTypes": "ttc int, trans_type string",
    "DimCards": "cid bigint, cardno string, card_brand string, card_type string",
    "DimMerchants": "mcc int, merchant_city string",
}

# Column types of the seven exported reports.
REPORT_DDL: dict[str, str] = {
    "TotalByCity": "merchant_city string, TotalTransactionValue double",
    "TotalByYearGender": "year int, gender string, TotalTransactionValue double",
    "ByCardBrandType": "card_brand string, card_type string, NumTransactions bigint, TotalTransactionValue double",
    "Quarterly2019": "quarter int, trans_type string, TotalTransactionValue double",
    "CubeTransactions": "year int, card_brand string, gender string, NumTransactions bigint",
    "MonthlyTrends": "year int, month int, month_name string, NumTransactions bigint, "
                     "TotalTransactionValue double, AvgTransactionValue double",
    "CustomerValueDecile": "Decile int, NumCustomers bigint, TotalTransactions bigint, TotalTransactionValue double",
}
