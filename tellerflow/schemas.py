"""Table shapes: feed and staging schemas, keys, relations and length limits.

Staging tables keep the feed's columns and types: ids and money are typed,
dates, timestamps and flags stay text until the warehouse build parses them.
Warehouse tables are fully typed; text columns carry a length limit that the
build enforces the way a ``varchar(n)`` column would.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
SHORT = T.ShortType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS_NTZ = T.TimestampNTZType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class FeedSpec:
    """One incoming feed: its source table, staging table, key and columns."""

    feed: str
    staging: str
    key: tuple[str, ...]
    columns: tuple[tuple[str, T.DataType], ...]
    # Columns a text feed (CSV) casts on load; the rest stay text.
    casts: tuple[str, ...] = field(default=())

    @property
    def schema(self) -> T.StructType:
        return struct(list(self.columns))

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    def cast_map(self) -> dict[str, T.DataType]:
        types = dict(self.columns)
        return {c: types[c] for c in self.casts}

    def text_cast_map(self) -> dict[str, T.DataType]:
        """Casts for a text (CSV) delivery: integers keep their type, and money is
        read as an unbounded numeric, decimal(38,18)."""
        out = {}
        for c, t in self.cast_map().items():
            out[c] = T.DecimalType(38, 18) if isinstance(t, T.DecimalType) else t
        return out


def _feed(feed, staging, key, cols, casts=None):
    cols = tuple(cols)
    if casts is None:
        casts = tuple(n for n, t in cols if not isinstance(t, T.StringType))
    return FeedSpec(feed, staging, tuple(key), cols, tuple(casts))


BRANCHES = _feed("branches", "stg_branches", ["branch_id"], [
    ("branch_id", LONG), ("branch_code", STRING), ("branch_name", STRING),
    ("city", STRING), ("province", STRING), ("region", STRING),
    ("branch_type", STRING), ("open_date", STRING), ("is_active", STRING),
])

CHANNELS = _feed("channels", "stg_channels", ["channel_id"], [
    ("channel_id", LONG), ("channel_code", STRING), ("channel_name", STRING),
    ("channel_category", STRING), ("is_digital", STRING), ("description", STRING),
])

CALENDAR = _feed("calendar_days", "stg_dim_date", ["date_id"], [
    ("date_id", INT), ("full_date", STRING), ("year", INT), ("quarter", INT),
    ("month", INT), ("month_name", STRING), ("week_of_year", INT),
    ("day_of_month", INT), ("day_of_week", INT), ("day_name", STRING),
    ("is_weekend", STRING), ("is_holiday", STRING),
])

CUSTOMERS = _feed("customers", "stg_customers", ["customer_id"], [
    ("customer_id", LONG), ("customer_code", STRING), ("full_name", STRING),
    ("gender", STRING), ("birth_date", STRING), ("email", STRING),
    ("phone", STRING), ("segment", STRING), ("job_segment", STRING),
    ("city", STRING), ("province", STRING), ("registration_date", STRING),
    ("branch_id", LONG), ("is_active", STRING), ("credit_score", INT),
    ("estimated_salary", dec(18, 2)),
])

ACCOUNTS = _feed("accounts", "stg_accounts", ["account_id"], [
    ("account_id", LONG), ("account_no", STRING), ("account_type", STRING),
    ("product_name", STRING), ("currency", STRING), ("open_date", STRING),
    ("close_date", STRING), ("status", STRING), ("interest_rate", dec(9, 3)),
    ("customer_id", LONG), ("branch_id", LONG),
])

TRANSACTIONS = _feed("transactions", "stg_transactions", ["transaction_id"], [
    ("transaction_id", LONG), ("transaction_code", STRING),
    ("account_id", LONG), ("customer_id", LONG), ("branch_id", LONG),
    ("channel_id", LONG), ("transaction_date", STRING),
    ("transaction_at", STRING), ("transaction_type", STRING),
    ("amount", dec(18, 3)), ("balance_before", dec(18, 3)),
    ("balance_after", dec(18, 3)), ("status", STRING), ("reference_no", STRING),
])

FRAUD_LABELS = _feed("fraud_labels", "stg_fraud_labels", ["transaction_id"], [
    ("transaction_id", LONG), ("transaction_code", STRING),
    ("is_fraud", STRING), ("fraud_type", STRING),
    ("fraud_score", dec(9, 5)), ("flagged_at", STRING),
])

TRANSACTION_UPDATES = _feed(
    "transaction_updates", "stg_transaction_updates",
    ["batch_no", "transaction_id"],
    [("batch_no", INT), ("transaction_id", LONG), ("status", STRING)],
)

CUSTOMER_DELIVERIES = _feed(
    "customer_deliveries", "stg_customer_deliveries", ["customer_id", "delivery_no"],
    [("delivery_no", INT), ("delivered_on", STRING), *CUSTOMERS.columns],
)

# The seven feeds of the nightly load, parents before children.
LOAD_FEEDS: tuple[FeedSpec, ...] = (
    BRANCHES, CHANNELS, CALENDAR, CUSTOMERS, ACCOUNTS, TRANSACTIONS, FRAUD_LABELS,
)
# Every raw feed, including the status corrections applied after the load.
ALL_FEEDS: tuple[FeedSpec, ...] = LOAD_FEEDS + (TRANSACTION_UPDATES,)
FEEDS_BY_NAME = {f.feed: f for f in ALL_FEEDS}


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: columns, key, text length limits and parents."""

    name: str
    key: str
    columns: tuple[tuple[str, T.DataType], ...]
    lengths: dict = field(default_factory=dict)
    # (column, parent table, parent key)
    parents: tuple[tuple[str, str, str], ...] = ()

    @property
    def schema(self) -> T.StructType:
        return struct(list(self.columns))

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]


DIM_BRANCHES = TableSpec("dim_branches", "branch_id", (
    ("branch_id", LONG), ("branch_code", STRING), ("branch_name", STRING),
    ("city", STRING), ("province", STRING), ("region", STRING),
    ("branch_type", STRING), ("open_date", DATE), ("is_active", BOOL),
    ("branch_age_years", SHORT),
), {"branch_code": 20, "branch_name": 100, "city": 50, "province": 50,
    "region": 50, "branch_type": 10})

DIM_CHANNELS = TableSpec("dim_channels", "channel_id", (
    ("channel_id", LONG), ("channel_code", STRING), ("channel_name", STRING),
    ("channel_category", STRING), ("is_digital", BOOL), ("description", STRING),
), {"channel_code": 20, "channel_name": 50, "channel_category": 20,
    "description": 200})

DIM_DATE = TableSpec("dim_date", "date_id", (
    ("date_id", INT), ("full_date", DATE), ("year", INT), ("quarter", INT),
    ("month", INT), ("month_name", STRING), ("week_of_year", INT),
    ("day_of_month", INT), ("day_of_week", INT), ("day_name", STRING),
    ("is_weekend", BOOL), ("is_holiday", BOOL), ("is_business_day", BOOL),
    ("month_year_label", STRING),
), {"month_name": 20, "day_name": 20, "month_year_label": 10})

DIM_CUSTOMERS = TableSpec("dim_customers", "customer_id", (
    ("customer_id", LONG), ("customer_code", STRING), ("full_name", STRING),
    ("gender", STRING), ("birth_date", DATE), ("email", STRING),
    ("phone", STRING), ("segment", STRING), ("job_segment", STRING),
    ("city", STRING), ("province", STRING), ("registration_date", DATE),
    ("branch_id", LONG), ("is_active", BOOL), ("credit_score", INT),
    ("estimated_salary", dec(15, 2)), ("age", SHORT),
    ("credit_score_segment", STRING), ("salary_segment", STRING),
), {"customer_code": 20, "full_name": 100, "gender": 1, "email": 100,
    "phone": 20, "segment": 20, "job_segment": 50, "city": 50,
    "province": 50, "credit_score_segment": 20, "salary_segment": 20},
    (("branch_id", "dim_branches", "branch_id"),))

DIM_ACCOUNTS = TableSpec("dim_accounts", "account_id", (
    ("account_id", LONG), ("account_no", STRING), ("account_type", STRING),
    ("product_name", STRING), ("currency", STRING), ("open_date", DATE),
    ("close_date", DATE), ("status", STRING), ("interest_rate", dec(5, 2)),
    ("customer_id", LONG), ("branch_id", LONG), ("is_closed", BOOL),
    ("account_age_years", SHORT), ("tenure_segment", STRING),
), {"account_no": 20, "account_type": 20, "product_name": 50, "currency": 5,
    "status": 10, "tenure_segment": 20},
    (("customer_id", "dim_customers", "customer_id"),
     ("branch_id", "dim_branches", "branch_id")))

FACT_TRANSACTION = TableSpec("fact_transaction", "transaction_id", (
    ("transaction_id", LONG), ("transaction_code", STRING),
    ("account_id", LONG), ("customer_id", LONG), ("branch_id", LONG),
    ("channel_id", LONG), ("date_id", INT), ("transaction_at", TS_NTZ),
    ("transaction_type", STRING), ("amount", dec(15, 2)),
    ("balance_before", dec(15, 2)), ("balance_after", dec(15, 2)),
    ("status", STRING), ("reference_no", STRING), ("is_fraud", BOOL),
    ("fraud_type", STRING), ("fraud_score", dec(6, 4)),
    ("transaction_hour", SHORT), ("is_weekend_transaction", BOOL),
    ("amount_segment", STRING), ("is_success", BOOL),
), {"transaction_code": 20, "transaction_type": 20, "status": 10,
    "reference_no": 30, "fraud_type": 30, "amount_segment": 20},
    (("account_id", "dim_accounts", "account_id"),
     ("customer_id", "dim_customers", "customer_id"),
     ("branch_id", "dim_branches", "branch_id"),
     ("channel_id", "dim_channels", "channel_id"),
     ("date_id", "dim_date", "date_id")))

WAREHOUSE_TABLES: tuple[TableSpec, ...] = (
    DIM_BRANCHES, DIM_CHANNELS, DIM_DATE, DIM_CUSTOMERS, DIM_ACCOUNTS,
    FACT_TRANSACTION,
)
TABLES_BY_NAME = {t.name: t for t in WAREHOUSE_TABLES}

# Relations between the raw feeds checked before staging:
# (child feed, child column, parent feed, parent column).
FEED_RELATIONS: tuple[tuple[str, str, str, str], ...] = (
    ("customers", "branch_id", "branches", "branch_id"),
    ("accounts", "branch_id", "branches", "branch_id"),
    ("transactions", "branch_id", "branches", "branch_id"),
    ("accounts", "customer_id", "customers", "customer_id"),
    ("transactions", "customer_id", "customers", "customer_id"),
    ("transactions", "account_id", "accounts", "account_id"),
    ("transactions", "channel_id", "channels", "channel_id"),
    ("transactions", "transaction_date", "calendar_days", "full_date"),
    ("fraud_labels", "transaction_id", "transactions", "transaction_id"),
    ("transaction_updates", "transaction_id", "transactions", "transaction_id"),
)
