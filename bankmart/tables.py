"""Warehouse table definitions: columns, keys, constraints, partitioning and file formats.

The layers are ``ds`` (ledger detail), ``rd`` (loan sources), ``dm`` (marts) and ``logs``. Column names
are those of the bank's source systems: ``_rk`` marks a surrogate key, ``debet`` is debit and
``reduced_cource`` is the exchange rate in roubles per unit.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from bankmart.functions.money import MONEY, RATE

DATE = DateType()
ID = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()


class ColumnBinding(Enum):
    """How CSV fields are mapped to table columns."""

    NAME = "by header name, in any case"
    EXACT_NAME = "by exact header name"
    POSITION = "by position, ignoring the header"


@dataclass(frozen=True)
class FileFormat:
    """The CSV dialect of a table's source files.

    When columns are mapped by name, an empty field or a null token is read as null, quoted or not. When mapped
    by position, only an unquoted empty field is null. ``drop_repeats`` deduplicates lines with identical text.
    """

    separator: str
    binding: ColumnBinding
    drop_repeats: bool = False


@dataclass(frozen=True)
class Field:
    """A column and its constraints. ``check`` is an SQL comparison that non-null values must pass."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    check: str | None = None


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    ``bucket_by`` lists the columns used to hash-bucket each partition if the warehouse has multiple buckets.
    """

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    file_format: FileFormat | None = None
    bucket_by: tuple[str, ...] = ()

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def has_rules(self) -> bool:
        return bool(self.key) or any(
            field.required or field.max_length or field.check for field in self.fields
        )

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


LEDGER_FILE = FileFormat(";", ColumnBinding.NAME, drop_repeats=True)

ACCOUNTS = Table(
    "ds",
    "md_account_d",
    (
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE, required=True),
        Field("account_rk", ID, required=True),
        Field("account_number", TEXT, required=True, max_length=20),
        Field("char_type", TEXT, required=True, max_length=1),
        Field("currency_rk", ID, required=True),
        Field("currency_code", TEXT, required=True, max_length=3),
    ),
    key=("data_actual_date", "account_rk"),
    file_format=LEDGER_FILE,
    bucket_by=("account_rk",),
)

CURRENCIES = Table(
    "ds",
    "md_currency_d",
    (
        Field("currency_rk", ID, required=True),
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE),
        Field("currency_code", TEXT, max_length=3),
        Field("code_iso_char", TEXT, max_length=3),
    ),
    key=("currency_rk", "data_actual_date"),
    file_format=LEDGER_FILE,
)

RATES = Table(
    "ds",
    "md_exchange_rate_d",
    (
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE),
        Field("currency_rk", ID, required=True),
        Field("reduced_cource", RATE, check="> 0"),
        Field("code_iso_num", TEXT, max_length=3),
    ),
    key=("data_actual_date", "currency_rk"),
    file_format=LEDGER_FILE,
)

CHART = Table(
    "ds",
    "md_ledger_account_s",
    (
        Field("chapter", TEXT, max_length=1),
        Field("chapter_name", TEXT, max_length=16),
        Field("section_number", INT),
        Field("section_name", TEXT, max_length=22),
        Field("subsection_name", TEXT, max_length=21),
        Field("ledger1_account", INT),
        Field("ledger1_account_name", TEXT, max_length=47),
        Field("ledger_account", ID, required=True),
        Field("ledger_account_name", TEXT, max_length=153),
        Field("characteristic", TEXT, max_length=1),
        Field("is_resident", INT),
        Field("is_reserve", INT),
        Field("is_reserved", INT),
        Field("is_loan", INT),
        Field("is_reserved_assets", INT),
        Field("is_overdue", INT),
        Field("is_interest", INT),
        Field("pair_account", TEXT, max_length=5),
        Field("start_date", DATE, required=True),
        Field("end_date", DATE),
        Field("is_rub_only", INT),
        Field("min_term", TEXT, max_length=1),
        Field("min_term_measure", TEXT, max_length=1),
        Field("max_term", TEXT, max_length=1),
        Field("max_term_measure", TEXT, max_length=1),
        Field("ledger_acc_full_name_translit", TEXT, max_length=1),
        Field("is_revaluation", TEXT, max_length=1),
        Field("is_correct", TEXT, max_length=1),
    ),
    key=("ledger_account", "start_date"),
    file_format=LEDGER_FILE,
)

SNAPSHOTS = Table(
    "ds",
    "ft_balance_f",
    (
        Field("on_date", DATE, required=True),
        Field("account_rk", ID, required=True),
        Field("currency_rk", ID),
        Field("balance_out", MONEY, check=">= 0"),
    ),
    key=("on_date", "account_rk"),
    partition_by=("on_date",),
    file_format=LEDGER_FILE,
)

# Posting files have no arrival time, so received_at is null in rows that were loaded from them.
POSTING_EXTRACT = Table(
    "ds",
    "ft_posting_f",
    (
        Field("oper_date", DATE, required=True),
        Field("credit_account_rk", ID, required=True),
        Field("debet_account_rk", ID, required=True),
        Field("credit_amount", MONEY, check=">= 0"),
        Field("debet_amount", MONEY, check=">= 0"),
    ),
    partition_by=("oper_date",),
    file_format=LEDGER_FILE,
)
POSTINGS = replace(
    POSTING_EXTRACT, fields=(*POSTING_EXTRACT.fields, Field("received_at", TIME))
)

DEALS = Table(
    "rd",
    "deal_info",
    (
        Field("deal_rk", ID),
        Field("deal_num", TEXT),
        Field("deal_name", TEXT),
        Field("deal_sum", MONEY),
        Field("account_rk", ID),
        Field("client_rk", ID),
        Field("agreement_rk", ID),
        Field("deal_start_date", DATE),
        Field("department_rk", ID),
        Field("product_rk", ID),
        Field("deal_type_cd", TEXT),
        Field("effective_from_date", DATE),
        Field("effective_to_date", DATE),
    ),
    file_format=FileFormat(",", ColumnBinding.POSITION),
)

HOLIDAYS = Table(
    "rd",
    "loan_holiday",
    (
        Field("deal_rk", ID),
        Field("loan_holiday_type_cd", TEXT),
        Field("loan_holiday_start_date", DATE),
        Field("loan_holiday_finish_date", DATE),
        Field("loan_holiday_fact_finish_date", DATE),
        Field("loan_holiday_finish_flg", BooleanType()),
        Field("loan_holiday_last_possible_date", DATE),
        Field("effective_from_date", DATE),
        Field("effective_to_date", DATE),
    ),
)

PRODUCTS = Table(
    "rd",
    "product",
    (
        Field("product_rk", ID),
        Field("product_name", TEXT),
        Field("effective_from_date", DATE),
        Field("effective_to_date", DATE),
    ),
    file_format=FileFormat(",", ColumnBinding.EXACT_NAME),
)
STAGED_PRODUCTS = replace(PRODUCTS, name="product_v2")

TURNOVER = Table(
    "dm",
    "dm_account_turnover_f",
    (
        Field("on_date", DATE, required=True),
        Field("account_rk", ID, required=True),
        Field("credit_amount", MONEY),
        Field("credit_amount_rub", MONEY),
        Field("debet_amount", MONEY),
        Field("debet_amount_rub", MONEY),
    ),
    key=("on_date", "account_rk"),
    partition_by=("on_date",),
    bucket_by=("account_rk",),
)

BALANCES = Table(
    "dm",
    "dm_account_balance_f",
    (
        Field("on_date", DATE, required=True),
        Field("account_rk", ID, required=True),
        Field("balance_out", MONEY),
        Field("balance_out_rub", MONEY),
    ),
    key=("on_date", "account_rk"),
    partition_by=("on_date",),
)

F101_MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
F101_SPLITS = ("rub", "val", "total")
F101 = Table(
    "dm",
    "dm_f101_round_f",
    (
        Field("from_date", DATE, required=True),
        Field("to_date", DATE, required=True),
        Field("chapter", TEXT, max_length=1),
        Field("ledger_account", TEXT, required=True, max_length=5),
        Field("characteristic", TEXT, max_length=1),
        *(
            Field(f"{measure}_{split}", MONEY)
            for measure in F101_MEASURES
            for split in F101_SPLITS
        ),
    ),
    key=("from_date", "to_date", "ledger_account"),
    partition_by=("from_date", "to_date"),
    file_format=FileFormat(";", ColumnBinding.POSITION),
)
F101_COPY = replace(F101, name="dm_f101_round_f_v2")

LOAN_MART = Table(
    "dm",
    "loan_holiday_info",
    (
        Field("deal_rk", ID),
        Field("effective_from_date", DATE),
        Field("effective_to_date", DATE),
        Field("agreement_rk", ID),
        Field("account_rk", ID),
        Field("client_rk", ID),
        Field("department_rk", ID),
        Field("product_rk", ID),
        Field("product_name", TEXT),
        Field("deal_type_cd", TEXT),
        Field("deal_start_date", DATE),
        Field("deal_name", TEXT),
        Field("deal_number", TEXT),
        Field("deal_sum", MONEY),
        Field("loan_holiday_type_cd", TEXT),
        Field("loan_holiday_start_date", DATE),
        Field("loan_holiday_finish_date", DATE),
        Field("loan_holiday_fact_finish_date", DATE),
        Field("loan_holiday_finish_flg", BooleanType()),
        Field("loan_holiday_last_possible_date", DATE),
    ),
)

AUDIT_LOG = Table(
    "logs",
    "data_logs",
    (
        Field("id", ID, required=True),
        Field("datetime", TIME, required=True),
        Field("event", TEXT, required=True),
        Field("object_name", TEXT, required=True),
        Field("schema_name", TEXT, required=True),
        Field("status", TEXT, required=True),
        Field("value", TEXT),
    ),
    key=("id",),
)

# Posting dates changed by full refreshes. Loaded postings have no arrival time to use for change detection.
RELOADS = Table(
    "logs",
    "posting_reloads",
    (
        Field("oper_date", DATE),
        *(
            Field(name, ID)
            for name in (
                "old_rows",
                "new_rows",
                "added_rows",
                "removed_rows",
                "changed_accounts",
            )
        ),
        Field("reloaded_at", TIME),
    ),
)

# Landing table for raw CSV files, one row per record. A file's lowest line_no is its header.
DELIVERY = Table(
    "landing",
    "extract_line",
    (
        Field("file_no", ID, required=True),
        Field("target_table", TEXT, required=True),
        Field("line_no", ID, required=True),
        Field("line_text", TEXT, required=True),
    ),
    key=("file_no", "target_table", "line_no"),
)

KEYED_LEDGER_TABLES = (ACCOUNTS, CURRENCIES, RATES, CHART, SNAPSHOTS)
LEDGER_EXTRACTS = (*KEYED_LEDGER_TABLES, POSTING_EXTRACT)
ALL_EXTRACTS = (*LEDGER_EXTRACTS, DEALS, PRODUCTS, F101)

# Tables that hold externally sourced data, as opposed to those derived by jobs.
SOURCE_TABLES = (*KEYED_LEDGER_TABLES, POSTINGS, DEALS, HOLIDAYS, PRODUCTS, AUDIT_LOG)
EXPORTED_TABLES = (*SOURCE_TABLES, STAGED_PRODUCTS, DELIVERY)
ALL_TABLES = (
    *SOURCE_TABLES,
    STAGED_PRODUCTS,
    TURNOVER,
    BALANCES,
    F101,
    F101_COPY,
    LOAN_MART,
)

# The entity key, valid-from and valid-to columns of each versioned dimension.
VERSIONED_DIMENSIONS = {
    ACCOUNTS: ("account_rk", "data_actual_date", "data_actual_end_date"),
    CURRENCIES: ("currency_rk", "data_actual_date", "data_actual_end_date"),
    RATES: ("currency_rk", "data_actual_date", "data_actual_end_date"),
    CHART: ("ledger_account", "start_date", "end_date"),
}

# (child table, foreign key columns, parent table, parent key). Not enforced on load, so orphan rows are allowed.
FOREIGN_KEYS = (
    (POSTINGS, ["credit_account_rk", "debet_account_rk"], ACCOUNTS, "account_rk"),
    (SNAPSHOTS, ["account_rk"], ACCOUNTS, "account_rk"),
    (ACCOUNTS, ["currency_rk"], CURRENCIES, "currency_rk"),
    (SNAPSHOTS, ["currency_rk"], CURRENCIES, "currency_rk"),
    (RATES, ["currency_rk"], CURRENCIES, "currency_rk"),
    (HOLIDAYS, ["deal_rk"], DEALS, "deal_rk"),
    (DEALS, ["product_rk"], PRODUCTS, "product_rk"),
)
