"""The loan-holiday mart, with diagnostics for join fan-out and unmatched rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from bankmart.functions.dates import coalesce_end_date
from bankmart.operators import temporal
from bankmart.operators.duplicates import (
    find_duplicate_entities,
    deduplicate_by_key,
    count_rows_by_side,
)
from bankmart.operators.joins import skew_lookup_join, skew_many_to_many_join
from bankmart.operators.merge import union_with_label
from bankmart.operators.ordering import count_copies
from bankmart.operators.profiles import profile_keys
from bankmart.sources.scratch import materialize
from bankmart.tables import DEALS, HOLIDAYS, LOAN_MART, PRODUCTS, STAGED_PRODUCTS

VERSION_COLUMN = "effective_from_date"
DEAL_VERSION_KEY = ("deal_rk", VERSION_COLUMN)
PRODUCT_VERSION_KEY = ("product_rk", VERSION_COLUMN)


def deduplicate_deal_versions(deals: DataFrame) -> DataFrame:
    """Deduplicate by deal and version date, dropping rows where either is null."""
    return deduplicate_by_key(deals.dropna(subset=DEAL_VERSION_KEY), DEAL_VERSION_KEY)


def with_holidays(
    deals: DataFrame, holidays: DataFrame, how: str = "left"
) -> DataFrame:
    """Join deals to holidays on deal and version date. The output validity columns come from the holiday."""
    deal_versions = deals.withColumnRenamed(VERSION_COLUMN, "version_date").drop(
        "effective_to_date"
    )
    holiday_versions = holidays.dropna(subset=DEAL_VERSION_KEY).withColumn(
        "version_date", col(VERSION_COLUMN)
    )
    return skew_many_to_many_join(
        deal_versions, holiday_versions, ["deal_rk", "version_date"], how
    )


def with_products(
    deal_holidays: DataFrame, products: DataFrame, deals: DataFrame | None = None
) -> DataFrame:
    """Build mart rows by joining ``with_holidays`` output to products on product id, version date and exact name.

    If the source ``deals`` are provided, skewed product keys are detected there to avoid recomputing the first join.
    """
    join_keys = ["product_rk", "version_date", "deal_name"]
    product_versions = products.selectExpr(
        "product_rk",
        f"{VERSION_COLUMN} AS version_date",
        "product_name AS deal_name",
        "product_name",
    )
    key_source = (
        None
        if deals is None
        else deals.withColumnRenamed(VERSION_COLUMN, "version_date")
    )
    joined = skew_many_to_many_join(
        deal_holidays,
        product_versions.dropna(subset=join_keys),
        join_keys,
        key_source=key_source,
    )
    return joined.withColumnRenamed("deal_num", "deal_number").select(LOAN_MART.columns)


def build_loan_holiday_info(
    deals: DataFrame, holidays: DataFrame, products: DataFrame
) -> DataFrame:
    """Left join deals to their holidays and products. Duplicate join keys in any input multiply the output rows."""
    return with_products(with_holidays(deals, holidays), products, deals)


def count_mart_rows(
    deals: DataFrame, holidays: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the deal, version date and number of ``copies`` of the rows ``build_loan_holiday_info`` would produce.

    Multiplying per-key counts avoids generating the rows, so this stays cheap even with heavy join fan-out.
    """
    product_keys = (*PRODUCT_VERSION_KEY, "deal_name")
    lookups = {
        "holidays": (holidays, DEAL_VERSION_KEY),
        "products": (
            products.withColumnRenamed("product_name", "deal_name"),
            product_keys,
        ),
    }
    df = deals.select("deal_rk", *product_keys)
    for name, (table, join_keys) in lookups.items():
        counts = count_copies(table.select(*join_keys)).withColumnRenamed(
            "copies", name
        )
        df = skew_lookup_join(df, counts, join_keys, key_source=deals)
    return df.selectExpr(
        "deal_rk",
        f"IF(holidays IS NULL, NULL, {VERSION_COLUMN}) AS {VERSION_COLUMN}",
        "coalesce(holidays, 1) * coalesce(products, 1) AS copies",
    )


def duplicated_deals(mart: DataFrame) -> DataFrame:
    """Return all mart rows for deals with multiple rows for one holiday version, or multiple without a holiday."""
    return find_duplicate_entities(mart, "deal_rk", VERSION_COLUMN)


def find_join_fanout(
    deals: DataFrame, holidays: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the mart from these tables, drop its account column and apply ``duplicated_deals``."""
    return duplicated_deals(
        materialize(
            build_loan_holiday_info(deals, holidays, products).drop("account_rk")
        )
    )


def audit_mart(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Find deal versions that are duplicated in the stored mart or whose rows differ from the ``expected`` mart."""
    return (
        count_rows_by_side(stored=stored, expected=expected)
        .groupBy(*DEAL_VERSION_KEY)
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            F.sum("expected_rows").alias("expected_rows"),
            expr("sum(greatest(expected_rows - stored_rows, 0)) AS missing_rows"),
            expr("sum(greatest(stored_rows - expected_rows, 0)) AS surplus_rows"),
        )
        .withColumn("duplicated", expr("deal_rk IS NOT NULL AND stored_rows > 1"))
        .filter("duplicated OR missing_rows > 0 OR surplus_rows > 0")
    )


def reconcile_counts(counts: DataFrame, key: str) -> DataFrame:
    """Reconcile delivered and stored rows per version date, given their ``count_rows_by_side`` output."""
    measures = {
        "delivered_rows": "sum(delivered_rows)",
        "stored_rows": "sum(stored_rows)",
        "only_delivered": "count_if(stored_rows = 0)",
        "only_stored": "count_if(delivered_rows = 0)",
        "in_both": "count_if(delivered_rows > 0 AND stored_rows > 0)",
    }
    counts_by_key = counts.groupBy(VERSION_COLUMN, key).agg(
        *(expr(measure).alias(name) for name, measure in measures.items())
    )
    new_keys = expr(f"count_if({key} IS NOT NULL AND stored_rows = 0) AS new_keys")
    return counts_by_key.groupBy(VERSION_COLUMN).agg(
        *(F.sum(name).alias(name) for name in measures), new_keys
    )


def profile_versions(
    deals: DataFrame,
    holidays: DataFrame,
    products: DataFrame,
    staged_products: DataFrame,
    mart: DataFrame,
) -> DataFrame:
    """Count rows and distinct keys per version date in each loan table."""
    return union_with_label(
        "source_table",
        {
            DEALS.name: profile_keys(deals, "deal_rk", VERSION_COLUMN),
            HOLIDAYS.name: profile_keys(holidays, "deal_rk", VERSION_COLUMN),
            PRODUCTS.name: profile_keys(products, "product_rk", VERSION_COLUMN),
            STAGED_PRODUCTS.name: profile_keys(
                staged_products, "product_rk", VERSION_COLUMN
            ),
            LOAN_MART.name: profile_keys(mart, "deal_rk", VERSION_COLUMN, min_rows=2),
        },
    )


def compute_version_coverage(
    deals: DataFrame, holidays: DataFrame, products: DataFrame
) -> DataFrame:
    """Count deal rows per version date with a holiday match, and with a full, partial or missing product match."""
    renamed_products = products.withColumnRenamed("product_name", "deal_name")
    lookups = {
        "has_holiday": (holidays, DEAL_VERSION_KEY),
        "has_name": (renamed_products, (*PRODUCT_VERSION_KEY, "deal_name")),
        "has_version": (renamed_products, PRODUCT_VERSION_KEY),
        "has_product": (renamed_products, ("product_rk",)),
    }
    df = deals.select("deal_rk", "product_rk", "deal_name", VERSION_COLUMN)
    for flag, (table, join_keys) in lookups.items():
        df = skew_lookup_join(
            df,
            table.select(*join_keys).distinct().withColumn(flag, lit(True)),
            join_keys,
            key_source=deals,
        )
    return df.groupBy(VERSION_COLUMN).agg(
        count("*").alias("deal_rows"),
        count("has_holiday").alias("with_holiday"),
        count("has_name").alias("product_matched"),
        (count("has_version") - count("has_name")).alias("name_differs"),
        (count("has_product") - count("has_version")).alias("version_missing"),
        (count("*") - count("has_product")).alias("product_unknown"),
    )


def match_by_interval(
    deals: DataFrame, holidays: DataFrame, products: DataFrame
) -> DataFrame:
    """Join each holiday to the deal and product versions valid as of its version date, even if they started earlier.

    This recovers matches missed by the mart's equi-join on version date, and never duplicates a holiday row.
    """
    end_date = coalesce_end_date("effective_to_date")
    deal_spans = temporal.to_spans(
        deduplicate_deal_versions(deals),
        VERSION_COLUMN,
        end_date,
        "deal_rk",
        f"{VERSION_COLUMN} AS deal_from_date",
        "deal_sum",
        "product_rk",
    )
    product_spans = (
        temporal.to_spans(
            products.filter("product_rk IS NOT NULL"),
            VERSION_COLUMN,
            end_date,
            "product_rk",
            "product_name",
        )
        .groupBy("product_rk", "first_date", "last_date")
        .agg(
            col("first_date").alias("product_from_date"),
            F.min("product_name").alias("product_name"),
        )
    )
    product_timeline = temporal.build_timeline(
        product_spans, ["product_rk"], "product_name DESC NULLS FIRST"
    )
    df = holidays.select("deal_rk", "loan_holiday_type_cd", VERSION_COLUMN)
    df = temporal.lookup_as_of(
        df,
        temporal.build_timeline(deal_spans, ["deal_rk"]),
        ["deal_rk"],
        VERSION_COLUMN,
    )
    return temporal.lookup_as_of(df, product_timeline, ["product_rk"], VERSION_COLUMN)
