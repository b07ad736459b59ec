"""DuckDB reference SQL for the loan queries."""

from __future__ import annotations

from bankmart.queries.loads_sql import (
    APPENDED_DEALS,
    APPENDED_PRODUCTS,
    CHECKED_FILES,
    DELIVERED_PRODUCTS,
    valid_rows_sql,
)
from bankmart.tables import DEALS, HOLIDAYS, LOAN_MART, PRODUCTS, Table


def connected_components_sql(edges: str) -> str:
    """Return SQL that labels each node of symmetric ``edges(a, b)`` with the smallest node in its component."""
    return f"""(
        WITH RECURSIVE labels(node, component) USING KEY (node) AS (
            SELECT DISTINCT a, a FROM {edges}
            UNION ALL
            SELECT b, min(changed.component) FROM labels changed JOIN {edges} ON a = changed.node
            JOIN recurring.labels known ON known.node = b WHERE changed.component < known.component GROUP BY b
        ) SELECT * FROM labels)"""


def _duplicate_rows_sql(rows: str, key: str) -> str:
    return f"""
        SELECT * EXCLUDE (same_version) FROM (
            SELECT *, count({key}) OVER (PARTITION BY {key}, effective_from_date) AS same_version FROM {rows}
        ) QUALIFY max(same_version) OVER (PARTITION BY {key}) > 1"""


def _key_profile_sql(
    name: str, key: str, rows: str | None = None, min_rows: int = 1
) -> str:
    return f"""
        SELECT '{name}' AS source_table, effective_from_date, count(*) AS row_count, count(DISTINCT {key}) AS key_count
        FROM {rows or name} GROUP BY 2 HAVING count(*) >= {min_rows}"""


def _reconciliation_sql(table: Table, key: str) -> str:
    select_keys = f"SELECT effective_from_date, {key} FROM"
    metric_queries = {
        "delivered_rows": "FROM sent",
        "stored_rows": f"FROM {table.name}",
        "only_delivered": f"FROM sent EXCEPT FROM {table.name}",
        "only_stored": f"FROM {table.name} EXCEPT FROM sent",
        "in_both": f"FROM sent INTERSECT FROM {table.name}",
        "new_keys": f"{select_keys} sent WHERE {key} IS NOT NULL EXCEPT {select_keys} {table.name}",
    }
    labeled_union = " UNION ALL ".join(
        f"SELECT effective_from_date, '{metric}' AS mark FROM ({query})"
        for metric, query in metric_queries.items()
    )
    return f"""(
        WITH sent AS MATERIALIZED ({valid_rows_sql(table)})
        SELECT '{table.name}' AS target_table, effective_from_date,
            {", ".join(f"count(*) FILTER (mark = '{metric}') AS {metric}" for metric in metric_queries)}
        FROM ({labeled_union}) GROUP BY 2)"""


_TERMS = DEALS.columns[1:-2]
_HOLIDAY_END = "coalesce(loan_holiday_fact_finish_date, loan_holiday_finish_date)"

APPEND_DEALS = f"WITH {CHECKED_FILES} {APPENDED_DEALS}"
APPEND_PRODUCT_VERSIONS = f"WITH {CHECKED_FILES} {APPENDED_PRODUCTS}"
DEDUP_PRODUCTS = "SELECT DISTINCT * FROM product"
DEDUP_DEAL_VERSIONS = f"""
SELECT DISTINCT ON (deal_rk, effective_from_date) * FROM deal_info ORDER BY {", ".join(_TERMS)}, effective_to_date
"""

LOAN_HOLIDAY_MART = f"""
SELECT {", ".join(LOAN_MART.columns)} FROM (
    SELECT deal.* EXCLUDE (effective_from_date, effective_to_date), deal_num AS deal_number,
        holiday.* EXCLUDE (deal_rk), product_name
    FROM deal_info deal
    LEFT JOIN loan_holiday holiday
        ON holiday.deal_rk = deal.deal_rk AND holiday.effective_from_date = deal.effective_from_date
    LEFT JOIN product
        ON product.product_rk = deal.product_rk AND product.effective_from_date = deal.effective_from_date
            AND product_name = deal_name)
"""

LOAN_MART_REPAIR = f"""
WITH {CHECKED_FILES}, deal_info AS ({APPENDED_DEALS}), product AS (SELECT DISTINCT * FROM ({APPENDED_PRODUCTS}))
{LOAN_HOLIDAY_MART}
"""

STORED_LOAN_MART_AUDIT = f"""
WITH held AS MATERIALIZED ({LOAN_HOLIDAY_MART}), expected AS MATERIALIZED ({LOAN_MART_REPAIR})
SELECT deal_rk, effective_from_date,
    count(*) FILTER (mark = 'stored') AS stored_rows, count(*) FILTER (mark = 'expected') AS expected_rows,
    count(*) FILTER (mark = 'missing') AS missing_rows, count(*) FILTER (mark = 'surplus') AS surplus_rows,
    deal_rk IS NOT NULL AND stored_rows > 1 AS duplicated
FROM (
    SELECT *, 'stored' AS mark FROM held UNION ALL SELECT *, 'expected' FROM expected
    UNION ALL SELECT *, 'missing' FROM (FROM expected EXCEPT ALL FROM held)
    UNION ALL SELECT *, 'surplus' FROM (FROM held EXCEPT ALL FROM expected)
) GROUP BY 1, 2 HAVING duplicated OR missing_rows + surplus_rows > 0
"""

LOAN_DELIVERY_RECONCILIATION = f"""
WITH {CHECKED_FILES} {_reconciliation_sql(DEALS, "deal_rk")} UNION ALL {_reconciliation_sql(PRODUCTS, "product_rk")}
"""

LOAN_MART_FANOUT_CHECK = _duplicate_rows_sql(
    f"(SELECT * EXCLUDE (account_rk) FROM ({LOAN_HOLIDAY_MART}))", "deal_rk"
)
DUPLICATE_MART_ROWS = _duplicate_rows_sql(f"({LOAN_HOLIDAY_MART})", "deal_rk")
DUPLICATE_DEAL_ROWS = _duplicate_rows_sql("deal_info", "deal_rk")
DUPLICATE_HOLIDAY_ROWS = _duplicate_rows_sql("loan_holiday", "deal_rk")
DUPLICATE_PRODUCT_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS source_table, * FROM ({_duplicate_rows_sql(name, 'product_rk')})"
    for name in ("product", "product_v2")
)

LOAN_KEY_PROFILE = " UNION ALL ".join(
    [
        _key_profile_sql("deal_info", "deal_rk"),
        _key_profile_sql("loan_holiday", "deal_rk"),
        _key_profile_sql("product", "product_rk"),
        _key_profile_sql("product_v2", "product_rk"),
        _key_profile_sql(
            "loan_holiday_info", "deal_rk", f"({LOAN_HOLIDAY_MART})", min_rows=2
        ),
    ]
)

LOAN_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS source_table, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
        (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM {table.name} GROUP BY {name})) AS top_count
    FROM {table.name}"""
    for table in (DEALS, HOLIDAYS, PRODUCTS)
    for name in table.columns
)

PRODUCT_SNAPSHOT_DIFF = """
WITH staged AS (SELECT * FROM product_v2 WHERE effective_from_date = '2023-03-15')
(SELECT * FROM staged UNION SELECT * FROM product) EXCEPT (SELECT * FROM staged INTERSECT SELECT * FROM product)
"""

PRODUCT_KEYED_DIFF = """
WITH differing AS (
    SELECT DISTINCT product_rk, effective_from_date
    FROM ((FROM product UNION FROM product_v2) EXCEPT (FROM product INTERSECT FROM product_v2))
),
counted AS (
    SELECT *,
        (SELECT count(*) FROM product p WHERE p.product_rk IS NOT DISTINCT FROM d.product_rk
            AND p.effective_from_date IS NOT DISTINCT FROM d.effective_from_date) AS stored_rows,
        (SELECT count(*) FROM product_v2 p WHERE p.product_rk IS NOT DISTINCT FROM d.product_rk
            AND p.effective_from_date IS NOT DISTINCT FROM d.effective_from_date) AS staged_rows
    FROM differing d
)
SELECT product_rk, effective_from_date,
    CASE 0 WHEN stored_rows THEN 'added' WHEN staged_rows THEN 'removed' ELSE 'changed' END AS change,
    stored_rows, staged_rows
FROM counted
"""

PRODUCT_DELIVERY_PREVIEW = f"WITH {CHECKED_FILES}, product_v2 AS ({DELIVERED_PRODUCTS}) FROM ({PRODUCT_KEYED_DIFF})"

LOAN_VERSION_COVERAGE = """
WITH graded AS (
    SELECT effective_from_date,
        EXISTS (FROM loan_holiday h WHERE h.deal_rk = d.deal_rk AND h.effective_from_date = d.effective_from_date)
            AS paused,
        (SELECT max(CASE WHEN p.effective_from_date = d.effective_from_date
                         THEN CASE WHEN product_name = deal_name THEN 3 ELSE 2 END ELSE 1 END)
         FROM product p WHERE p.product_rk = d.product_rk) AS closeness
    FROM deal_info d
)
SELECT effective_from_date, count(*) AS deal_rows, count(*) FILTER (paused) AS with_holiday,
    count(*) FILTER (closeness = 3) AS product_matched, count(*) FILTER (closeness = 2) AS name_differs,
    count(*) FILTER (closeness = 1) AS version_missing, count(*) FILTER (closeness IS NULL) AS product_unknown
FROM graded GROUP BY 1
"""

HOLIDAY_INTERVAL_MATCH = f"""
WITH versions AS ({DEDUP_DEAL_VERSIONS}),
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM loan_holiday)
SELECT h.deal_rk, loan_holiday_type_cd, h.effective_from_date, d.effective_from_date AS deal_from_date, deal_sum,
    d.product_rk, p.effective_from_date AS product_from_date, product_name
FROM numbered h
LEFT JOIN versions d ON d.deal_rk = h.deal_rk
    AND h.effective_from_date BETWEEN d.effective_from_date AND coalesce(d.effective_to_date, DATE '9999-12-31')
LEFT JOIN product p ON p.product_rk = d.product_rk
    AND h.effective_from_date BETWEEN p.effective_from_date AND coalesce(p.effective_to_date, DATE '9999-12-31')
QUALIFY row_number() OVER (PARTITION BY n ORDER BY deal_from_date DESC, product_from_date DESC, product_name) = 1
"""

_CHANGED = ", ".join(
    f"CASE WHEN now.{name} IS DISTINCT FROM earlier.{name} THEN '{name}' END"
    for name in _TERMS
)

DEAL_CHANGE_HISTORY = f"""
WITH versions AS ({DEDUP_DEAL_VERSIONS})
SELECT now.deal_rk, now.effective_from_date, earlier.effective_from_date AS previous_from_date,
    concat_ws(',', {_CHANGED}) AS changed_columns, (now.deal_sum - earlier.deal_sum)::DECIMAL(38,8) AS sum_change
FROM versions now ASOF JOIN versions earlier
    ON now.deal_rk = earlier.deal_rk AND now.effective_from_date > earlier.effective_from_date
WHERE changed_columns <> ''
"""

LOAN_BOOK_MONTH_ENDS = f"""
WITH month_ends AS (SELECT last_day(make_date(2023, month, 1)) AS on_date FROM range(1, 13) months(month)),
book AS (
    SELECT DISTINCT ON (on_date, deal_rk) * FROM month_ends JOIN ({DEDUP_DEAL_VERSIONS})
        ON on_date BETWEEN effective_from_date AND coalesce(effective_to_date, DATE '9999-12-31')
    WHERE deal_rk IS NOT NULL ORDER BY effective_from_date DESC
),
marked AS (
    SELECT *, EXISTS (
        FROM loan_holiday h WHERE h.deal_rk = b.deal_rk AND on_date BETWEEN loan_holiday_start_date AND {_HOLIDAY_END}
    ) AS paused FROM book b
)
SELECT on_date, department_rk, deal_type_cd, count(*) AS deals, coalesce(sum(deal_sum), 0) AS deal_sum,
    count(*) FILTER (paused) AS holiday_deals, coalesce(sum(deal_sum) FILTER (paused), 0) AS holiday_sum
FROM marked GROUP BY ALL
"""

DEAL_HOLIDAY_SPELLS = f"""
WITH intervals AS (
    SELECT DISTINCT deal_rk, loan_holiday_start_date AS starts, {_HOLIDAY_END} AS ends
    FROM loan_holiday WHERE deal_rk IS NOT NULL AND starts <= ends
),
covered AS (SELECT DISTINCT deal_rk, unnest(generate_series(starts, ends, INTERVAL 1 DAY))::DATE AS day FROM intervals),
spells AS (
    SELECT deal_rk, min(day) AS first_date, max(day) AS last_date, count(*)::INT AS days, max(n) AS days_so_far
    FROM (SELECT *, row_number() OVER (PARTITION BY deal_rk ORDER BY day) AS n FROM covered)
    GROUP BY deal_rk, day - n::INT
)
SELECT deal_rk, first_date, last_date, days,
    (SELECT count(*) FROM intervals i WHERE i.deal_rk = s.deal_rk AND starts BETWEEN first_date AND last_date)
        AS holidays,
    days_so_far
FROM spells s
"""

HOLIDAY_DATE_VIOLATIONS = """
WITH tested AS (
    SELECT deal_rk, effective_from_date, loan_holiday_start_date IS NULL AS no_start,
        loan_holiday_finish_date < loan_holiday_start_date AS finish_before_start,
        loan_holiday_fact_finish_date < loan_holiday_start_date AS fact_before_start,
        loan_holiday_finish_date > loan_holiday_last_possible_date AS finish_after_limit,
        loan_holiday_fact_finish_date > loan_holiday_last_possible_date AS fact_after_limit
    FROM loan_holiday
)
SELECT deal_rk, effective_from_date, rule, count(*) AS row_count
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (deal_rk, effective_from_date)) INTO NAME rule VALUE broken)
WHERE broken GROUP BY ALL
"""

CONNECTED_BORROWER_GROUPS = f"""
WITH chained AS (
    SELECT client_rk AS a, lag(client_rk, 1, client_rk) OVER (PARTITION BY agreement_rk ORDER BY client_rk) AS b
    FROM deal_info WHERE client_rk IS NOT NULL AND agreement_rk IS NOT NULL
),
links AS MATERIALIZED (
    SELECT a, b FROM chained UNION SELECT b, a FROM chained
    UNION SELECT client_rk, client_rk FROM deal_info WHERE client_rk IS NOT NULL
),
newest AS (
    SELECT DISTINCT ON (deal_rk) * FROM ({DEDUP_DEAL_VERSIONS})
    WHERE deal_rk IS NOT NULL ORDER BY effective_from_date DESC NULLS LAST
)
SELECT node AS client_rk, component AS group_rk, count(*) OVER whole AS group_clients,
    coalesce(sum(owed) OVER whole, 0) AS group_sum
FROM {connected_components_sql("links")}
LEFT JOIN (SELECT client_rk AS node, sum(deal_sum) AS owed FROM newest GROUP BY 1) USING (node)
WINDOW whole AS (PARTITION BY component)
"""
