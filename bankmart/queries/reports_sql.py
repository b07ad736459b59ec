"""DuckDB SQL equivalents of the Form 101 queries."""

from __future__ import annotations

from bankmart import tables
from bankmart.queries.loads_sql import CHECKED_FILES, LOADED_POSTINGS, upsert_sql
from bankmart.queries.marts_sql import mart_ctes_sql, version_value_sql


def _entries_sql(
    measure: str, mart: str, amount_col: str, match: str, as_of_col: str
) -> str:
    return f"""
        SELECT from_date, to_date, on_date, '{measure}' AS measure, {amount_col} AS amount,
            {version_value_sql("left(account_number, 5)", "m.account_rk", as_of_col)} AS ledger_account,
            {version_value_sql("currency_code IN ('643', '810')", "m.account_rk", as_of_col)} AS is_rouble
        FROM periods JOIN {mart} m ON {match}"""


def _amount(measure: str, split: str) -> str:
    currency_filter = {"rub": "is_rouble", "val": "NOT is_rouble", "total": "true"}[
        split
    ]
    sum_expr = f"sum(CASE WHEN {currency_filter} THEN amount ELSE 0 END) FILTER (measure = '{measure}')"
    default = "0" if measure.startswith("turn") else "NULL"
    return f"coalesce({sum_expr}, {default})::DECIMAL(23,8) AS {measure}_{split}"


def _report_ctes_sql(end_date: str, *report_dates: str, same_day: bool = False) -> str:
    """Build a WITH clause ending in ``entries`` (mart amounts with their ledger account), ``chart`` and ``report``."""
    in_period = "on_date BETWEEN from_date AND to_date"
    return f"""
    WITH RECURSIVE {mart_ctes_sql(end_date, same_day)},
    periods AS (
        SELECT (day - INTERVAL 1 MONTH)::DATE AS from_date, day - 1 AS to_date
        FROM (SELECT unnest({list(report_dates)})::DATE AS day)
    ),
    entries AS MATERIALIZED (
        SELECT * FROM (
            {_entries_sql("balance_in", "balances", "balance_out_rub", "on_date = from_date - 1", "from_date")}
            UNION ALL {_entries_sql("turn_deb", "turnover", "debet_amount_rub", in_period, "on_date")}
            UNION ALL {_entries_sql("turn_cre", "turnover", "credit_amount_rub", in_period, "on_date")}
            UNION ALL {_entries_sql("balance_out", "balances", "balance_out_rub", "on_date = to_date", "to_date")}
        ) WHERE ledger_account IS NOT NULL
    ),
    chart AS (
        SELECT DISTINCT ON (ledger_account) * REPLACE (ledger_account::VARCHAR AS ledger_account)
        FROM md_ledger_account_s ORDER BY start_date DESC
    ),
    report AS MATERIALIZED (
        SELECT from_date, to_date, chapter, ledger_account, characteristic,
            {", ".join(_amount(measure, split) for measure in tables.F101_MEASURES for split in tables.F101_SPLITS)}
        FROM entries LEFT JOIN chart USING (ledger_account) GROUP BY ALL HAVING bool_or(measure = 'balance_in')
    )"""


_JANUARY = _report_ctes_sql("2018-01-31", "2018-02-01")
_QUARTER = _report_ctes_sql(
    "2018-03-31", "2018-02-01", "2018-03-01", "2018-03-31", "2018-04-01"
)

F101_REPORT = f"{_JANUARY} SELECT * FROM report"
F101_MULTI_PERIOD = f"{_QUARTER} SELECT * FROM report"
F101_IMPORT_MERGE = f"{_JANUARY}, {CHECKED_FILES} {upsert_sql(tables.F101, 'report')}"
F101_SAME_DAY = f"{_report_ctes_sql('2018-01-31', '2018-02-01', same_day=True)} SELECT * FROM report"

F101_PERIOD_BREAKS = f"""{_QUARTER}
SELECT from_date, ledger_account, closed_with, opened_with,
    (coalesce(opened_with, 0) - coalesce(closed_with, 0))::DECIMAL(38,8) AS difference
FROM (SELECT to_date + 1 AS from_date, ledger_account, balance_out_total AS closed_with FROM report)
FULL JOIN (SELECT from_date, ledger_account, balance_in_total AS opened_with FROM report)
    USING (from_date, ledger_account)
WHERE from_date IN ('2018-02-01', '2018-03-01') AND difference <> 0
"""

_AMOUNTS = tables.F101.columns[5:]

F101_HAND_CORRECTIONS = f"""{_JANUARY}, {CHECKED_FILES},
merged AS MATERIALIZED ({upsert_sql(tables.F101, "report")})
SELECT * FROM (
    SELECT from_date, to_date, ledger_account, unnest({_AMOUNTS}) AS column_name,
        unnest([{", ".join(f"report.{name}" for name in _AMOUNTS)}]) AS reported,
        unnest([{", ".join(f"merged.{name}" for name in _AMOUNTS)}]) AS corrected,
        report.from_date IS NULL AS is_new_row
    FROM merged LEFT JOIN report USING (from_date, to_date, ledger_account)
) WHERE reported IS DISTINCT FROM corrected
"""

F101_FILING_CHECKS = f"""{_JANUARY}, {CHECKED_FILES},
merged AS MATERIALIZED ({upsert_sql(tables.F101, "report")}),
gaps AS (
    SELECT *, 'identity' AS rule, balance_in_total - balance_out_total
        + CASE characteristic WHEN 'А' THEN 1 WHEN 'П' THEN -1 END * (turn_deb_total - turn_cre_total) AS difference
    FROM merged
    UNION ALL
    SELECT *, 'continuity', balance_in_total - (SELECT arg_max_null(e.balance_out_total, e.from_date) FROM merged e
        WHERE e.ledger_account = m.ledger_account AND e.to_date = m.from_date - 1)
    FROM merged m
)
SELECT from_date, to_date, ledger_account, rule, difference::DECIMAL(38,8) AS difference FROM (
    FROM gaps WHERE difference <> 0
    UNION ALL SELECT *, 'incomplete', NULL FROM merged
    WHERE {" + ".join(_AMOUNTS)} IS NULL OR coalesce(characteristic, '') NOT IN ('А', 'П')
    UNION ALL SELECT *, 'split', NULL FROM merged
    WHERE {" OR ".join(f"{name}_total <> {name}_rub + {name}_val" for name in tables.F101_MEASURES)}
    UNION ALL SELECT m.*, 'chart', NULL FROM merged m LEFT JOIN chart c ON c.ledger_account = m.ledger_account
    WHERE m.chapter IS DISTINCT FROM c.chapter OR m.characteristic IS DISTINCT FROM c.characteristic
)
"""

_CORRECTED = (tables.ACCOUNTS, tables.RATES, tables.SNAPSHOTS)

BACKDATED_CORRECTIONS_RESTATEMENT = f"""
WITH old AS MATERIALIZED ({F101_MULTI_PERIOD}),
new AS MATERIALIZED (
    WITH {CHECKED_FILES}, {", ".join(f"{table.name} AS MATERIALIZED ({upsert_sql(table)})" for table in _CORRECTED)}
    SELECT * FROM ({F101_MULTI_PERIOD})
)
SELECT * FROM (
    SELECT from_date, to_date, ledger_account, unnest({_AMOUNTS}) AS measure,
        CASE WHEN old.to_date IS NULL THEN 'added' WHEN new.to_date IS NULL THEN 'removed' ELSE 'changed' END AS change,
        unnest([{", ".join(f"old.{name}" for name in _AMOUNTS)}]) AS old_amount,
        unnest([{", ".join(f"new.{name}" for name in _AMOUNTS)}]) AS new_amount
    FROM old FULL JOIN new USING (from_date, to_date, ledger_account)
) WHERE change <> 'changed' OR old_amount IS DISTINCT FROM new_amount
"""

MONTH_END_CLOSE = f"""
WITH {CHECKED_FILES},
ft_posting_f AS MATERIALIZED ({LOADED_POSTINGS}),
{", ".join(f"{table.name} AS MATERIALIZED ({upsert_sql(table)})" for table in tables.KEYED_LEDGER_TABLES)}
SELECT * FROM ({F101_REPORT})
"""

_FIELDS = ", ".join(f"{name}::VARCHAR" for name in tables.F101.columns)

F101_EXPORT_CSV = rf"""{_QUARTER},
exports(file_name, only_from) AS (
    VALUES ('dm_f101_round_f.csv', NULL), ('dm_f101_round_f_2018-02-01.csv', DATE '2018-01-01')
)
SELECT file_name, 1::BIGINT AS line_no, '{";".join(tables.F101.columns)}' AS line_text FROM exports
UNION ALL
SELECT file_name, 1 + row_number() OVER (PARTITION BY file_name ORDER BY from_date DESC, ledger_account),
    array_to_string([
        CASE WHEN field = '' OR regexp_matches(field, '[;"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
            ELSE coalesce(field, '') END
        FOR field IN [{_FIELDS}]], ';')
FROM exports JOIN report ON from_date = coalesce(only_from, from_date)
"""

F101_STRICT_KEY_GATE = f"""{_QUARTER}
SELECT from_date, to_date, count(ledger_account) AS ledger_accounts,
    count(*) FILTER (ledger_account IN (
        SELECT ledger_account::VARCHAR FROM md_ledger_account_s GROUP BY 1 HAVING count(*) > 1)) AS clashing_accounts,
    CASE WHEN clashing_accounts = 0 THEN ledger_accounts ELSE 0 END AS rows_stored
FROM periods LEFT JOIN report USING (from_date, to_date) GROUP BY 1, 2
"""

F101_BALANCE_IDENTITY = f"""{_JANUARY},
last_day AS (
    SELECT ledger_account, sum(CASE measure WHEN 'turn_deb' THEN amount WHEN 'turn_cre' THEN -amount END) AS net
    FROM entries WHERE on_date = to_date GROUP BY 1
),
sides(characteristic, sign) AS (VALUES ('А', 1), ('П', -1))
SELECT ledger_account, characteristic,
    (balance_in_total + sign * (turn_deb_total - turn_cre_total))::DECIMAL(38,8) AS expected_out,
    expected_out - balance_out_total AS difference, (sign * coalesce(net, 0))::DECIMAL(38,8) AS last_day_net,
    difference - last_day_net AS unexplained
FROM report LEFT JOIN last_day USING (ledger_account) LEFT JOIN sides USING (characteristic)
"""

F101_OMITTED_LEDGER_ACCOUNTS = f"""{_JANUARY}
SELECT ledger_account, {_amount("turn_deb", "total")}, {_amount("turn_cre", "total")},
    count(*) FILTER (measure = 'balance_out') AS closing_accounts, {_amount("balance_out", "total")}
FROM entries ANTI JOIN report USING (ledger_account) GROUP BY 1
"""

F101_CHART_ROLLUP = f"""{_JANUARY}
SELECT (3 - bit_count(grouping(chapter, section_number, ledger1_account)))::INT AS depth,
    characteristic, chapter, section_number, ledger1_account, count(*) AS ledger_accounts,
    {", ".join(f"sum({measure}_total) AS {measure}_total" for measure in tables.F101_MEASURES)}
FROM report LEFT JOIN (SELECT ledger_account, section_number, ledger1_account FROM chart) USING (ledger_account)
GROUP BY characteristic, ROLLUP (chapter, section_number, ledger1_account)
"""
