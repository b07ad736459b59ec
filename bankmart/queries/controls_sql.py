"""DuckDB SQL reference implementations of the data quality checks."""

from __future__ import annotations

from bankmart.queries.marts_sql import turnover, version_value_sql
from bankmart.queries.postings_sql import VALUED_POSTINGS
from bankmart.tables import FOREIGN_KEYS


def _snapshot_sql(table: str, key: str, start: str, end: str) -> str:
    return f"""(SELECT DISTINCT ON ({key}) * FROM {table}
        WHERE DATE '2018-02-14' BETWEEN {start} AND {end} ORDER BY {start} DESC)"""


ACCOUNTS_IN_FORCE = f"""
SELECT account_rk, account_number, char_type, a.currency_code, code_iso_char, reduced_cource,
    left(account_number, 5) AS ledger_account, ledger_account_name
FROM {_snapshot_sql("md_account_d", "account_rk", "data_actual_date", "data_actual_end_date")} a
LEFT JOIN {_snapshot_sql(
    "md_currency_d", "currency_rk", "data_actual_date", "coalesce(data_actual_end_date, '9999-12-31')"
)} USING (currency_rk)
LEFT JOIN {_snapshot_sql("md_exchange_rate_d", "currency_rk", "data_actual_date", "data_actual_end_date")}
    USING (currency_rk)
LEFT JOIN {_snapshot_sql(
    "md_ledger_account_s", "ledger_account", "start_date", "coalesce(end_date, '9999-12-31')"
)} c
    ON c.ledger_account::VARCHAR = left(account_number, 5)
"""

ACCOUNT_HISTORY_REPAIR = f"""
WITH borders AS (
    SELECT account_rk, data_actual_date AS day FROM md_account_d
    UNION SELECT account_rk, data_actual_end_date + 1 FROM md_account_d
),
states AS (
    SELECT *,
        {version_value_sql("struct_pack(account_number, char_type, currency_rk, currency_code)", "b.account_rk", "day")}
        AS state
    FROM borders b
),
changes AS (SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_rk ORDER BY day))
SELECT day AS data_actual_date, lead(day) OVER (PARTITION BY account_rk ORDER BY day) - 1 AS data_actual_end_date,
    account_rk, state.*
FROM changes QUALIFY state IS NOT NULL
"""

DIMENSION_INTERVAL_AUDIT = """
WITH versions(source_table, entity_id, start_date, end_date) AS (
    SELECT 'md_account_d', account_rk, data_actual_date, data_actual_end_date FROM md_account_d
    UNION ALL SELECT 'md_currency_d', currency_rk, data_actual_date, data_actual_end_date FROM md_currency_d
    UNION ALL SELECT 'md_exchange_rate_d', currency_rk, data_actual_date, data_actual_end_date FROM md_exchange_rate_d
    UNION ALL SELECT 'md_ledger_account_s', ledger_account, start_date, end_date FROM md_ledger_account_s
),
proper AS (SELECT * FROM versions WHERE start_date <= end_date),
compared AS (
    SELECT *, (SELECT max(end_date) FROM proper e
        WHERE e.source_table = v.source_table AND e.entity_id = v.entity_id AND e.start_date < v.start_date) AS reach
    FROM proper v
)
SELECT *, 'open_end' AS issue, NULL::INT AS days FROM versions WHERE end_date IS NULL
UNION ALL SELECT *, 'inverted', NULL FROM versions WHERE end_date < start_date
UNION ALL SELECT * EXCLUDE (reach), 'overlap', (least(end_date, reach) - start_date + 1)::INT
    FROM compared WHERE start_date <= reach
UNION ALL SELECT * EXCLUDE (reach), 'gap', (start_date - reach - 1)::INT FROM compared WHERE start_date - 1 > reach
"""

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""SELECT '{child.name}' AS source_table, '{name}' AS source_column, {name} AS missing_id, count(*) AS row_count
    FROM {child.name} c WHERE {name} IS NOT NULL AND NOT EXISTS (FROM {parent.name} p WHERE p.{key} = c.{name})
    GROUP BY {name}"""
    for child, columns, parent, key in FOREIGN_KEYS
    for name in columns
)

DEFAULT_RATE_EXPOSURE = f"""
WITH held AS (
    SELECT *, {version_value_sql("currency_rk", "t.account_rk", "on_date")} AS currency_rk,
        {version_value_sql("currency_code", "t.account_rk", "on_date")} AS code
    FROM ({turnover()}) t
),
quoted AS (
    SELECT *, (SELECT arg_max(CASE WHEN reduced_cource IS NULL THEN 'null_rate' ELSE 'fine' END, data_actual_date)
        FROM md_exchange_rate_d r
        WHERE r.currency_rk = h.currency_rk AND on_date BETWEEN data_actual_date AND data_actual_end_date) AS quote
    FROM held h WHERE code IS NULL OR code NOT IN ('643', '810')
)
SELECT on_date, CASE WHEN code IS NULL THEN 'no_account' ELSE coalesce(quote, 'no_rate') END AS reason, currency_rk,
    count(*) AS accounts, sum(credit_amount) AS credit_amount, sum(debet_amount) AS debet_amount
FROM quoted WHERE reason <> 'fine' GROUP BY ALL
"""

DOUBLE_ENTRY_CHECK = f"""
SELECT oper_date, count(*) AS postings, count(*) - count(debet_amount + credit_amount) AS incomplete,
    count(*) FILTER (abs(debet_value - credit_value) > 1) AS unbalanced,
    sum(coalesce(debet_value, 0)) AS debet_rub, sum(coalesce(credit_value, 0)) AS credit_rub,
    debet_rub - credit_rub AS difference
FROM ({VALUED_POSTINGS}) GROUP BY oper_date
"""

SNAPSHOT_RECONCILIATION = """
WITH steps AS (
    SELECT now.on_date, now.account_rk, earlier.on_date AS previous_date,
        now.balance_out - earlier.balance_out AS change
    FROM ft_balance_f now ASOF JOIN ft_balance_f earlier
        ON now.account_rk = earlier.account_rk AND now.on_date > earlier.on_date
),
explained AS (
    SELECT *,
        (SELECT coalesce(sum(debet_amount), 0) FROM ft_posting_f
            WHERE debet_account_rk = account_rk AND oper_date > previous_date AND oper_date <= on_date)
        - (SELECT coalesce(sum(credit_amount), 0) FROM ft_posting_f
            WHERE credit_account_rk = account_rk AND oper_date > previous_date AND oper_date <= on_date) AS net_debit,
        (SELECT arg_max(char_type, data_actual_date) FROM md_account_d a WHERE a.account_rk = s.account_rk) AS char_type
    FROM steps s
)
SELECT on_date, account_rk, previous_date, net_debit,
    CASE char_type WHEN 'А' THEN change - net_debit WHEN 'П' THEN change + net_debit END AS difference,
    CASE WHEN difference = 0 THEN 'match' WHEN difference <> 0 THEN 'break' ELSE 'unknown' END AS status
FROM explained
"""

DORMANT_ACCOUNT_SPELLS = """
WITH calendar AS (SELECT unnest(generate_series(DATE '2018-01-01', DATE '2018-03-31', INTERVAL 1 DAY))::DATE AS day),
active(account_rk, day) AS (
    SELECT debet_account_rk, oper_date FROM ft_posting_f UNION SELECT credit_account_rk, oper_date FROM ft_posting_f
),
idle AS (
    SELECT account_rk, day FROM md_account_d JOIN calendar ON day BETWEEN data_actual_date AND data_actual_end_date
    EXCEPT FROM active
),
spells AS (
    SELECT account_rk, min(day) AS first_date, max(day) AS last_date, count(*)::INT AS days
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY account_rk ORDER BY day))::INT AS island FROM idle)
    GROUP BY account_rk, island HAVING days >= 30
)
SELECT *, EXISTS (FROM active a WHERE a.account_rk = s.account_rk AND day = last_date + 1) AS woke_up FROM spells s
"""

AUDIT_RUN_DURATIONS = """
SELECT id, event, object_name, datetime AS started_at,
    lead(CASE WHEN status = 'COMPLETED' THEN datetime END) OVER job AS finished_at,
    (epoch_us(finished_at) - epoch_us(started_at)) // 1000000 AS seconds,
    lead(CASE WHEN status = 'COMPLETED' THEN value END) OVER job AS result
FROM data_logs WINDOW job AS (PARTITION BY event, object_name, schema_name ORDER BY datetime, id)
QUALIFY status = 'STARTED'
"""

STALE_TURNOVER_DAYS = """
WITH runs AS (
    SELECT value, max(datetime) AS last_run_at FROM data_logs
    WHERE event = 'CALL PROCEDURE' AND object_name = 'fill_account_turnover_f' AND status = 'COMPLETED' GROUP BY value
)
SELECT oper_date, last_run_at, count(*) AS missed_postings,
    list_unique(list(debet_account_rk) || list(credit_account_rk))::BIGINT AS missed_accounts,
    max(received_at) AS last_received_at
FROM ft_posting_f LEFT JOIN runs ON value = 'target date: ' || oper_date
WHERE coalesce(received_at > last_run_at, true) GROUP BY ALL
"""
