"""DuckDB reference SQL for the mart queries, using subqueries for version lookups and day-by-day balance recursion."""

from __future__ import annotations

from bankmart.queries.loads_sql import CHECKED_FILES, LOADED_POSTINGS


def version_value_sql(expression: str, account_key: str, day: str) -> str:
    """Return SQL that evaluates ``expression`` on the account version valid on ``day``, or null if there is none."""
    return f"""(SELECT arg_max({expression}, data_actual_date) FROM md_account_d v
        WHERE v.account_rk = {account_key} AND {day} BETWEEN v.data_actual_date AND v.data_actual_end_date)"""


def rate_as_of_sql(
    currency_key: str, day: str, rate_end: str = "r.data_actual_end_date"
) -> str:
    return f"""coalesce((SELECT arg_max_null(reduced_cource, r.data_actual_date) FROM md_exchange_rate_d r
        WHERE r.currency_rk = {currency_key} AND {day} BETWEEN r.data_actual_date AND {rate_end}), 1)::DECIMAL(14,8)"""


def to_roubles_sql(amount: str, rate: str = "rate") -> str:
    return f"round({amount} * {rate}, 8)::DECIMAL(23,8)"


def turnover(
    condition: str = "true",
    postings_table: str = "ft_posting_f",
    rate_end: str = "r.data_actual_end_date",
) -> str:
    def side_totals_sql(side: str) -> str:
        return f"""(SELECT oper_date AS on_date, {side}_account_rk AS account_rk, sum({side}_amount) AS {side}
            FROM {postings_table} WHERE {condition} GROUP BY ALL)"""

    return f"""
    WITH sums AS (
        SELECT on_date, account_rk,
            coalesce(credit, 0)::DECIMAL(23,8) AS credit_amount, coalesce(debet, 0)::DECIMAL(23,8) AS debet_amount
        FROM {side_totals_sql("credit")} FULL JOIN {side_totals_sql("debet")} USING (on_date, account_rk)
    ),
    held AS (SELECT *, {version_value_sql("currency_rk", "s.account_rk", "s.on_date")} AS currency FROM sums s),
    rated AS (SELECT *, {rate_as_of_sql("currency", "on_date", rate_end)} AS rate FROM held)
    SELECT on_date, account_rk, credit_amount, {to_roubles_sql("credit_amount")} AS credit_amount_rub,
        debet_amount, {to_roubles_sql("debet_amount")} AS debet_amount_rub
    FROM rated"""


OPENING_BALANCE_SEED = f"""
SELECT on_date, account_rk, balance_out,
    {to_roubles_sql("balance_out", rate_as_of_sql("s.currency_rk", "s.on_date"))} AS balance_out_rub
FROM ft_balance_f s WHERE on_date = DATE '2017-12-31'
"""


def mart_ctes_sql(
    end_date: str, same_day: bool = False, condition: str = "true"
) -> str:
    """Return the ``turnover`` and ``balances`` CTEs from the end of 2017 onward, for a WITH RECURSIVE clause."""
    turnover_date = "v.on_date" if same_day else "b.on_date"

    def next_balance_sql(suffix: str) -> str:
        net_debit = f"coalesce(t.debet_amount{suffix} - t.credit_amount{suffix}, 0)"
        prev_balance = f"coalesce(b.balance_out{suffix}, 0)"
        return f"(CASE v.char_type WHEN 'А' THEN {prev_balance} + {net_debit} WHEN 'П' THEN {prev_balance} - {net_debit} END)::DECIMAL(23,8)"

    # A sentinel row with a null account keeps the recursion advancing through days with no open accounts.
    return f"""
    turnover AS MATERIALIZED ({turnover(f"oper_date BETWEEN '2018-01-01' AND '{end_date}' AND {condition}")}),
    calendar AS (SELECT unnest(generate_series(DATE '2018-01-01', DATE '{end_date}', INTERVAL 1 DAY))::DATE AS on_date),
    open_days AS MATERIALIZED (
        SELECT on_date, account_rk, arg_max(char_type, data_actual_date) AS char_type
        FROM calendar JOIN md_account_d ON on_date BETWEEN data_actual_date AND data_actual_end_date GROUP BY ALL
        UNION ALL SELECT on_date, NULL, NULL FROM calendar
    ),
    rolled AS (
        SELECT * FROM ({OPENING_BALANCE_SEED} UNION ALL SELECT DATE '2017-12-31', NULL, NULL, NULL)
        UNION ALL
        SELECT v.on_date, v.account_rk, {next_balance_sql("")}, {next_balance_sql("_rub")}
        FROM open_days v
        LEFT JOIN rolled b ON b.account_rk = v.account_rk
        LEFT JOIN turnover t ON t.account_rk = v.account_rk AND t.on_date = {turnover_date}
        WHERE v.on_date = (SELECT max(on_date) + 1 FROM rolled)
    ),
    balances AS MATERIALIZED (SELECT * FROM rolled WHERE account_rk IS NOT NULL)"""


_IN_JANUARY = "oper_date BETWEEN '2018-01-01' AND '2018-01-31'"

ACCOUNT_TURNOVER_DAY = turnover("oper_date = '2018-01-09'")
ACCOUNT_TURNOVER_BACKFILL = turnover(_IN_JANUARY)
TURNOVER_OPEN_ENDED_RATES = turnover(
    rate_end="coalesce(r.data_actual_end_date, DATE '9999-12-31')"
)

TURNOVER_RERUN_AFTER_RELOAD = f"""
WITH {CHECKED_FILES}, reloaded AS MATERIALIZED ({LOADED_POSTINGS})
({turnover(_IN_JANUARY, "reloaded")}) UNION ALL ({turnover(f"NOT {_IN_JANUARY}")})
"""

TURNOVER_STRICT_KEY_GATE = f"""
WITH joined AS (
    SELECT on_date, t.account_rk, count(*) AS mart_rows
    FROM ({turnover()}) t
    LEFT JOIN md_account_d a
        ON a.account_rk = t.account_rk AND on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    LEFT JOIN md_exchange_rate_d r
        ON r.currency_rk = a.currency_rk AND on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
    GROUP BY ALL
)
SELECT on_date, count(*) AS accounts, count(*) FILTER (mart_rows > 1) AS clashing_accounts,
    CASE WHEN clashing_accounts = 0 THEN accounts ELSE 0 END AS rows_stored
FROM joined GROUP BY on_date
"""

ACCOUNT_BALANCE_DAY = f"WITH RECURSIVE {mart_ctes_sql('2018-01-31')} SELECT * FROM balances WHERE on_date = '2018-01-10'"
ACCOUNT_BALANCE_BACKFILL = f"WITH RECURSIVE {mart_ctes_sql('2018-01-31')} SELECT * FROM balances WHERE on_date >= '2018-01-01'"
ACCOUNT_BALANCE_SAME_DAY = f"""
WITH RECURSIVE {mart_ctes_sql("2018-03-31", same_day=True)} SELECT * FROM balances WHERE on_date >= '2018-01-01'
"""

MARTS_RESUME_AFTER_STOP = f"""
WITH RECURSIVE {mart_ctes_sql("2018-01-31")}
SELECT * FROM balances WHERE on_date >= (
    SELECT min(on_date) FROM calendar WHERE 2 > (
        SELECT count(DISTINCT object_name) FROM data_logs
        WHERE object_name IN ('fill_account_turnover_f', 'fill_account_balance_f')
            AND event = 'CALL PROCEDURE' AND status = 'COMPLETED' AND value = 'target date: ' || on_date))
"""

LATE_POSTINGS_RESTATEMENT = f"""
SELECT on_date, account_rk, old.balance_out AS old_balance, new.balance_out AS new_balance,
    old.balance_out_rub AS old_balance_rub, new.balance_out_rub AS new_balance_rub
FROM (WITH RECURSIVE {mart_ctes_sql("2018-01-31", condition="received_at < '2018-02-01'")} SELECT * FROM balances) old
JOIN ({ACCOUNT_BALANCE_BACKFILL}) new USING (on_date, account_rk)
WHERE old_balance IS DISTINCT FROM new_balance OR old_balance_rub IS DISTINCT FROM new_balance_rub
"""

DROPPED_BALANCES = f"""
WITH RECURSIVE {mart_ctes_sql("2018-03-31")}
SELECT b.*, CASE WHEN next.account_rk IS NULL THEN 'not_open' ELSE 'unknown_type' END AS reason
FROM balances b LEFT JOIN balances next ON next.account_rk = b.account_rk AND next.on_date = b.on_date + 1
WHERE b.on_date < '2018-03-31' AND next.balance_out IS NULL AND (b.balance_out <> 0 OR b.balance_out_rub <> 0)
"""

AVERAGE_DAILY_BALANCE = f"""
SELECT date_trunc('month', on_date)::DATE AS month_start, account_rk, count(*)::INT AS open_days,
    count(balance_out_rub)::INT AS valued_days, sum(balance_out_rub)::DOUBLE / count(balance_out_rub) AS average_rub,
    min(balance_out_rub) AS min_rub, max(balance_out_rub) AS max_rub
FROM ({ACCOUNT_BALANCE_SAME_DAY}) GROUP BY 1, 2
"""

NEGATIVE_BALANCE_SPELLS = f"""
SELECT account_rk, min(on_date) AS first_date, max(on_date) AS last_date, count(*)::INT AS days,
    min(balance_out) AS lowest_balance, first(on_date ORDER BY balance_out, on_date) AS lowest_date
FROM (
    SELECT *, on_date - (row_number() OVER (PARTITION BY account_rk ORDER BY on_date))::INT AS island
    FROM ({ACCOUNT_BALANCE_SAME_DAY}) WHERE balance_out < 0
) GROUP BY account_rk, island
"""

CURRENCY_REVALUATION = f"""
WITH foreign_balances AS (
    SELECT *, {version_value_sql("currency_rk", "b.account_rk", "b.on_date")} AS currency_rk
    FROM ({ACCOUNT_BALANCE_SAME_DAY}) b
    WHERE {version_value_sql("currency_code", "b.account_rk", "b.on_date")} NOT IN ('643', '810')
)
SELECT on_date, account_rk, b.currency_rk, balance_out, data_actual_date AS rate_date,
    round(balance_out * reduced_cource, 8)::DECIMAL(38,8) AS revalued_rub, revalued_rub - balance_out_rub AS revaluation
FROM foreign_balances b ASOF LEFT JOIN (SELECT * FROM md_exchange_rate_d WHERE reduced_cource IS NOT NULL) r
    ON r.currency_rk = b.currency_rk AND b.on_date >= r.data_actual_date
"""
