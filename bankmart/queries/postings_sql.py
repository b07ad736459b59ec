"""DuckDB reference SQL for the posting queries, including exact baselines for the approximate ones."""

from __future__ import annotations

from bankmart.queries.loans_sql import connected_components_sql
from bankmart.queries.marts_sql import (
    to_roubles_sql,
    rate_as_of_sql,
    turnover,
    version_value_sql,
)


def _both_sides_sql(build_column) -> str:
    return ", ".join(build_column(side) for side in ("debet", "credit"))


def _account_attribute_sql(expression: str, name: str) -> str:
    return _both_sides_sql(
        lambda side: f"{version_value_sql(expression, f'{side}_account_rk', 'oper_date')} AS {side}_{name}"
    )


VALUED_POSTINGS = f"""
WITH held AS (
    SELECT *, {_account_attribute_sql("currency_rk", "currency")}, {_account_attribute_sql("currency_code", "code")},
        {_account_attribute_sql("left(account_number, 5)", "ledger")}
    FROM ft_posting_f
),
rated AS (
    SELECT *, {_both_sides_sql(lambda side: f"{rate_as_of_sql(f'{side}_currency', 'oper_date')} AS {side}_rate")} FROM held
)
SELECT *, {_both_sides_sql(lambda side: f"{to_roubles_sql(f'{side}_amount', f'{side}_rate')} AS {side}_value")} FROM rated
"""

POSTING_LEGS_CONVERTED = f"""
WITH valued AS MATERIALIZED ({VALUED_POSTINGS})
SELECT oper_date, 'credit' AS side, credit_account_rk AS account_rk, debet_account_rk AS other_account_rk,
    credit_ledger AS ledger_account, credit_code AS currency_code, credit_amount AS amount, credit_rate AS rate,
    credit_value AS amount_rub
FROM valued WHERE credit_ledger IS NOT NULL
UNION ALL
SELECT oper_date, 'debet', debet_account_rk, credit_account_rk, debet_ledger, debet_code, debet_amount, debet_rate,
    debet_value
FROM valued WHERE debet_ledger IS NOT NULL
"""

ACCOUNT_STATEMENT = """
WITH legs(account_rk, other_account_rk, side, amount, net, oper_date, received_at) AS (
    SELECT credit_account_rk, debet_account_rk, 'credit', credit_amount, -credit_amount, oper_date, received_at
    FROM ft_posting_f
    UNION ALL
    SELECT debet_account_rk, credit_account_rk, 'debet', debet_amount, debet_amount, oper_date, received_at
    FROM ft_posting_f
)
SELECT account_rk, row_number() OVER so_far AS entry_no, oper_date, side, other_account_rk, amount,
    sum(coalesce(net, 0)) OVER so_far AS running_net_debit
FROM legs WINDOW so_far AS (
    PARTITION BY account_rk ORDER BY oper_date, received_at, side, other_account_rk, amount ROWS UNBOUNDED PRECEDING)
"""

LEDGER_CORRESPONDENCE = f"""
SELECT date_trunc('month', oper_date)::DATE AS month_start, coalesce(debet_ledger, 'unknown') AS debet_ledger,
    coalesce(credit_ledger, 'unknown') AS credit_ledger, count(*) AS postings,
    sum(coalesce(debet_value, 0)) AS debet_rub, sum(coalesce(credit_value, 0)) AS credit_rub
FROM ({VALUED_POSTINGS}) GROUP BY 1, 2, 3
"""

TOP_ACCOUNTS_PER_LEDGER = f"""
WITH placed AS (
    SELECT *, {version_value_sql("left(account_number, 5)", "t.account_rk", "on_date")} AS ledger_account
    FROM ({turnover()}) t
),
monthly AS (
    SELECT date_trunc('month', on_date)::DATE AS month_start, ledger_account, account_rk,
        sum(debet_amount_rub + credit_amount_rub) AS turnover_rub
    FROM placed WHERE ledger_account IS NOT NULL GROUP BY ALL
)
SELECT month_start, ledger_account,
    (row_number() OVER (PARTITION BY month_start, ledger_account ORDER BY turnover_rub DESC, account_rk))::INT AS place,
    account_rk, turnover_rub,
    turnover_rub::DOUBLE / nullif(sum(turnover_rub) OVER (PARTITION BY month_start, ledger_account), 0)::DOUBLE AS share
FROM monthly QUALIFY place <= 10
"""

POSTING_REVERSAL_PAIRS = """
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY debet_account_rk, credit_account_rk, debet_amount, credit_amount ORDER BY oper_date) AS pair_no
    FROM ft_posting_f WHERE debet_amount > 0 AND credit_amount > 0
)
SELECT there.debet_account_rk AS low_account_rk, there.credit_account_rk AS high_account_rk,
    there.debet_amount AS low_amount, there.credit_amount AS high_amount, there.pair_no,
    there.oper_date AS low_debited_on, back.oper_date AS low_credited_on
FROM numbered there JOIN numbered back ON there.pair_no = back.pair_no
    AND there.debet_account_rk = back.credit_account_rk AND there.credit_account_rk = back.debet_account_rk
    AND there.debet_amount = back.credit_amount AND there.credit_amount = back.debet_amount
WHERE there.debet_account_rk < there.credit_account_rk
"""

# Count sampling points in integer units of 1e-8 roubles, because DuckDB divides decimals as doubles.
MONETARY_UNIT_SAMPLE = f"""
WITH line AS (
    SELECT oper_date, debet_account_rk, credit_account_rk, debet_value AS value_rub, sum(debet_value) OVER (
        ORDER BY oper_date, debet_account_rk, credit_account_rk, debet_value ROWS UNBOUNDED PRECEDING) AS cumulative_rub
    FROM ({VALUED_POSTINGS}) WHERE debet_value > 0
)
SELECT *, (((cumulative_rub + 500000) * 100000000)::HUGEINT // 100000000000000
    - ((cumulative_rub - value_rub + 500000) * 100000000)::HUGEINT // 100000000000000)::BIGINT AS hits
FROM line WHERE hits > 0
"""

CIRCULAR_TRANSFERS = """
WITH pays AS (
    SELECT oper_date, debet_account_rk AS a, credit_account_rk AS b, count(*) AS n FROM ft_posting_f GROUP BY ALL
)
SELECT x.oper_date, x.a AS first_rk, y.a AS second_rk, z.a AS third_rk, x.n + y.n + z.n AS postings
FROM pays x JOIN pays y ON y.oper_date = x.oper_date AND y.a = x.b
JOIN pays z ON z.oper_date = x.oper_date AND z.a = y.b AND z.b = x.a
WHERE x.a < y.a AND x.a < z.a AND y.a <> z.a
"""

ACCOUNT_PAYMENT_CLUSTERS = f"""
WITH regular AS (
    SELECT debet_account_rk AS a, credit_account_rk AS b FROM ft_posting_f
    WHERE a <> b GROUP BY ALL HAVING count(DISTINCT oper_date) >= 2
),
links AS MATERIALIZED (SELECT a, b FROM regular INTERSECT SELECT b, a FROM regular)
SELECT node AS account_rk, component AS cluster_rk, count(*) OVER (PARTITION BY component) AS cluster_size
FROM {connected_components_sql("links")}
"""

ACCOUNT_FLOW_RANK = """
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT debet_account_rk AS node FROM ft_posting_f UNION SELECT credit_account_rk FROM ft_posting_f
),
shares AS MATERIALIZED (
    SELECT debet_account_rk AS a, credit_account_rk AS b, count(*) / sum(count(*)) OVER (PARTITION BY a) AS share
    FROM ft_posting_f WHERE a <> b GROUP BY a, b
),
scores(iteration, node, score) AS (
    SELECT 0, node, 1 / count(*) OVER () FROM nodes
    UNION ALL
    SELECT iteration + 1, node, 0.15 / count(*) OVER () + 0.85 * (coalesce(received, 0)
        + (SELECT coalesce(sum(score), 0) FROM scores WHERE node NOT IN (SELECT a FROM shares)) / count(*) OVER ())
    FROM scores LEFT JOIN (
        SELECT b AS node, sum(score * share) AS received FROM scores JOIN shares ON a = scores.node GROUP BY b
    ) USING (node)
    WHERE iteration < 20
)
SELECT node AS account_rk, score FROM scores WHERE iteration = 20
"""

LARGE_FUNDS_TRACE = f"""
WITH RECURSIVE valued AS MATERIALIZED ({VALUED_POSTINGS}),
visits(account_rk, day) AS (
    SELECT credit_account_rk, oper_date FROM valued WHERE credit_value >= 100000000
    UNION
    SELECT credit_account_rk, oper_date FROM valued
    JOIN (SELECT account_rk, min(day) AS day FROM visits GROUP BY 1)
        ON debet_account_rk = account_rk AND oper_date >= day
    WHERE credit_value >= 20000
)
SELECT account_rk, min(day) AS reached_on,
    account_rk IN (SELECT credit_account_rk FROM valued WHERE credit_value >= 100000000) AS is_origin
FROM visits GROUP BY account_rk
"""

EXACT_ACTIVE_ACCOUNTS = f"""
WITH active AS MATERIALIZED (SELECT DISTINCT ledger_account, oper_date, account_rk FROM ({POSTING_LEGS_CONVERTED}))
SELECT ledger_account, on_date, count(*) FILTER (oper_date = on_date) AS day_accounts,
    count(DISTINCT account_rk) AS trailing_accounts
FROM (SELECT DISTINCT ledger_account, oper_date AS on_date FROM active) JOIN active USING (ledger_account)
WHERE oper_date BETWEEN on_date - 29 AND on_date GROUP BY 1, 2
"""

SORTED_DEBIT_AMOUNTS = f"""
SELECT date_trunc('month', oper_date)::DATE AS month_start, coalesce(debet_code, 'unknown') AS currency_code,
    list(debet_amount ORDER BY debet_amount) AS amounts
FROM ({VALUED_POSTINGS}) WHERE debet_amount IS NOT NULL GROUP BY ALL
"""

EXACT_POSTING_COUNTS = """
SELECT 'credit' AS side, credit_account_rk AS account_rk, count(*) AS postings FROM ft_posting_f GROUP BY ALL
UNION ALL SELECT 'debet', debet_account_rk, count(*) FROM ft_posting_f GROUP BY ALL
"""
