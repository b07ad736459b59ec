"""Batch DuckDB SQL that reproduces the final results of the streaming queries."""

from bankmart.queries.loads_sql import LOAD_ACCOUNTS
from bankmart.queries.loans_sql import LOAN_HOLIDAY_MART
from bankmart.queries.marts_sql import turnover

STREAM_ACCOUNT_TURNOVER = turnover()
STREAM_ACCOUNT_UPSERT = LOAD_ACCOUNTS
STREAM_POSTING_DEDUP = "SELECT DISTINCT * EXCLUDE (received_at) FROM ft_posting_f"
STREAM_DEAL_HOLIDAY_JOIN = (
    f"SELECT * FROM ({LOAN_HOLIDAY_MART}) WHERE effective_from_date IS NOT NULL"
)

STREAM_ACCOUNT_POSITION = """
WITH moves AS (
    SELECT account_rk, count(*) AS legs, max(oper_date) AS last_oper_date, sum(coalesce(net, 0)) AS net_debit
    FROM (SELECT oper_date, unnest([debet_account_rk, credit_account_rk]) AS account_rk,
              unnest([debet_amount, -credit_amount]) AS net FROM ft_posting_f)
    WHERE oper_date > '2017-12-31' GROUP BY 1
)
SELECT moves.*,
    coalesce(balance_out, 0) + CASE char_type WHEN 'А' THEN net_debit WHEN 'П' THEN -net_debit END AS position
FROM moves
LEFT JOIN (SELECT * FROM ft_balance_f WHERE on_date = '2017-12-31') USING (account_rk)
LEFT JOIN (SELECT DISTINCT ON (account_rk) * FROM md_account_d ORDER BY data_actual_date DESC) USING (account_rk)
"""

STREAM_ARRIVAL_MONITOR = """
WITH slotted AS (
    SELECT *, received_at::DATE - oper_date AS delay, time_bucket(INTERVAL 30 MINUTE, received_at) AS slot
    FROM ft_posting_f
)
SELECT window_start, count(*) AS postings, count(*) FILTER (delay > 0) AS late_postings,
    max(delay)::INT AS max_delay_days,
    count(*) - count(debet_amount + credit_amount) AS incomplete
FROM (SELECT *, unnest([slot, slot - INTERVAL 30 MINUTE]) AS window_start FROM slotted) GROUP BY 1
"""

STREAM_DEBIT_BURSTS = """
WITH marked AS (
    SELECT *, coalesce(received_at > lag(received_at) OVER by_time + INTERVAL 300 SECOND, true) AS opens
    FROM ft_posting_f WINDOW by_time AS (PARTITION BY debet_account_rk ORDER BY received_at)
)
SELECT debet_account_rk, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS postings,
    sum(coalesce(debet_amount, 0)) AS debet_amount
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY debet_account_rk ORDER BY received_at) AS burst FROM marked)
GROUP BY debet_account_rk, burst HAVING count(*) >= 10
"""
