"""DuckDB SQL reference implementations of the load queries. Files are validated one field per row and upserted by key."""

from __future__ import annotations

from bankmart import tables
from bankmart.functions.csv import NULL_TOKENS
from bankmart.tables import Table

_COLUMNS = ",\n".join(
    f"('{table.name}', {position}, '{field.name}', '{field.type.simpleString()}', {field.required}, "
    f"{field.max_length or 'NULL'}, '{field.check or ''}', {field.name in table.key})"
    for table in tables.ALL_EXTRACTS
    for position, field in enumerate(table.fields, start=1)
)
_LEDGER_TABLES = ", ".join(f"'{table.name}'" for table in tables.LEDGER_EXTRACTS)
_NULL_TOKENS = ", ".join(f"'{token}'" for token in NULL_TOKENS)

CHECKED_FILES = rf"""
declared(target_table, place, column_name, type, required, max_length, range_rule, in_key) AS (VALUES {_COLUMNS}),
records AS MATERIALIZED (
    SELECT *,
        line_no = min(line_no) OVER (PARTITION BY target_table, file_no) AS is_header,
        CASE WHEN target_table IN ('product', 'deal_info') THEN ',' ELSE ';' END AS sep,
        target_table NOT IN ('deal_info', 'dm_f101_round_f') AS by_name,
        regexp_extract_all(line_text || sep, '("(?:[^"]|"")*"|[^"' || sep || ']*)' || sep, 1) AS fields,
        coalesce(array_to_string([field || sep FOR field IN fields], '') = line_text || sep, false) AS readable
    FROM extract_line WHERE target_table IN (SELECT target_table FROM declared)
    QUALIFY is_header OR line_text <> ''
),
pieces AS MATERIALIZED (
    SELECT *, CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END AS content
    FROM (SELECT target_table, file_no, line_no, is_header, by_name,
              unnest(fields) AS raw, generate_subscripts(fields, 1) AS place FROM records)
),
bound AS MATERIALIZED (
    SELECT target_table, file_no, place,
        CASE WHEN target_table = 'product' THEN content ELSE lower(content) END AS column_name
    FROM pieces WHERE is_header AND by_name
    UNION ALL
    SELECT target_table, file_no, place, column_name
    FROM records JOIN declared USING (target_table) WHERE is_header AND NOT by_name
),
bad_headers AS MATERIALIZED (
    SELECT target_table, file_no, line_no FROM records r
    WHERE is_header AND by_name AND (
        NOT readable
        OR len(fields) <> (SELECT count(DISTINCT column_name) FROM bound b
            JOIN declared USING (target_table, column_name)
                           WHERE b.target_table = r.target_table AND b.file_no = r.file_no)
        OR EXISTS (SELECT 1 FROM declared d WHERE d.target_table = r.target_table AND required AND column_name NOT IN (
                       SELECT column_name FROM bound b WHERE b.target_table = r.target_table
                           AND b.file_no = r.file_no)))
),
data_lines AS MATERIALIZED (
    SELECT target_table, file_no, line_no, readable AND len(fields) = width AS well_shaped
    FROM records ANTI JOIN bad_headers USING (target_table, file_no)
    JOIN (SELECT target_table, file_no, count(*) AS width FROM bound GROUP BY ALL) USING (target_table, file_no)
    WHERE NOT is_header
),
texts AS MATERIALIZED (
    SELECT target_table, file_no, line_no, column_name,
        CASE WHEN raw <> '' AND NOT (by_name AND content IN ({_NULL_TOKENS})) THEN content END AS text,
        trim(text, ' ') AS bare
    FROM pieces JOIN data_lines USING (target_table, file_no, line_no) JOIN bound USING (target_table, file_no, place)
    WHERE well_shaped
),
cells AS MATERIALIZED (
    SELECT *, CASE
        WHEN type = 'string' THEN text
        WHEN type = 'date' THEN CASE WHEN bare NOT LIKE '%0000%'
            AND bare SIMILAR TO '\d\d\d\d-\d\d-\d\d|\d\d\.\d\d\.\d\d\d\d'
            THEN try_strptime(bare, ['%Y-%m-%d', '%d.%m.%Y'])::DATE::VARCHAR END
        WHEN NOT bare SIMILAR TO '[+-]?\d+(\.\d+)?' THEN NULL
        WHEN type = 'decimal(23,8)' THEN try_cast(bare AS DECIMAL(23,8))::VARCHAR
        WHEN type = 'decimal(14,8)' THEN try_cast(bare AS DECIMAL(14,8))::VARCHAR
        WHEN bare LIKE '%.%' THEN NULL
        WHEN type = 'int' THEN try_cast(bare AS INTEGER)::VARCHAR
        ELSE try_cast(bare AS BIGINT)::VARCHAR END AS value
    FROM texts JOIN declared USING (target_table, column_name)
),
bad_cells AS MATERIALIZED (
    SELECT target_table, file_no, line_no, column_name, CASE
        WHEN text IS NULL THEN CASE WHEN required THEN 'required' END
        WHEN value IS NULL THEN 'type'
        WHEN length(text) > max_length THEN 'length'
        WHEN range_rule = '> 0' AND try_cast(value AS DOUBLE) <= 0 THEN 'range'
        WHEN range_rule = '>= 0' AND try_cast(value AS DOUBLE) < 0 THEN 'range' END AS rule
    FROM cells WHERE rule IS NOT NULL
),
sound_lines AS MATERIALIZED (
    SELECT target_table, file_no, line_no, list(text ORDER BY column_name) AS all_texts,
        list(value ORDER BY column_name) FILTER (in_key) AS key
    FROM cells ANTI JOIN bad_cells USING (target_table, file_no, line_no) GROUP BY ALL
),
faults AS MATERIALIZED (
    SELECT * FROM bad_cells
    UNION ALL SELECT *, '', 'header' FROM bad_headers
    UNION ALL SELECT target_table, file_no, line_no, '', 'shape' FROM data_lines WHERE NOT well_shaped
    UNION ALL
    SELECT target_table, file_no, line_no, '', 'key' FROM sound_lines SEMI JOIN (
        SELECT target_table, file_no, key FROM sound_lines GROUP BY ALL
        HAVING count(DISTINCT all_texts) > 1 OR (target_table = 'dm_f101_round_f' AND count(*) > 1)
    ) USING (target_table, file_no, key)
),
verdicts AS (
    SELECT target_table, file_no, rows_read, CASE WHEN faults IS NULL THEN coalesce(kept, 0) ELSE 0 END AS rows_kept,
        coalesce(faults, 0) AS faults, f.faults IS NULL AS accepted
    FROM (SELECT target_table, file_no, count(*) - 1 AS rows_read FROM records GROUP BY ALL)
    LEFT JOIN (SELECT target_table, file_no, count(*) AS faults FROM faults GROUP BY ALL) f
        USING (target_table, file_no)
    LEFT JOIN (SELECT target_table, file_no, count(DISTINCT all_texts) AS kept FROM sound_lines GROUP BY ALL)
        USING (target_table, file_no)
),
accepted_cells AS (SELECT * FROM cells ANTI JOIN faults USING (target_table, file_no))
"""


def _lines(table: Table, cells: str = "accepted_cells") -> str:
    """Build SQL that pivots cells to one row per line: typed columns, ``file_no``, ``carried`` column names and non-null ``texts``."""
    columns = ", ".join(
        f"CAST(max(value) FILTER (column_name = '{field.name}') AS {field.type.simpleString()}) AS {field.name}"
        for field in table.fields
    )
    return f"""(
        SELECT {columns}, file_no, list(column_name) AS carried,
            list([column_name, text] ORDER BY column_name) FILTER (text IS NOT NULL) AS texts
        FROM {cells} WHERE target_table = '{table.name}' GROUP BY file_no, line_no)"""


def valid_rows_sql(table: Table) -> str:
    """Build SQL that selects the typed lines with no validation errors, including those in rejected files."""
    valid_cells = "(FROM cells ANTI JOIN faults USING (target_table, file_no, line_no))"
    return (
        f"SELECT * EXCLUDE (file_no, carried, texts) FROM {_lines(table, valid_cells)}"
    )


def upsert_sql(table: Table, stored: str | None = None) -> str:
    key = ", ".join(table.key)
    non_key_columns = [name for name in table.columns if name not in table.key]
    incoming_exprs = ", ".join(
        f"list({name} ORDER BY file_no DESC) FILTER ('{name}' IN carried) AS {name}"
        for name in non_key_columns
    )
    merge_exprs = ", ".join(
        (
            name
            if name in table.key
            else f"if(sent.{name} IS NULL, old.{name}, sent.{name}[1]) AS {name}"
        )
        for name in table.columns
    )
    return f"""SELECT {merge_exprs} FROM {stored or table.name} old
        FULL JOIN (SELECT {key}, {incoming_exprs} FROM {_lines(table)} GROUP BY {key}) sent USING ({key})"""


LOADED_POSTINGS = f"""
    SELECT DISTINCT ON (texts) * EXCLUDE (file_no, carried, texts) FROM {_lines(tables.POSTING_EXTRACT)}
    UNION ALL
    SELECT * EXCLUDE (received_at) FROM ft_posting_f
    WHERE NOT EXISTS (SELECT 1 FROM verdicts WHERE target_table = 'ft_posting_f' AND accepted)
"""

APPENDED_DEALS = f"FROM deal_info UNION ALL SELECT * EXCLUDE (file_no, carried, texts) FROM {_lines(tables.DEALS)}"

DELIVERED_PRODUCTS = (
    f"SELECT * EXCLUDE (file_no, carried, texts) FROM {_lines(tables.PRODUCTS)}"
)

APPENDED_PRODUCTS = f"""
    SELECT * FROM product UNION ALL (
        WITH chosen AS (
            SELECT target_table, file_no, line_no FROM cells
            WHERE column_name = 'effective_from_date' AND text IN ('2023-01-01', '2023-08-11')
        ),
        harmful AS (
            SELECT * FROM faults WHERE rule IN ('header', 'shape')
            UNION ALL SELECT * FROM faults SEMI JOIN chosen USING (target_table, file_no, line_no)
        ),
        wanted AS (
            SELECT * FROM cells SEMI JOIN chosen USING (target_table, file_no, line_no)
            ANTI JOIN harmful USING (target_table, file_no)
        )
        SELECT * EXCLUDE (file_no, carried, texts) FROM {_lines(tables.PRODUCTS, "wanted")})
"""

EXTRACT_VIOLATIONS = f"WITH {CHECKED_FILES} SELECT * FROM faults"
EXTRACT_FILE_VERDICTS = f"WITH {CHECKED_FILES} SELECT * FROM verdicts WHERE target_table IN ({_LEDGER_TABLES})"
LOAD_ACCOUNTS = f"WITH {CHECKED_FILES} {upsert_sql(tables.ACCOUNTS)}"
LOAD_CURRENCIES = f"WITH {CHECKED_FILES} {upsert_sql(tables.CURRENCIES)}"
LOAD_EXCHANGE_RATES = f"WITH {CHECKED_FILES} {upsert_sql(tables.RATES)}"
LOAD_LEDGER_ACCOUNTS = f"WITH {CHECKED_FILES} {upsert_sql(tables.CHART)}"
LOAD_BALANCE_SNAPSHOTS = f"WITH {CHECKED_FILES} {upsert_sql(tables.SNAPSHOTS)}"
LOAD_POSTINGS = f"WITH {CHECKED_FILES} {LOADED_POSTINGS}"

POSTING_RELOAD_CHANGES = f"""
WITH {CHECKED_FILES},
old AS (SELECT * EXCLUDE (received_at) FROM ft_posting_f), new AS MATERIALIZED ({LOADED_POSTINGS}),
marked AS (
    SELECT *, 'old' AS mark FROM old UNION ALL SELECT *, 'new' FROM new
    UNION ALL SELECT *, 'added' FROM (FROM new EXCEPT ALL FROM old)
    UNION ALL SELECT *, 'removed' FROM (FROM old EXCEPT ALL FROM new)
),
moved AS (
    SELECT oper_date, account FROM (
        SELECT oper_date, mark, 'credit' AS side, credit_account_rk AS account, credit_amount AS amount FROM marked
        UNION ALL SELECT oper_date, mark, 'debet', debet_account_rk, debet_amount FROM marked
    ) GROUP BY oper_date, account, side
    HAVING coalesce(sum(amount) FILTER (mark = 'old'), 0) <> coalesce(sum(amount) FILTER (mark = 'new'), 0)
)
SELECT oper_date, count(*) FILTER (mark = 'old') AS old_rows, count(*) FILTER (mark = 'new') AS new_rows,
    count(*) FILTER (mark = 'added') AS added_rows, count(*) FILTER (mark = 'removed') AS removed_rows,
    (SELECT count(DISTINCT account) FROM moved WHERE moved.oper_date = marked.oper_date) AS changed_accounts
FROM marked GROUP BY oper_date HAVING added_rows + removed_rows > 0
"""

COLLAPSED_POSTING_LINES = f"""
WITH {CHECKED_FILES}
SELECT oper_date, credit_account_rk, debet_account_rk, count(*) AS dropped_lines,
    coalesce(sum(credit_amount), 0) AS credit_amount, coalesce(sum(debet_amount), 0) AS debet_amount
FROM (SELECT * FROM {_lines(tables.POSTING_EXTRACT)} QUALIFY row_number() OVER (PARTITION BY texts) > 1)
GROUP BY oper_date, credit_account_rk, debet_account_rk
"""

WAREHOUSE_SETUP = """
SELECT * FROM (VALUES
    ('ds', 'md_account_d', 7, (SELECT count(*) FROM md_account_d)),
    ('ds', 'md_currency_d', 5, (SELECT count(*) FROM md_currency_d)),
    ('ds', 'md_exchange_rate_d', 5, (SELECT count(*) FROM md_exchange_rate_d)),
    ('ds', 'md_ledger_account_s', 28, (SELECT count(*) FROM md_ledger_account_s)),
    ('ds', 'ft_balance_f', 4, (SELECT count(*) FROM ft_balance_f)),
    ('ds', 'ft_posting_f', 6, (SELECT count(*) FROM ft_posting_f)),
    ('rd', 'deal_info', 13, (SELECT count(*) FROM deal_info)),
    ('rd', 'loan_holiday', 9, (SELECT count(*) FROM loan_holiday)),
    ('rd', 'product', 4, (SELECT count(*) FROM product)),
    ('rd', 'product_v2', 4, 0),
    ('logs', 'data_logs', 7, (SELECT count(*) FROM data_logs)),
    ('dm', 'dm_account_turnover_f', 6, 0),
    ('dm', 'dm_account_balance_f', 4, 0),
    ('dm', 'dm_f101_round_f', 17, 0),
    ('dm', 'dm_f101_round_f_v2', 17, 0),
    ('dm', 'loan_holiday_info', 20, 0)
) inventory(schema_name, table_name, column_count, row_count)
"""
