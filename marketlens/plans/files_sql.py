"""DuckDB reference SQL for the file queries. Assumes no line breaks inside quoted CSV fields."""

from marketlens.plans import futures_sql, ticks_sql

_PARSE_DECIMAL = (
    r"CASE WHEN regexp_full_match({0}, '-?\d+(\.\d+)?') THEN {0}::DOUBLE END"
)
_PARSE_INTEGER = (
    r"CASE WHEN regexp_full_match({0}, '-?\d+') THEN try_cast({0} AS BIGINT) END"
)
_PARSE_DATE = r"CASE WHEN regexp_full_match({0}, '\d{{8}}') THEN try_strptime({0}, '%Y%m%d')::DATE END"
_PARSE_TIME = r"""CASE WHEN regexp_full_match({0}, '(1?\d|0\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{{1,6}}')
                 THEN session_date + {0}::TIME END"""
_PARSE_TEXT = "{0}"


def _build_parse_ctes(archive: str, kind: str, layout: dict[str, str]) -> str:
    """Build the CTEs ``<kind>_lines`` (typed rows) and ``<kind>_files`` (validation results)."""
    raw_exprs = ", ".join(
        f"nullif(nullif(cells[list_position(header, '{name}')], ''), 'NaN') AS {name}_text"
        for name in layout
    )
    typed_exprs = ", ".join(
        f"{template.format(f'{name}_text')} AS {name}"
        for name, template in layout.items()
    )
    has_parse_error = " OR ".join(
        f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in layout
    )
    return rf"""
{kind}_grids AS (
    SELECT *, grid[1] AS header
    FROM (SELECT *, [[CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
                      FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
                     FOR line IN regexp_extract_all(ltrim(content, chr(65279)), '[^\r\n]+')] AS grid
          FROM {archive} WHERE kind = '{kind}')),
{kind}_lines AS (
    SELECT *, {typed_exprs}, {has_parse_error} AS is_bad
    FROM (SELECT *, {raw_exprs}
          FROM (SELECT * EXCLUDE (content, grid), unnest(grid[2:]) AS cells,
                       generate_subscripts(grid[2:], 1) AS row_no
                FROM {kind}_grids))),
{kind}_files AS (
    SELECT * EXCLUDE (content, grid, header), len(grid) - 1 AS n_lines,
           CASE WHEN coalesce(content, '') = '' THEN 'no_content'
                WHEN list_has_all(header, {list(layout)}) IS NOT TRUE THEN 'bad_header'
                WHEN n_bad > 0 THEN 'bad_cells' END AS reason
    FROM {kind}_grids
    LEFT JOIN (SELECT file_id, count(*) AS n_bad, min(row_no) AS first_bad
               FROM {kind}_lines WHERE is_bad GROUP BY ALL) USING (file_id))"""


def _build_tick_load_ctes(kind: str, layout: dict[str, str]) -> str:
    return f"""{_build_parse_ctes("tick_files", kind, layout)},
loaded_{kind}s AS (
    SELECT file_id, row_no, row_no AS seq, symbol, {", ".join(layout)} FROM {kind}_lines
    WHERE file_id IN (SELECT max(file_id) FROM {kind}_files WHERE reason IS NULL
                      GROUP BY symbol, session_date))"""


def _build_futures_load_ctes(
    kind: str, layout: dict[str, str], key_columns: tuple[str, ...]
) -> str:
    return f"""{_build_parse_ctes("futures_files", kind, layout)},
loaded_{kind}s AS (
    SELECT {", ".join(layout)}, file_id FROM {kind}_lines
    WHERE file_id IN (SELECT file_id FROM {kind}_files WHERE reason IS NULL)
      AND {" AND ".join(f"{name} IS NOT NULL" for name in key_columns)}
    QUALIFY row_number() OVER (PARTITION BY {", ".join(key_columns)}
                               ORDER BY file_id DESC, row_no DESC) = 1)"""


TRADES_CTES = _build_tick_load_ctes(
    "trade", {"time": _PARSE_TIME, "price": _PARSE_DECIMAL, "volume": _PARSE_INTEGER}
)
QUOTES_CTES = _build_tick_load_ctes(
    "quote",
    {
        "time": _PARSE_TIME,
        "bid_price": _PARSE_DECIMAL,
        "bid_size": _PARSE_INTEGER,
        "ask_price": _PARSE_DECIMAL,
        "ask_size": _PARSE_INTEGER,
    },
)
CONTRACTS_CTES = _build_futures_load_ctes(
    "ref",
    {
        "ts_code": _PARSE_TEXT,
        "fut_code": _PARSE_TEXT,
        "list_date": _PARSE_DATE,
        "delist_date": _PARSE_DATE,
    },
    ("ts_code",),
)
PRICES_CTES = _build_futures_load_ctes(
    "price",
    {
        "ts_code": _PARSE_TEXT,
        "trade_date": _PARSE_DATE,
        "close": _PARSE_DECIMAL,
        "oi": _PARSE_DECIMAL,
    },
    ("ts_code", "trade_date"),
)

LOAD_TRADE_FILES = f"WITH {TRADES_CTES} SELECT * EXCLUDE (seq) FROM loaded_trades"

LOAD_QUOTE_FILES = f"WITH {QUOTES_CTES} SELECT * EXCLUDE (seq) FROM loaded_quotes"

LOAD_CONTRACT_FILES = f"WITH {CONTRACTS_CTES} SELECT * FROM loaded_refs"

LOAD_PRICE_FILES = f"WITH {PRICES_CTES} SELECT * FROM loaded_prices"

TICK_FILE_AUDIT = f"""
WITH {TRADES_CTES}, {QUOTES_CTES}
SELECT file_id, symbol, session_date, kind,
       coalesce(reason, CASE WHEN file_id < max(file_id) FILTER (reason IS NULL)
                                  OVER (PARTITION BY symbol, session_date, kind)
                             THEN 'replaced' ELSE 'loaded' END) AS status,
       CASE WHEN is_readable THEN n_lines END AS n_rows,
       CASE WHEN is_readable THEN coalesce(n_bad, 0) END AS n_bad_rows,
       CASE WHEN is_readable THEN first_bad END AS first_bad_row
FROM (SELECT *, coalesce(reason, 'bad_cells') = 'bad_cells' AS is_readable
      FROM (FROM trade_files UNION ALL FROM quote_files))"""

BARS_WITH_FLOW = f"""
SELECT b.*, count(price) AS n_prices,
       coalesce(sum(add_bid_size), 0)::BIGINT AS add_bid_size,
       coalesce(sum(add_ask_size), 0)::BIGINT AS add_ask_size,
       coalesce(sum(take_buy_size), 0)::BIGINT AS take_buy_size,
       coalesce(sum(take_sell_size), 0)::BIGINT AS take_sell_size
FROM ({ticks_sql.DENSE_BARS}) b LEFT JOIN ({ticks_sql.flow()}) USING (symbol, bucket_end)
GROUP BY ALL"""

TICK_FILES_END_TO_END = f"""
WITH {TRADES_CTES}, {QUOTES_CTES}, {ticks_sql.ticks("loaded_trades", "loaded_quotes")} {BARS_WITH_FLOW}"""

TICK_FILES_REDELIVERY = f"""
WITH first_files AS (
    FROM tick_files QUALIFY file_id = min(file_id) OVER (PARTITION BY symbol, session_date, kind)),
old_state AS ({TICK_FILES_END_TO_END.replace("FROM tick_files", "FROM first_files")}),
new_state AS ({TICK_FILES_END_TO_END}),
touched AS (
    SELECT DISTINCT symbol AS resent, session_date FROM ({TICK_FILE_AUDIT})
    WHERE status IN ('loaded', 'replaced') AND file_id NOT IN (SELECT file_id FROM first_files))
SELECT symbol, bucket_end,
       CASE WHEN o.n_prices IS NULL THEN 'added' WHEN n.n_prices IS NULL THEN 'removed'
            WHEN resent IS NULL THEN 'untouched' ELSE 'rebuilt' END AS change,
       n.* EXCLUDE (symbol, bucket_end), o.close AS close_before, o.volume AS volume_before,
       o.n_quo AS n_quo_before, o.n_prices AS n_prices_before
FROM new_state n FULL JOIN old_state o USING (symbol, bucket_end)
LEFT JOIN touched ON resent = symbol AND session_date = (bucket_end - INTERVAL 5 MINUTE)::DATE"""

FUTURES_FILES_END_TO_END = f"""
WITH {CONTRACTS_CTES}, {PRICES_CTES}, {futures_sql.build_selection_ctes("loaded_prices", "loaded_refs")}
SELECT * FROM ({futures_sql.BOTH_SERIES})"""
