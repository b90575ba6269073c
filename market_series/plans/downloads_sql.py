"""DuckDB reference SQL for download ingestion."""

from market_series.plans.bars_sql import NAN_TO_NULL_COLUMNS
from market_series.plans.refresh_sql import MERGED_BARS
from market_series.plans.ticks_sql import DAILY_BARS_FROM_TICKS

FIELDS = {
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}

_VALIDATED_LINES_CTE = rf"""
lines AS (
    SELECT *, [trim(cell, ' ') FOR cell IN string_split(line_text, ',')] AS cells
    FROM (SELECT file_id, unnest(parts) AS line_text, generate_subscripts(parts, 1)::INT AS line_no
          FROM (SELECT file_id, regexp_split_to_array(body, '\r?\n') AS parts FROM bar_files))
    WHERE line_text != ''
),
files AS (
    SELECT file_id, symbol, fetched_at,
           min(line_no) AS header_no,
           arg_min(cells, line_no) AS headings,
           CASE WHEN headings IS NULL THEN 'empty_file'
                WHEN NOT list_has_all(headings, ['Date', 'Close']) THEN 'bad_header' END AS fault
    FROM bar_files LEFT JOIN lines USING (file_id)
    GROUP BY file_id, symbol, fetched_at
),
picked AS (
    SELECT *,
           cells[list_position(headings, 'Date')] AS day_text,
           [cells[list_position(headings, name)] FOR name IN {list(FIELDS.values())}] AS numbers
    FROM files JOIN lines USING (file_id)
    WHERE fault IS NULL AND line_no > header_no
),
judged AS (
    SELECT *,
           try_cast(day_text[:10] AS DATE) AS date,
           CASE WHEN len(cells) != len(headings) THEN 'cell_count'
                WHEN NOT regexp_full_match(day_text, '(?s)\d{{4}}-\d\d-\d\d([ T].*)?')
                     OR date IS NULL OR year(date) < 1 THEN 'bad_date'
                WHEN list_bool_or([
                    n NOT IN ('', 'null', 'NaN') AND NOT (
                        regexp_full_match(n, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                        AND coalesce(isfinite(try_cast(n AS DOUBLE)), false))
                    FOR n IN numbers]) THEN 'bad_number' END AS reason
    FROM picked
)
"""

_TYPED_NUMBERS = ", ".join(
    f"try_cast(nullif(numbers[{index}], 'NaN') AS DOUBLE) AS {name}"
    for index, name in enumerate(FIELDS, start=1)
)

LOADED_BARS = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT symbol, date, {_TYPED_NUMBERS}, file_id
FROM judged
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, date ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1
"""

REJECTED_LINES = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT file_id, line_no, symbol, reason, line_text FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT file_id, 0, symbol, fault, NULL FROM files WHERE fault IS NOT NULL
"""

_CELLS_BY_HEADER = ", ".join(
    f"cells[list_position(headers, '{field}_' || symbol)] AS {name}"
    for name, field in FIELDS.items()
)

FLATTENED_WIDE_BARS = f"""
WITH listed AS (
    SELECT DISTINCT *,
           regexp_extract(unnest(headers), '(?s)^({"|".join(FIELDS.values())})_(.+)', 2) AS symbol
    FROM wide_bars
)
SELECT download_id, symbol, date, {NAN_TO_NULL_COLUMNS}
FROM (SELECT *, {_CELLS_BY_HEADER} FROM listed WHERE symbol != '')
"""

CONSOLIDATED_BARS = f"""
WITH offers AS (
    SELECT *, 'history' AS source, 1 AS rank FROM ({MERGED_BARS})
    UNION ALL BY NAME SELECT *, 'file' AS source, 2 AS rank FROM ({LOADED_BARS})
    UNION ALL BY NAME SELECT *, 'wide' AS source, 3 AS rank FROM ({FLATTENED_WIDE_BARS})
    UNION ALL BY NAME SELECT *, 'ticks' AS source, 4 AS rank FROM ({DAILY_BARS_FROM_TICKS})
),
usable AS (
    FROM offers WHERE rank = 1 OR close IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, date, rank ORDER BY download_id DESC) = 1
)
SELECT symbol, date, open, high, low, close, adj_close, volume, source,
       (count(close) OVER bar)::INT AS n_sources,
       min(close) OVER bar AS min_close,
       max(close) OVER bar AS max_close
FROM usable
WINDOW bar AS (PARTITION BY symbol, date)
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY close IS NULL, rank) = 1
"""
