"""Parse raw provider downloads into typed bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_series.functions import expressions as sql
from market_series.functions.expressions import named_exprs
from market_series.parameters import BAR_VALUE_COLUMNS, PROVIDER_DATE, PROVIDER_FIELDS

LINEAGE_COLUMNS = ("fetched_at", "file_id", "line_no")

# Valid cell formats. A cast alone would also accept values such as '1.5d' and '2024-6'.
DATE_PATTERN = r"^(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]|\z)"
NUMBER_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
NULL_MARKERS = ("", "null", "NaN")


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each CSV `body` into one row per data line, or one with `line_no` 0 for an invalid file.

    Rows include the file's id, symbol and fetch time. Rows with a null `reason` hold a typed bar.
    Every file has its own header, so columns are resolved per file rather than by Spark's CSV reader.
    """
    column_mapping = {PROVIDER_DATE: "date", **PROVIDER_FIELDS}
    index_exprs = (
        f"INT(array_position(names, '{h}')) - 1 AS {c}"
        for h, c in column_mapping.items()
    )
    file_error = """CASE WHEN names IS NULL THEN 'empty_file'
                         WHEN place.date < 0 OR place.close < 0 THEN 'bad_header' END"""
    source_columns = ("file_id", "symbol", "fetched_at")
    lines = (
        files.selectExpr(*source_columns, r"split(body, '\r?\n') AS lines")
        .selectExpr("*", "get(filter(lines, line -> line != ''), 0) AS header")
        .selectExpr(
            "*",
            f"{_split_csv_line('header')} AS names",
            "array_position(lines, header) AS skip",
        )
        .selectExpr(
            "*",
            f"struct({', '.join(index_exprs)}) AS place",
            "array_size(names) AS width",
        )
        .selectExpr("*", f"{file_error} AS fault")
        .selectExpr(
            "*", "posexplode_outer(IF(fault IS NULL, lines, NULL)) AS (i, line_text)"
        )
        .filter("fault IS NOT NULL OR (i >= skip AND line_text != '')")
        .selectExpr(
            "*", "coalesce(i + 1, 0) AS line_no", "split(line_text, ',') AS cells"
        )
        .selectExpr(
            "*",
            *(
                f"trim(get(cells, place.{c})) AS {c}_text"
                for c in column_mapping.values()
            ),
        )
        .selectExpr(
            "*",
            f"try_cast(regexp_extract(date_text, r'{DATE_PATTERN}') AS DATE) AS date",
            *(
                f"{_parse_number(f'{name}_text')} AS {name}"
                for name in BAR_VALUE_COLUMNS
            ),
        )
    )
    bad_number_checks = (
        f"({c} IS NULL AND {c}_text NOT IN {NULL_MARKERS})" for c in BAR_VALUE_COLUMNS
    )
    reason = f"""CASE WHEN fault IS NOT NULL THEN fault
                      WHEN array_size(cells) != width THEN 'cell_count'
                      WHEN date IS NULL THEN 'bad_date'
                      WHEN {" OR ".join(bad_number_checks)} THEN 'bad_number' END"""
    # The generator blocks predicate pushdown. A filter on a plain column would be pushed down with
    # all of the parsing expressions inlined many times over.
    result_expr = f"inline(array(struct({reason} AS reason, date, {', '.join(BAR_VALUE_COLUMNS)})))"
    return lines.selectExpr(*source_columns, "line_no", "line_text", result_expr)


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed bars with their lineage columns."""
    return parsed.filter("reason IS NULL").select(
        "symbol", "date", *BAR_VALUE_COLUMNS, *LINEAGE_COLUMNS
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the files and lines that cannot be loaded, with the rejection reason."""
    rejected = parsed.filter("reason IS NOT NULL")
    return rejected.select("file_id", "line_no", "symbol", "reason", "line_text")


def unpivot_wide_rows(wide_df: DataFrame) -> DataFrame:
    """Unpivot parallel `headers` and `cells` arrays into one bar per download, symbol and date.

    Headers not of the form `<field>_<symbol>` are ignored, and a repeated header uses its first
    occurrence. The aggregation also removes duplicate rows, so no separate deduplication is needed.
    """
    entries = wide_df.selectExpr(
        "download_id", "date", "cells", "posexplode(headers) AS (i, header)"
    ).selectExpr(
        "download_id",
        "date",
        "i",
        "substring_index(header, '_', 1) AS field",
        "substring(header, length(substring_index(header, '_', 1)) + 2) AS symbol",
        f"{sql.nan_to_null('get(cells, i)')} AS value",
    )
    aggregations = {
        name: f"min_by(value, i) FILTER (WHERE field = '{field}')"
        for field, name in PROVIDER_FIELDS.items()
    }
    valid_entries = entries.filter(
        f"field IN {tuple(PROVIDER_FIELDS)} AND symbol != ''"
    )
    return valid_entries.groupBy("download_id", "symbol", "date").agg(
        *named_exprs(**aggregations)
    )


def unpivot_wide_columns(wide_df: DataFrame) -> DataFrame:
    """Unpivot a table with `Date` and `<field>_<symbol>` columns into one bar per symbol and row.

    The symbols are part of the schema, so this needs no shuffle.
    """
    name_parts = (name.partition("_") for name in wide_df.columns)
    symbols = sorted(
        {
            symbol
            for field, _, symbol in name_parts
            if symbol and field in PROVIDER_FIELDS
        }
    )
    if not symbols:
        raise ValueError("no column is named <field>_<symbol>")

    def column_or_null(name: str) -> str:
        return sql.nan_to_null(
            sql.quote_identifier(name) if name in wide_df.columns else "NULL"
        )

    bar_structs = (
        F.struct(
            F.lit(symbol).alias("symbol"),
            *named_exprs(date=f"CAST({PROVIDER_DATE} AS DATE)"),
            *named_exprs(
                **{
                    c: column_or_null(f"{field}_{symbol}")
                    for field, c in PROVIDER_FIELDS.items()
                }
            ),
        )
        for symbol in symbols
    )
    return wide_df.select(F.inline(F.array(*bar_structs)))


def _split_csv_line(line: str) -> str:
    return f"transform(split({line}, ','), cell -> trim(cell))"


def _parse_number(text: str) -> str:
    """Build SQL that parses a cell as a finite double, or null if it is not one."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"IF({text} RLIKE r'{NUMBER_PATTERN}' AND abs({value}) < DOUBLE('inf'), {value}, NULL)"
