"""DuckDB reference queries for the ingestion jobs."""

from creditloom.plans.inputs_sql import number

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def _text_field(name: str) -> str:
    return f"nullif(cells[list_position(header, '{name}')], '')"


def _integer_field(name: str, data_type: str) -> str:
    decimal_expr = f"try_cast(trim({_text_field(name)}) AS DECIMAL(38, 18))"
    is_integer = f"{number(_text_field(name))} % 1 = 0 AND {decimal_expr} % 1 = 0"
    return f"CASE WHEN {is_integer} THEN try_cast({decimal_expr} AS {data_type}) END AS {name}"


_UPLOADS = f"""
    lines AS (
        SELECT file_id, line_no,
               CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
                   if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
                   FOR cell IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)
               ] END AS cells
        FROM upload_lines WHERE line_text <> ''),
    files AS (
        SELECT file_id, coalesce(cells, []) AS header,
               [name FOR name IN ['customer_id', 'amount', 'start_time']
                IF NOT list_contains(coalesce(cells, []), name)] AS lacking
        FROM (SELECT DISTINCT file_id FROM upload_lines)
        LEFT JOIN (SELECT * FROM lines WHERE line_no = 1) USING (file_id)),
    records AS (
        SELECT *, coalesce(len(cells) = len(header), false) AS well_formed
        FROM files LEFT JOIN (SELECT * FROM lines WHERE line_no > 1) USING (file_id))"""

CHECK_UPLOAD_FILES = f"""
WITH {_UPLOADS}
SELECT file_id, len(header)::INT AS header_cells,
       coalesce(array_to_string(lacking, ','), '') AS missing_columns, len(lacking) = 0 AS accepted,
       count(line_no) AS record_count, count(line_no) FILTER (NOT well_formed) AS ill_formed_count,
       count({_text_field("amount")}) FILTER (well_formed AND {number(_text_field("amount"))} IS NULL)
           AS bad_amount_count
FROM records GROUP BY file_id, header, lacking
"""

RESOLVE_UPLOAD_TARGETS = f"""
WITH {_UPLOADS},
    sourced AS (
        SELECT *, coalesce([name FOR name IN ['is_high_risk', 'fraud_result', 'amount']
                            IF list_contains(header, name)][1], 'none') AS target_source
        FROM records),
    targets AS (
        SELECT *, {number("cells[list_position(header, target_source)]")} AS given,
               CASE WHEN target_source = 'amount' THEN if(given < 0, 1, 0)
                    WHEN target_source <> 'none' AND given IN (0, 1) THEN given END AS target
        FROM sourced)
SELECT file_id, target_source, count(*) FILTER (well_formed AND target = 1) AS bad_count,
       count(*) FILTER (well_formed AND target = 0) AS good_count,
       count(*) FILTER (well_formed AND target IS NULL) AS unknown_count,
       bad_count > 0 AND good_count > 0 AS usable
FROM targets GROUP BY file_id, target_source
"""

INGEST_TRANSACTION_FILES = f"""
WITH {_UPLOADS}
SELECT file_id, line_no, {_integer_field("transaction_id", "BIGINT")}, {_text_field("account_id")} AS account_id,
       {_text_field("customer_id")} AS customer_id, {_text_field("currency_code")} AS currency_code,
       {_integer_field("country_code", "INT")}, {_text_field("provider_id")} AS provider_id,
       {_text_field("product_id")} AS product_id, {_text_field("product_category")} AS product_category,
       {_text_field("channel_id")} AS channel_id, {number(_text_field("amount"))} AS amount,
       {number(_text_field("txn_value"))} AS txn_value, {_text_field("start_time")} AS start_time,
       {_integer_field("pricing_strategy", "INT")}, {_integer_field("fraud_result", "INT")},
       {_text_field("memo")} AS memo
FROM records WHERE well_formed AND len(lacking) = 0
"""
