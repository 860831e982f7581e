"""DuckDB reference queries for the CSV export jobs."""

from string import ascii_lowercase, ascii_uppercase

from regsift.schema import SOURCE_COLUMNS, SOURCE_HEADERS

_EXPECTED_HEADERS = list(SOURCE_HEADERS.values())
_NON_BLANK_LINES = """
SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1 AS is_header
FROM export_lines WHERE trim(line_text, ' ') <> ''"""

_QUOTED_TEXT = '"((?:[^"]|"")*)'
_UNQUOTE = f"""if(field[1] = '"', replace(regexp_extract(field, '{_QUOTED_TEXT}', 1), '""', '"'), field)"""
_VALUES_BY_POSITION = ", ".join(
    f"nullif(fields[{position}], '') AS {name}"
    for position, name in enumerate(SOURCE_COLUMNS, start=1)
)

READ_CSV_EXPORTS = f"""
SELECT file_name, {_VALUES_BY_POSITION}, len(fields) <> 13 AS malformed
FROM (
    SELECT file_name,
        [{_UNQUOTE} FOR field IN regexp_extract_all(',' || line_text, ',({_QUOTED_TEXT}"?|[^,]*)', 1)] AS fields
    FROM ({_NON_BLANK_LINES}) WHERE NOT is_header)"""

CHECK_EXPORT_FILES = f"""
WITH files AS (
    SELECT file_name, count(*) FILTER (NOT is_header) AS record_count,
        split(regexp_replace(coalesce(max(line_text) FILTER (is_header), ''), '^' || chr(65279), ''), ',') AS names
    FROM (SELECT DISTINCT file_name FROM export_lines) LEFT JOIN ({_NON_BLANK_LINES}) USING (file_name) GROUP BY file_name
), checked AS (
    SELECT file_name, record_count,
        nullif(array_to_string([x FOR x IN {_EXPECTED_HEADERS} IF NOT list_contains(names, x)], ','), '') AS missing_columns,
        names[1:13] = {_EXPECTED_HEADERS} AS in_order
    FROM files)
SELECT *, missing_columns IS NULL AND record_count > 0 AS passed FROM checked"""

INGEST_CHECKED_EXPORTS = f"""
SELECT * FROM ({READ_CSV_EXPORTS})
WHERE file_name IN (SELECT file_name FROM ({CHECK_EXPORT_FILES}) WHERE passed AND in_order)"""

_VALUES_BY_NAME = ", ".join(
    f"nullif(fields[list_position(names, '{header.lower()}')], '') AS {name}"
    for name, header in SOURCE_HEADERS.items()
)
NORMALIZE_EXPORT_FILES = f"""
WITH headers AS (
    SELECT file_name, if(len(split(line_text, ';')) > len(split(line_text, ',')), ';', ',') AS mark,
        regexp_replace(line_text, '^' || chr(65279), '') AS header
    FROM ({_NON_BLANK_LINES}) WHERE is_header
), records AS (
    SELECT file_name,
        [translate(trim(x, ' '), '{ascii_uppercase}', '{ascii_lowercase}') FOR x IN split(header, mark)] AS names,
        [{_UNQUOTE} FOR field IN if(mark = ';',
            regexp_extract_all(';' || line_text, ';({_QUOTED_TEXT}"?|[^;]*)', 1),
            regexp_extract_all(',' || line_text, ',({_QUOTED_TEXT}"?|[^,]*)', 1))] AS fields
    FROM ({_NON_BLANK_LINES}) JOIN headers USING (file_name) WHERE NOT is_header)
SELECT file_name, {_VALUES_BY_NAME}, len(fields) <> len(names) AS malformed
FROM records WHERE list_has_all(names, ['entityname', 'entitytype'])"""
