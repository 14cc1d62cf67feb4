"""DuckDB reference SQL for the queries over raw CSV files."""

from __future__ import annotations

from trainframe.sources.typed_tables import NULL_MARKERS

WINE_CSV_SCHEMA = rf"""
WITH
files AS (
    SELECT file_id,
           list_transform(
               regexp_extract_all(
                   regexp_replace(try(decode(content)), '^' || chr(65279), ''),
                   '(?:"[^"]*"|[^"\r\n])+'),
               lambda line: list_transform(
                   regexp_extract_all(';' || line, ';((?:"[^"]*"|[^";])*)', 1),
                   lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f))) AS lines
    FROM csv_files WHERE dataset = 'wines'),
places AS (
    SELECT file_id, lines[1] AS header, generate_subscripts(lines[1], 1) AS place,
           list_filter(lines[2:], lambda fields: len(fields) <= len(lines[1])) AS records,
           len(lines) = 1 AS is_bare
    FROM files WHERE len(lines[1]) > 1),
cells AS (
    SELECT *, header[place] AS column_name,
           len(list_filter(header[:place], lambda name: name = header[place]))::INT AS occurrence,
           list_filter(list_transform(records, lambda fields: trim(fields[place], ' ')),
                       lambda f: f NOT IN {NULL_MARKERS}) AS filled
    FROM places WHERE is_bare OR len(records) > 0),
counts AS (
    SELECT column_name, occurrence, min([file_id, place]) AS first_place,
           sum(len(records))::BIGINT AS n_records, sum(len(filled))::BIGINT AS n_values,
           sum(len(list_filter(filled, lambda f: regexp_full_match(f, '[+-]?\d+')
               AND try_cast(f AS BIGINT) IS NOT NULL))) AS n_integers,
           sum(len(list_filter(filled, lambda f: NOT regexp_full_match(f, '[+-]?\d+')
               AND regexp_full_match(f, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)')
           ))) AS n_fractions,
           sum(len(list_filter(filled, lambda f: lower(f) IN ('true', 'false')))) AS n_booleans
    FROM cells GROUP BY column_name, occurrence),
judged AS (
    SELECT *, n_values - greatest(n_integers + n_fractions, n_booleans) AS n_others,
           n_values = 0 OR 100 * n_others > 5 * n_values AS is_text
    FROM counts)
SELECT column_name, occurrence,
       CASE WHEN is_text THEN 'string' WHEN 2 * n_booleans > n_values THEN 'boolean'
            WHEN n_fractions > 0 THEN 'double' ELSE 'bigint' END AS inferred_type,
       n_records, n_values, if(is_text, 0, n_others)::BIGINT AS n_misfits,
       first_place[1] AS first_file_id, first_place[2]::INT AS first_position
FROM judged"""
