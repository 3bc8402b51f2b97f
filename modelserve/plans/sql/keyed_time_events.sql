-- Keyed time-series values and their comma-separated line.  Doubles print as
-- their shortest round-trip digits, in scientific form (d.dddEn) when nonzero
-- and below 1e-3 or at least 1e7.
WITH parts AS (
    SELECT epoch_ms, series_key, series_value,
           CAST(abs(series_value) AS VARCHAR) AS s
    FROM timed_values
), split AS (
    SELECT *,
           split_part(s, 'e', 1) AS mant,
           CASE WHEN contains(s, 'e') THEN CAST(split_part(s, 'e', 2) AS INTEGER) ELSE 0 END AS e
    FROM parts
), digits AS (
    SELECT *,
           split_part(mant, '.', 1) || split_part(mant, '.', 2) AS all_digits,
           length(split_part(mant, '.', 1)) AS int_len
    FROM split
), shaped AS (
    SELECT *,
           e + int_len - (length(all_digits) - length(ltrim(all_digits, '0'))) - 1 AS exp10,
           coalesce(nullif(rtrim(ltrim(all_digits, '0'), '0'), ''), '0') AS sig
    FROM digits
), text AS (
    SELECT epoch_ms, series_key, series_value,
           CASE
               WHEN series_value IS NULL THEN 'null'
               WHEN isnan(series_value) THEN 'NaN'
               WHEN isinf(series_value) THEN CASE WHEN series_value > 0 THEN 'Infinity' ELSE '-Infinity' END
               WHEN series_value = 0 OR (abs(series_value) >= 0.001 AND abs(series_value) < 10000000)
                   THEN CAST(series_value AS VARCHAR)
               ELSE (CASE WHEN series_value < 0 THEN '-' ELSE '' END) || substr(sig, 1, 1) || '.'
                    || coalesce(nullif(substr(sig, 2), ''), '0') || 'E' || CAST(exp10 AS VARCHAR)
           END AS value_text
    FROM shaped
)
SELECT epoch_ms, series_key, series_value,
       CAST(epoch_ms AS VARCHAR) || ',' || coalesce(series_key, 'null') || ',' || value_text AS line
FROM text
