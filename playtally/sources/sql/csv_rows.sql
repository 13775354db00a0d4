-- The header, as row 0, and the records of each file in the relation `files`.
WITH texts AS (
  SELECT object_key, regexp_extract_all(
    regexp_replace(body, '^\x{FEFF}', '') || chr(13) || chr(10), '(?:"[^"]*"|[^"\n])*\n'
  ) AS lines
  FROM files
), filled AS (
  SELECT
    object_key,
    [regexp_replace(l, '\r?\n$', '') FOR l IN lines IF NOT regexp_full_match(l, '\r?\n')] AS lines
  FROM texts
), numbered AS (
  SELECT object_key, generate_subscripts(lines, 1) - 1 AS record_number, unnest(lines) AS line
  FROM filled
), split AS (
  SELECT object_key, record_number, [
    CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
    FOR f IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)
  ] AS fields
  FROM numbered
)
SELECT
  *,
  first_value(fields) OVER (PARTITION BY object_key ORDER BY record_number) AS header,
  [
    CASE WHEN f NOT IN (
      '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'None', 'null', 'NULL', 'NaN',
      'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN f END
    FOR f IN fields
  ] AS texts
FROM split
