-- Each record of `files` once per column of its header, with the value in every type that fits.
WITH cells AS (
  SELECT
    object_key, record_number, len(fields) > len(header) AS surplus,
    unnest(header) AS name, unnest(list_resize(texts, len(header))) AS text
  FROM (${csv_rows})
  WHERE record_number > 0
)
SELECT
  *,
  TRY_CAST(regexp_extract(text, '^(-?[0-9]{1,18})(\.0)?$', 1) AS BIGINT) AS as_integer,
  TRY_CAST(regexp_extract(
    text,
    '^(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$',
    1
  ) AS TIMESTAMP) AS as_time
FROM cells
