WITH documents AS (
  SELECT response_id, CASE WHEN status_code < 400 THEN TRY_CAST(body AS JSON) END AS doc
  FROM crew_responses
), judged AS (
  SELECT *, coalesce(
    json_type(doc, '$.number') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(doc ->> '$.number' AS BIGINT) IS NOT NULL
    AND json_type(doc, '$.people') = 'ARRAY'
    AND len([t FOR t IN json_type(doc, '$.people[*]') IF t <> 'OBJECT']) = 0,
    false
  ) AS usable
  FROM documents
)
SELECT
  response_id,
  NOT usable AS used_fallback,
  CASE WHEN usable THEN TRY_CAST(doc ->> '$.number' AS BIGINT) ELSE 12 END AS number,
  CASE WHEN usable
    THEN [{'craft': p ->> 'craft', 'name': p ->> 'name'} FOR p IN json_extract(doc, '$.people[*]')]
    ELSE [
      {'craft': if(n <= 9, 'Station A', 'Station B'), 'name': 'Crew ' || n} FOR n IN range(1, 13)
    ]
  END AS people
FROM judged
