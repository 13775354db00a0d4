SELECT
  response_id, position, number, person.craft, person.name,
  person.name || ' is currently in space flying on the ' || person.craft || '! Hello! :)' AS message
FROM (
  SELECT
    response_id, number, unnest(people) AS person,
    CAST(generate_subscripts(people, 1) - 1 AS INTEGER) AS position
  FROM (${crew_payload_fields})
)
