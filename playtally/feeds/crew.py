"""Parse stored crew feed responses, with a fallback payload for invalid ones."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    format_string,
    from_json,
    get,
    isnotnull,
    lit,
    posexplode,
    when,
    xxhash64,
)

from playtally.functions.columns import pushdown_barrier

PAYLOAD_SCHEMA = (
    "struct<number: bigint, people: array<struct<craft: string, name: string>>>"
)

# Payload used in place of an invalid response.
FALLBACK_PAYLOAD = {
    "number": 12,
    "people": [
        {"craft": "Station A" if i <= 9 else "Station B", "name": f"Crew {i}"}
        for i in range(1, 13)
    ],
}

# Downstream consumers expect this wording. Arguments: name, craft, greeting.
MESSAGE_TEMPLATE = "%s is currently in space flying on the %s! %s"
GREETING = "Hello! :)"

_FIRST_ERROR_STATUS = 400
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _parse_strict_json(body: Column) -> tuple[Column, Column]:
    """Parse `body` inside an envelope, and return the envelope and its expected sentinel.

    `from_json` ignores trailing content after the first value. To detect it, the body is wrapped in
    an array and followed by a sentinel that it cannot contain: its own hash. The sentinel is the
    second item only if the body is exactly one JSON value.
    """
    sentinel = xxhash64(body)
    envelope = concat(lit('{"items":['), body, lit(',{"number":'), sentinel, lit("}]}"))
    return (
        from_json(
            envelope,
            f"items array<{PAYLOAD_SCHEMA}>, corrupt string",
            _STRICT_JSON_OPTIONS,
        ),
        sentinel,
    )


def parse_payloads(
    responses: DataFrame, fallback: dict = FALLBACK_PAYLOAD
) -> DataFrame:
    """Parse `number` and `people` from each response, using `fallback` for invalid responses.

    A response is valid if it has no error status and is a JSON object with an integer `number`
    and a `people` array of objects. `number` need not match the array's length. Invalid responses
    are flagged in `used_fallback`.
    """
    envelope, sentinel = _parse_strict_json(col("body"))
    parsed = responses.select("*", pushdown_barrier(envelope=envelope, mark=sentinel))
    items = col("envelope.items")
    payload = get(items, 0)
    is_valid = (
        (col("status_code") < _FIRST_ERROR_STATUS)
        & col("envelope.corrupt").isNull()
        & (get(items, 1)["number"] == col("mark"))
        & payload["number"].isNotNull()
        & forall(payload["people"], isnotnull)
    ).eqNullSafe(True)
    fallback_payload = from_json(lit(json.dumps(fallback)), PAYLOAD_SCHEMA)
    return parsed.select(
        "response_id",
        (~is_valid).alias("used_fallback"),
        when(is_valid, payload).otherwise(fallback_payload).alias("payload"),
    ).select("response_id", "used_fallback", "payload.*")


def format_messages(payloads: DataFrame, greeting: str = GREETING) -> DataFrame:
    """Return one row per person in each payload; `message` is null if name or craft is null."""
    people = payloads.select("*", posexplode("people").alias("position", "person"))
    name = col("person.name")
    craft = col("person.craft")
    message = when(
        name.isNotNull() & craft.isNotNull(),
        format_string(MESSAGE_TEMPLATE, name, craft, lit(greeting)),
    )
    return people.select(
        "response_id", "position", "number", craft, name, message.alias("message")
    )
