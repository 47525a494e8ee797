"""Encode and decode the JSON envelopes used to publish whole price files to the topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast import schemas
from fuelcast.functions.hashing import hmac_sha256
from fuelcast.functions.times import format_iso_timestamp
from fuelcast.operators.joins import join_lookup
from fuelcast.operators.price_files import strip_preamble
from fuelcast.operators.ranking import first_row_per_group

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # By default the parser treats strings over 20 million characters as a syntax error.
    "maxStringLen": str(2**31 - 1),
}


def with_fingerprint(files: DataFrame, key: str) -> DataFrame:
    """Add `hash`, an HMAC-SHA256 of `body` that identifies files with identical text."""
    return files.withColumn("hash", hmac_sha256("body", key))


def encode(files: DataFrame) -> DataFrame:
    """Add `envelope`, the JSON message for a fingerprinted file."""
    envelope = F.struct(
        format_iso_timestamp("fetched_at").alias("@timestamp"),
        F.struct(F.col("body").alias("original")).alias("event"),
        "hash",
        F.lit(1).alias("@version"),
    )
    return files.withColumn("envelope", F.to_json(envelope))


def decode(messages: DataFrame) -> DataFrame:
    """Add each message's `hash`, `body` and `published_at`, and its `defect` if it is invalid.

    The defects are `no_value`, `not_json` and `incomplete`. Malformed input never raises an error.
    """
    # Filters are not pushed through a generator, so the JSON is parsed once, not once per filter.
    parsed = messages.withColumn(
        "envelope", F.explode(F.array(_parse_envelope(F.col("message_value"))))
    )
    envelope = F.col("envelope")
    file_hash = envelope["hash"]
    body = envelope["event"]["original"]
    defect = (
        F.when(F.col("message_value").isNull(), "no_value")
        .when(envelope.isNull(), "not_json")
        .when(file_hash.isNull() | body.isNull(), "incomplete")
    )
    published_at = envelope["@timestamp"].try_cast("timestamp")
    columns = {
        "hash": file_hash,
        "body": body,
        "published_at": published_at,
        "defect": defect,
    }
    return parsed.withColumns(columns).drop("envelope")


def extract_files(messages: DataFrame) -> DataFrame:
    """Return the valid messages, replacing their raw bytes with the file's `hash` and `body`."""
    valid_messages = decode(messages).where(F.col("defect").isNull())
    return valid_messages.drop("message_key", "message_value", "published_at", "defect")


def extract_distinct_files(
    messages: DataFrame, order_by: Sequence[str] = ("message_id",)
) -> DataFrame:
    """Extract files and deduplicate them by `hash`, keeping the first message for each."""
    return first_row_per_group(extract_files(messages), ["hash"], order_by)


def inspect_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and select the triage columns, keeping raw bytes only for invalid ones."""
    is_valid = F.col("defect").isNull()
    return strip_preamble(decode(messages)).select(
        "message_id",
        "received_at",
        "defect",
        F.when(is_valid, F.col("hash")).alias("hash"),
        (F.col("body") != "").alias("has_lines"),
        F.when(~is_valid, F.col("message_key")).alias("message_key"),
        F.when(~is_valid, F.col("message_value")).alias("message_value"),
    )


def classify_messages(inspected: DataFrame) -> DataFrame:
    """Assign each inspected message a `status`: its defect, `repeat`, `no_lines` or `new`."""
    valid_messages = inspected.where(F.col("defect").isNull()).select(
        "message_id", "hash", "has_lines"
    )
    first_ids = valid_messages.groupBy("hash").agg(
        F.min("message_id").alias("first_message_id")
    )
    status = (
        F.when(F.col("message_id") > F.col("first_message_id"), "repeat")
        .when(~F.col("has_lines"), "no_lines")
        .otherwise("new")
    )
    classified = join_lookup(valid_messages, first_ids, ["hash"]).select(
        "message_id", status.alias("status"), "hash", "first_message_id"
    )
    invalid_messages = inspected.where(F.col("defect").isNotNull())
    return classified.unionByName(
        invalid_messages.select("message_id", F.col("defect").alias("status")),
        allowMissingColumns=True,
    )


def _parse_envelope(value: Column) -> Column:
    """Parse the envelope in `value`, returning null unless it is exactly one UTF-8 JSON object.

    `from_json` ignores trailing content after the first object. To detect it, the value is parsed
    in a two-element array and accepted only if a checksum sentinel directly follows it.
    """
    text = value.cast("string")
    checksum = F.crc32(value).cast("string")
    json_array = F.concat(F.lit("["), text, F.lit(',{"hash":"'), checksum, F.lit('"}]'))
    parsed = F.from_json(json_array, f"array<{schemas.ENVELOPE}>", _STRICT_JSON_OPTIONS)

    def get_envelope_if_valid(elements: Column) -> Column:
        is_single_object = (F.size(elements) == 2) & (
            F.get(elements, 1)["hash"] == checksum
        )
        return F.when(is_single_object & F.is_valid_utf8(text), F.get(elements, 0))

    return F.transform(F.array(parsed), get_envelope_if_valid)[0]
