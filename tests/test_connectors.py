"""Tests for the options and rows passed to mocked Kafka and Elasticsearch connectors."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from fuelcast import schemas
from fuelcast.sources.stores import ServingTable
from fuelcast.sources.topic import open_topic
from fuelcast.streaming.intake import MESSAGE_ORDER
from fuelcast.streaming.upkeep import feed_search_index
from tests.builders import day, make_df, make_timestamp, write_rows
from tests.comparing import rows_of

# The hostnames are test placeholders.
TOPIC = "kafka://one.invalid:9092,two.invalid:9092/prices"
KAFKA_RECORDS_SCHEMA = (
    "offset bigint, key binary, value binary, timestamp timestamp, partition int"
)


@pytest.fixture
def sent(monkeypatch) -> list[tuple]:
    """Capture the path, options and rows of every Kafka or Elasticsearch write."""
    writes = []
    original_save = DataFrameWriter.save

    def mock_save(writer, path=None, **options) -> None:
        if options.get("format") in ("kafka", "es"):
            writes.append(
                (path, options, [row.asDict() for row in writer._df.collect()])
            )
        else:
            original_save(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    return writes


def test_kafka_records_get_unique_ids_and_sort_by_timestamp(spark):
    rows = [
        (5, b"k", b"late", make_timestamp(2), 0),
        (5, b"k", b"early", make_timestamp(1), 1),
    ]
    records = make_df(spark, KAFKA_RECORDS_SCHEMA, rows)
    with patch.object(DataStreamReader, "load", return_value=records) as mock_load:
        messages = open_topic(spark, TOPIC).stream("unused", limit=10)
    assert (
        messages.drop("arrival").dtypes == make_df(spark, schemas.MESSAGES, []).dtypes
    )
    first, second = messages.sort(*MESSAGE_ORDER).collect()
    assert (first.message_value, second.message_value) == (b"early", b"late")
    assert first.message_id != second.message_id
    assert mock_load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "subscribe": "prices",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 10,
    }


def test_kafka_batch_read_starts_from_earliest_offsets(spark):
    records = make_df(
        spark,
        KAFKA_RECORDS_SCHEMA,
        [(5, b"k", b"v", make_timestamp(1), partition) for partition in (0, 1)],
    )
    with patch.object(DataFrameReader, "load", return_value=records) as mock_load:
        messages = open_topic(spark, TOPIC).read()
    assert len(set(rows_of(messages, "message_id"))) == 2
    assert mock_load.call_args.kwargs["startingOffsets"] == "earliest"


def test_kafka_publish_writes_key_value_and_timestamp(spark, sent):
    open_topic(spark, TOPIC).publish(
        make_df(spark, KAFKA_RECORDS_SCHEMA, [(5, b"k", b"v", make_timestamp(1))]),
        "batch",
    )
    [(_, options, [row])] = sent
    assert options["topic"] == "prices"
    assert row.pop("timestamp").timestamp() == make_timestamp(1).timestamp()
    assert row == {"key": b"k", "value": b"v"}


def test_indexes_serving_table_rows_by_composite_key(spark, tmp_path, places, sent):
    key_fields = {"hash": "h", "snapshot_date": day(1), "line_no": 4, "registry_row": 2}
    table = ServingTable(spark, str(tmp_path / "serving/prices"))
    table.append(
        make_df(
            spark,
            schemas.SERVING_TABLE,
            [{**key_fields, "scored_at": make_timestamp(1)}],
        )
    )
    feed_search_index(spark, nodes="index.invalid", **places("serving", "state"))
    [(_, options, [row])] = sent
    assert row[options["es.mapping.id"]] == "prices/h/2024-01-01/4/2"


def test_indexes_only_valid_documents_by_doc_id(spark, tmp_path, places, sent):
    base_document = {
        "index_name": "prices",
        "station_id": "7",
        "price": 1.5,
        "scored_at": make_timestamp(1, 8),
    }
    documents = [
        {**base_document, "doc_id": n, "lon_lat": [15.0, lat]}
        for n, lat in ((1, 37), (2, 91))
    ]
    serving_path = write_rows(
        tmp_path / "served.parquet", schemas.SERVED_PRICES, documents
    )

    rejected_df = feed_search_index(
        spark, serving=serving_path, nodes="index.invalid", **places("state")
    )
    assert rows_of(rejected_df, "doc_id") == [(2,)]
    [(index, options, [row])] = sent
    assert (index, row[options["es.mapping.id"]]) == ("prices", 1)
    assert (row["idImpianto"], row["prezzo"], row["Location"]) == (
        "7",
        1.5,
        [15.0, 37.0],
    )
    assert row["@timestamp"] == "2024-01-01 08:00:00"
