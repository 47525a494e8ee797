"""Tests for publishing, loading and triaging input. Keys and malformed messages are synthetic."""

import hmac
import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fuelcast import schemas
from fuelcast.functions.hashing import hmac_sha256
from fuelcast.jobs import ingest
from fuelcast.operators import envelopes
from fuelcast.plans.registry_sql import REFRESH_REGISTRY
from fuelcast.sources.dataset import EXTRACTS, REGISTRY
from fuelcast.sources.inputs import read_registry, read_table
from fuelcast.streaming.landing import publish_files
from tests.builders import (
    day,
    envelope,
    make_df,
    write_landing_file,
    make_timestamp,
    make_price_file,
    write_rows,
)
from tests.comparing import assert_matches_sql, connect, rows_of
from tests.interruptions import run_with_interruptions


@pytest.mark.parametrize("key", ["", "clé", "k" * 64, "k" * 65])
def test_hmac_sha256_matches_standard_library(spark, key):
    texts = ["", "a\r\n", "città 😀"]
    digests_df = make_df(spark, "text string", zip(texts)).select(
        "text", hmac_sha256("text", key)
    )
    assert rows_of(digests_df) == [
        (text, hmac.new(key.encode(), text.encode(), "sha256").hexdigest())
        for text in texts
    ]


def test_publishes_each_fetched_file_once_with_body_intact(
    spark, tmp_path, places, caplog
):
    body = 'città 😀 "\\ \x00\t\r\n\u2028'
    write_landing_file(
        tmp_path / "landing/north/1/prices.csv", body, make_timestamp(1, 11)
    )
    write_landing_file(
        tmp_path / "landing/north/2/prices.csv", "x" * 500, make_timestamp(1, 12)
    )

    def publish():
        paths = places("landing", "topic", "state")
        return publish_files(spark, fingerprint_key="k", max_message_bytes=400, **paths)

    publish()
    write_landing_file(
        tmp_path / "landing/south/3/prices.csv", body, make_timestamp(1, 22)
    )
    assert rows_of(
        run_with_interruptions(publish), "file_path", "body_bytes", "published"
    ) == [
        ("north/1/prices.csv", len(body.encode()), True),
        ("north/2/prices.csv", 500, False),
        ("south/3/prices.csv", len(body.encode()), True),
    ]
    assert "1 oversize files" in caplog.text

    messages = rows_of(read_table(spark, str(tmp_path / "topic"), schemas.MESSAGES))
    for (_, key, value, _), hour in zip(messages, (11, 22), strict=True):
        payload = json.loads(value)
        assert datetime.fromisoformat(payload.pop("@timestamp")) == make_timestamp(
            1, hour
        )
        assert payload == {
            "event": {"original": body},
            "hash": key.decode(),
            "@version": 1,
        }


def test_empty_and_hidden_files_get_one_receipt_each(spark, tmp_path, places):
    landing_dir = tmp_path / "a landing%20folder"
    paths = {"landing": str(landing_dir), **places("topic", "state")}
    bodies = {
        "a.csv": "a",
        "empty.csv": "",
        "_b.csv": "bb",
        "feed/1/.c.csv": "ccc",
        "_d=1": "d",
    }
    for name, body in {
        **bodies,
        "feed/_temporary/e.csv": "",
        "feed/.f.csv.crc": "f",
    }.items():
        write_landing_file(landing_dir / name, body)
    publish_files(spark, fingerprint_key="k", **paths)

    bodies["feed/2/empty.csv"] = ""
    write_landing_file(landing_dir / "feed/2/empty.csv", "")
    receipts_df = run_with_interruptions(
        lambda: publish_files(spark, fingerprint_key="k", **paths)
    )
    assert rows_of(receipts_df, "file_path", "body_bytes", "ingested_at") == sorted(
        (name, len(body), make_timestamp(1).replace(tzinfo=None))
        for name, body in bodies.items()
    )


def test_zero_byte_archive_is_reported_unreadable(spark, tmp_path, places):
    write_landing_file(tmp_path / "archives/q1.tar.gz", b"")
    manifest_df = ingest.unpack(spark, **places("archives", "output"))
    assert rows_of(manifest_df, "archive_name", "readable") == [("q1.tar.gz", False)]


def test_decodes_very_large_envelope(spark):
    prefix = F.lit('{"hash":"h","event":{"original":"')
    suffix = F.lit('"}}')
    value = F.concat(prefix, F.repeat("id", 21_000_000), suffix)
    decoded_df = envelopes.decode(
        spark.range(1).select(value.cast("binary").alias("message_value"))
    )
    assert rows_of(decoded_df.select("defect", F.length("body"))) == [
        (None, 21_000_000)
    ]


def test_loads_each_file_once_despite_interruptions(spark, tmp_path, places):
    first_body = make_price_file(day(1), "1;Benzina;1.8;1;x;extra", "1;Benzina;1.8;1;x")
    write_landing_file(tmp_path / "landing/a/1.csv", first_body)
    ingest.load_files(spark, **places("landing", "output"))

    write_landing_file(tmp_path / "landing/b/1.csv", first_body, make_timestamp(2))
    write_landing_file(
        tmp_path / "landing/b/2.csv",
        make_price_file(day(2), "2;Gasolio;1.7;1;x"),
        make_timestamp(2),
    )
    lines_df = run_with_interruptions(
        lambda: ingest.load_files(spark, **places("landing", "output"))
    )
    assert rows_of(lines_df, "file_path", "line_no", "snapshot_date") == [
        ("a/1.csv", 1, day(1)),
        ("b/2.csv", 0, day(2)),
    ]
    assert any("/snapshot_date=2024-01-02/" in file for file in lines_df.inputFiles())
    rejected_df = read_table(
        spark, f"{tmp_path}/output/rejected", "file_path string, line_no bigint"
    )
    assert rows_of(rejected_df) == [("a/1.csv", 0)]


def test_triage_accepts_only_complete_json_objects(spark, tmp_path, places):
    valid_envelope = envelope("h", "1\n2\n3")
    cases = [
        (valid_envelope + b" x", "not_json"),
        (valid_envelope + b"," + valid_envelope, "not_json"),
        (valid_envelope + b',{"hash":"0"}]', "not_json"),
        (b"[" + valid_envelope + b"]", "not_json"),
        (valid_envelope.replace(b'"', b"'"), "not_json"),
        (valid_envelope.replace(b": 1}", b": NaN}"), "not_json"),
        (valid_envelope.replace(b"3", b"\xc3"), "not_json"),
        (None, "no_value"),
        (b'{"event": [1], "hash": "h"}', "incomplete"),
        (
            b' {"@timestamp":{}, "more":[], "event":{"original":"\\n\\n3"}, "hash":"h"}\n',
            "new",
        ),
        (valid_envelope, "repeat"),
        (envelope("H", "1\n2\n"), "no_lines"),
    ]
    rows = [
        (message_id, b"key", value, make_timestamp(1))
        for message_id, (value, _) in enumerate(cases)
    ]
    topic_path = write_rows(tmp_path / "topic.parquet", schemas.MESSAGES, rows)

    statuses_df = ingest.triage_topic(spark, topic=topic_path, **places("quarantine"))
    assert [row[1] for row in rows_of(statuses_df)] == [status for _, status in cases]
    quarantined_df = read_table(spark, str(tmp_path / "quarantine"), schemas.MESSAGES)
    assert [row[:3] for row in rows_of(quarantined_df)] == [row[:3] for row in rows[:9]]


def test_registry_update_handles_out_of_order_and_replayed_extracts(
    spark, tmp_path, odd_dataset, places
):
    extracts = (
        pq.read_table(EXTRACTS.path(odd_dataset)).sort_by("extracted_on").to_pylist()
    )
    older, newer = extracts[:40], extracts[40:]
    for batch_no, batch in enumerate([newer, older, older]):
        stored_df = ingest.update_registry(
            spark,
            registry=REGISTRY.path(odd_dataset),
            extracts=write_rows(
                tmp_path / f"{batch_no}.parquet", EXTRACTS.schema, batch
            ),
            **places("registry_store"),
        )
    assert_matches_sql(stored_df.drop("row_no"), REFRESH_REGISTRY, connect(odd_dataset))
    assert (
        read_registry(spark, str(tmp_path / "registry_store")).count()
        == stored_df.count()
    )


def test_imports_registry_from_publisher_station_list(spark, tmp_path, places):
    source_row = {
        "idImpianto": 7,
        "Gestore": "m",
        "Bandiera": "b",
        "Tipo Impianto": "Stradale",
        "Nome Impianto": "n",
        "Indirizzo": "a",
        "Comune": "t",
        "Provincia": "p",
        "Latitudine": "37.5",
        "Longitudine": "NULL",
    }
    pq.write_table(pa.Table.from_pylist([source_row]), tmp_path / "stations.parquet")
    ingest.import_registry(
        spark, stations=str(tmp_path / "stations.parquet"), **places("registry")
    )
    assert rows_of(read_registry(spark, str(tmp_path / "registry"))) == [
        (0, 7, "m", "b", "Stradale", "n", "a", "t", "p", 37.5, None)
    ]
