"""Tests for the corpus operators' command-line interface."""

import pytest

from fuelcast.llm import __main__ as command_line


def test_writes_query_result_to_parquet(spark, small_dataset, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["chat_texts", small_dataset, str(tmp_path / "chats")])
    assert (
        spark.read.parquet(str(tmp_path / "chats"))
        .first()
        .formatted.startswith("<|start|>")
    )


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in command_line.QUERIES)
