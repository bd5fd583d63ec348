"""Tests that file writes are atomic and idempotent across task failures and retries."""

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext

from rollbook.defaults import RUN_TIME
from rollbook.llm import tasks, token_files, warc_writer
from rollbook.llm.queries import export_tokens
from rollbook.llm.warc_reader import read_records
from tests.llm.corpus import PAGE_SCHEMA, Document, documents, generate_text
from tests.support import collect_multiset, make_df


class NoOverwriteFileSystem(LocalFileSystem):
    def move(self, source: str, target: str) -> None:
        if self.get_file_info(target).is_file:
            raise OSError(f"{target} exists")
        super().move(source, target)


def fail_first_attempts(monkeypatch, module, writer_name: str) -> None:
    """Patch the module's writer so that each task's first attempt fails just after writing its files."""
    original_write = getattr(module, writer_name)

    def write_and_fail(*args):
        yield from original_write(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("this attempt is lost")

    monkeypatch.setattr(module, writer_name, write_and_fail)


def test_retry_succeeds_on_filesystem_without_overwrite(tmp_path, monkeypatch):
    monkeypatch.setattr(tasks, "locate", lambda uri: (NoOverwriteFileSystem(), uri))
    for _ in range(2):
        with tasks.whole_file(str(tmp_path), "part") as file:
            file.write(b"content")
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "part": b"content"
    }


def test_failed_write_or_rename_raises_and_leaves_no_files(tmp_path):
    with pytest.raises(ConnectionError), tasks.whole_file(
        str(tmp_path), "part"
    ) as file:
        file.write(b"half")
        raise ConnectionError("the input is lost")
    with pytest.raises(OSError), tasks.whole_file(str(tmp_path), "absent/part") as file:
        file.write(b"content")
    assert not list(tmp_path.iterdir())


def test_token_export_recovers_from_task_failures(spark, tmp_path, monkeypatch):
    docs_df = documents(
        spark, [Document(doc_id, generate_text(doc_id, 20)) for doc_id in range(30)]
    )
    expected = collect_multiset(export_tokens(docs_df))
    fail_first_attempts(monkeypatch, token_files, "_write_shard")
    assert collect_multiset(export_tokens(docs_df, str(tmp_path))) == expected


def test_warc_writer_recovers_from_task_failures(spark, tmp_path, monkeypatch):
    pages = [
        (page_id, f"https://example.org/{page_id}", generate_text(page_id, 20))
        for page_id in range(30)
    ]
    fail_first_attempts(monkeypatch, warc_writer, "_write_file")
    assert (
        warc_writer.write_archives(
            make_df(spark, PAGE_SCHEMA, pages).repartition(3), str(tmp_path), RUN_TIME
        )
        == 90
    )
    assert collect_multiset(read_records(spark, str(tmp_path)), "target_uri") == {
        (url,): 3 for _, url, _ in pages
    }
