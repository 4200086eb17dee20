import json
import sys
from contextlib import nullcontext
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerloom.errors import EmptyListingError
from ledgerloom.plans.ingest import store_words
from ledgerloom.plans.mirror import MirrorRun, sync_bucket, read_mirrored_objects
from ledgerloom.queries.statements import decode_pdf_statements, unreadable_uploads
from ledgerloom.schemas import INBOX_OBJECTS, UNREADABLE_FILES
from ledgerloom.sources import filesystem
from ledgerloom.sources.decoders import decode_statement, decode_word_dump
from ledgerloom.sources.documents import (
    PAGES_PER_SPLIT,
    MAX_SPLITS_PER_DOCUMENT,
    decode_files,
    decode_objects,
)
from ledgerloom.sources.folders import (
    describe_folder,
    list_folder,
    get_latest_files,
    read_files,
)
from ledgerloom.sources.stores import reach
from tests.building import (
    at,
    make_df,
    make_page_words,
    write_file,
    make_word_dump,
    write_table,
)
from tests.comparing import assert_same_rows, to_multiset, records
from tests.one_by_one import parse_word_dumps

KEYS = [
    *("plain.pdf", ".hidden", "_upload.pdf", "a/_b/.c/d/e/deep", "a/копия (1).PDF"),
    *("a b/#1 100%+%20.pdf", "x/[1]*{a,b}?.gz", "t/12:30.pdf"),
]


def make_dump_with_word(word_json: str) -> bytes:
    return (
        '{"pages": [{"words": [{"text": "ok", "x0": 1, "top": 1}, ' + word_json + "]}]}"
    ).encode()


# Synthetic examples of corrupt files and unsupported formats.
UNREADABLE = {
    "empty": b"",
    "cut off": make_word_dump({1: "a@1"})[:-3],
    "image": b"\xff\xd8\xff\xe0",
    "other encoding": '{"pages": []}'.encode("utf-16"),
    "two objects": b'{"pages": []} {"pages": []}',
    "array": b'[{"pages": []}]',
    "other json": b'{"theme": "dark"}',
    "pages as object": b'{"pages": {}}',
    "null page": b'{"pages": [null]}',
    "words as text": b'{"pages": [{"words": ""}]}',
    "endless nesting": b"[" * 200_000,
    "number as text": make_dump_with_word('{"text": 5, "x0": 1, "top": 1}'),
    "text as number": make_dump_with_word('{"text": "a", "x0": "1", "top": 1}'),
    "flag as number": make_dump_with_word('{"text": "a", "x0": true, "top": 1}'),
    "not a number": make_dump_with_word('{"text": "a", "x0": NaN, "top": 1}'),
    "missing top": make_dump_with_word('{"text": "a", "x0": 1}'),
    "half a character": make_dump_with_word('{"text": "\\ud83d", "x0": 1, "top": 1}'),
}


def test_lists_and_reads_all_files_regardless_of_name(spark, tmp_path):
    folder = tmp_path / "in box #1 %41"
    files = [
        {"source_file": key, "content": b"x" * size, "last_modified": at(size / 8000)}
        for size, key in enumerate(KEYS)
    ]
    for file in files:
        write_file(folder, *file.values())
    (folder / "empty" / "folder").mkdir(parents=True)
    assert_same_rows(
        read_files(describe_folder(spark, str(folder)), str(folder)),
        [
            file
            | {
                "size_bytes": len(file["content"]),
                "last_modified_iso": file["last_modified"].isoformat(),
            }
            for file in files
        ],
    )


def test_latest_file_truncates_timestamps_to_milliseconds_and_breaks_ties_by_smallest_key(
    spark, tmp_path
):
    for key, microsecond in {"a": 999, "b/é": 1999, "b/z": 1000}.items():
        write_file(tmp_path, key, b"", at(0).replace(microsecond=microsecond))
    (latest_file,) = records(get_latest_files(describe_folder(spark, str(tmp_path))))
    assert (latest_file["source_file"], latest_file["last_modified_iso"]) == (
        "b/z",
        "2025-01-01T00:00:00.001000+00:00",
    )


@pytest.mark.parametrize("name", ["", "absent"])
def test_listing_empty_or_missing_folder_raises(spark, tmp_path, name):
    with pytest.raises(EmptyListingError):
        list_folder(spark, str(tmp_path / name))


def test_stores_words_and_quarantines_unreadable_files(warehouse, tmp_path):
    lines = {1.5: "a@1 a@1", 2: "ĸ\u00a0@-2.25"}
    readable = {
        "_twin": make_word_dump({}, lines),
        "twin": make_word_dump({}, lines),
        "blank": make_word_dump(),
        "extras": b' {"v": 1, "pages": [{"n": 7, "words": [{"top": 2, "x0": 1e1, "text": "", "x1": null}]}]}\n',
    }
    for key, content in (readable | UNREADABLE).items():
        write_file(tmp_path / "inbox", key, content, at(0))
    words_df = store_words(warehouse, str(tmp_path / "inbox"))
    assert_same_rows(
        words_df,
        [
            *make_page_words("_twin", 2, lines),
            *make_page_words("twin", 2, lines),
            *make_page_words("extras", 1, {2: "@10"}),
        ],
    )
    assert sorted(
        row.source_file
        for row in warehouse.read(UNREADABLE_FILES).collect()
        if row.reason
    ) == sorted(UNREADABLE)


@pytest.mark.parametrize("source", ["table", "folder"])
def test_long_documents_are_decoded_in_splits_and_fail_atomically(
    spark, tmp_path, source
):
    def decode_or_raise(content, page_slice):
        pages = [
            [tuple(word.values()) for word in page["words"]]
            for page in json.loads(content)["pages"]
        ]
        if any(text == "smudge" for words in pages[page_slice] for text, _, _ in words):
            raise ValueError("smudged page")
        return len(pages), pages[page_slice]

    page_counts = (
        0,
        PAGES_PER_SPLIT,
        PAGES_PER_SPLIT + 1,
        2 * PAGES_PER_SPLIT,
        PAGES_PER_SPLIT * MAX_SPLITS_PER_DOCUMENT + 99,
    )
    documents = {
        f"{page_count} pages": [{1: f"p{i}@1"} for i in range(page_count)]
        for page_count in page_counts
    }
    corrupt_document = [{1: "clean@1"}] * PAGES_PER_SPLIT + [
        {1: "smudge@1"}
    ] * 2 * PAGES_PER_SPLIT
    objects = [
        {"source_file": key, "content": make_word_dump(*pages)}
        for key, pages in (documents | {"bad": corrupt_document}).items()
    ]
    if source == "table":
        decoded = decode_objects(
            make_df(spark, INBOX_OBJECTS, objects), decode_or_raise
        )
    else:
        for file in objects:
            write_file(tmp_path, *file.values(), at(0))
        decoded = decode_files(
            list_folder(spark, str(tmp_path)), str(tmp_path), decode_or_raise
        )
    assert_same_rows(
        decoded.words,
        [
            word
            for key, pages in documents.items()
            for page_number, lines in enumerate(pages, 1)
            for word in make_page_words(key, page_number, lines)
        ],
    )
    assert_same_rows(decoded.readable, [{"source_file": key} for key in documents])
    assert_same_rows(
        decoded.unreadable,
        [{"source_file": "bad", "reason": "ValueError: smudged page"}],
    )


def test_long_word_dump_is_parsed_once_and_rejected_if_last_page_is_corrupt(spark):
    parse_count = spark.sparkContext.accumulator(0)

    def counting_decoder(content, page_slice):
        parse_count.add(1)
        return decode_word_dump(content, page_slice)

    valid_dump = make_word_dump(*({1: f"p{i}@1"} for i in range(2048)))
    objects = {"sound": valid_dump, "damaged": valid_dump.replace(b'"p2047"', b"null")}
    rows = [
        {"source_file": key, "content": content} for key, content in objects.items()
    ]
    decoded = decode_objects(make_df(spark, INBOX_OBJECTS, rows), counting_decoder)
    assert to_multiset(decoded.words, ["source_file", "page", "text"]) == {
        ("sound", i + 1, f"p{i}"): 1 for i in range(2048)
    }
    assert to_multiset(decoded.unreadable, ["source_file"]) == {("damaged",): 1}
    assert parse_count.value == len(objects)


def test_unreadable_uploads_reports_truncated_pdf(spark, tmp_path):
    write_table(
        tmp_path / "inbox_objects.parquet",
        INBOX_OBJECTS,
        [{"source_file": "a", "content": b"%PDF-1.7"}],
    )
    [(source_file, reason)] = unreadable_uploads(spark, str(tmp_path)).collect()
    assert source_file == "a" and "PDF" in reason


def test_flat_folder_is_listed_in_batches_with_metadata_deferred(tmp_path, monkeypatch):
    for i in range(25):
        write_file(tmp_path, str(i), b"x", at(0))
    scanned_entries = []
    original_scan = filesystem._scan
    monkeypatch.setattr(filesystem, "_ENTRIES_PER_BATCH", 10)
    monkeypatch.setattr(
        filesystem,
        "_scan",
        lambda *args: (
            scanned_entries.append(entry) or entry for entry in original_scan(*args)
        ),
    )
    root_batch = pa.RecordBatch.from_pylist(
        [{"source_file": "", "is_folder": True}], filesystem.LISTING_SCHEMA
    )
    first_batch = next(
        filesystem.open_folders(
            [root_batch], filesystem.StorageRoot(f"file:{tmp_path}"), recursive=False
        )
    )
    assert len(scanned_entries) == first_batch["size_bytes"].null_count == 10


def test_session_endpoint_and_credentials_propagate_to_executor_filesystem(
    spark, configure, monkeypatch
):
    # The host and credentials are dummy values.
    settings = {
        "endpoint": "store.invalid:9000",
        "access.key": "general",
        "secret.key": "made-up",
    }
    settings |= {
        "bucket.inbox.access.key": "own",
        "path.style.access": "true",
        "connection.ssl.enabled": "false",
    }
    configure({f"fs.s3a.{name}": value for name, value in settings.items()})
    monkeypatch.setattr(filesystem.fs, "S3FileSystem", dict)
    root = reach(spark, "s3a://inbox/2024")
    expected_options = {
        "endpoint_override": "store.invalid:9000",
        "access_key": "own",
        "secret_key": "made-up",
    }
    assert root.open() == (expected_options | {"scheme": "http"}, "inbox/2024/")
    assert "made-up" not in repr(root)


def test_mounted_bucket_sync_fetches_only_changed_objects(
    warehouse, tmp_path, configure
):
    def run_sync(snapshot, **objects):
        (tmp_path / snapshot).mkdir(exist_ok=True)
        for key, (content, hours) in objects.items():
            write_file(tmp_path / snapshot, f"a/{key}", content, at(hours))
        configure(
            {"fs.viewfs.mounttable.store.link./in": (tmp_path / snapshot).as_uri()}
        )
        return sync_bucket(warehouse, "viewfs://store/in")

    configure({"fs.viewfs.impl.disable.cache": "true"})
    assert run_sync("empty") == MirrorRun(1, 0, 0)
    assert run_sync(
        "early", same=(b"", 0), grown=(b"a", 0), touched=(b"b", 0), expired=(b"c", 0)
    ) == MirrorRun(2, 4, 4)
    assert run_sync(
        "late", same=(b"", 0), grown=(b"aa", 0), touched=(b"B", 1), _new=(b"c", 0)
    ) == MirrorRun(3, 4, 3)
    assert run_sync("late") == MirrorRun(4, 4, 0)
    assert sorted(
        to_multiset(
            read_mirrored_objects(warehouse),
            ["source_file", "content", "fetched_in_run", "in_bucket"],
        )
    ) == [
        ("a/_new", b"c", 3, True),
        ("a/expired", b"c", 2, False),
        ("a/grown", b"aa", 3, True),
        ("a/same", b"", 2, True),
        ("a/touched", b"B", 3, True),
    ]


def test_decoded_sample_inbox_matches_reference_parser(spark, sample_dir):
    objects = pq.read_table(f"{sample_dir}/inbox_objects.parquet").to_pylist()
    readable, expected_words = parse_word_dumps(objects)
    unreadable = [file for file in objects if file not in readable]
    assert_same_rows(unreadable_uploads(spark, sample_dir).drop("reason"), unreadable)
    assert_same_rows(decode_pdf_statements(spark, sample_dir), expected_words)


def test_pdf_decoding_delegates_to_pdfplumber(monkeypatch):
    # Stub the optional pdfplumber dependency. This checks how we call it, not how it parses real PDFs.
    def make_fake_page(text):
        word = {"text": text, "x0": 1, "top": 2}
        return SimpleNamespace(
            extract_words=lambda use_text_flow: [word] * use_text_flow,
            close=lambda: None,
        )

    def fake_open(stream):
        _, texts = stream.read().decode().split("\n")
        return nullcontext(
            SimpleNamespace(pages=[make_fake_page(text) for text in texts])
        )

    monkeypatch.setitem(sys.modules, "pdfplumber", SimpleNamespace(open=fake_open))
    assert decode_statement(b"%PDF-1.7\nabc", slice(1, 2)) == (3, [[("b", 1.0, 2.0)]])
    with pytest.raises(ValueError, match="not a readable PDF"):
        decode_statement(b"%PDF-1.7", slice(0, None))


def test_missing_pdfplumber_fails_job_instead_of_quarantining_statements(monkeypatch):
    monkeypatch.setitem(sys.modules, "pdfplumber", None)
    with pytest.raises(RuntimeError, match="pdfplumber"):
        decode_statement(b"%PDF-1.7", slice(0, None))
