"""Decode a document's bytes into pages of words inside a Spark task.

A decoder takes the bytes and a page slice. It returns the document's page count and the words on the
requested pages, each as (text, x0, top) in text-flow order. A decoder that must parse the whole document
returns every page from the slice's start onward and is called only once. Decoders raise ``ValueError`` for
unreadable input; any other exception indicates an environment problem and fails the job.
"""

import io
import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from itertools import accumulate

import pyarrow as pa

Word = tuple[str, float, float]
Page = Sequence[Word] | pa.StructArray
Decoder = Callable[[bytes, slice], tuple[int, list[Page]]]

_WORD_TYPE = pa.struct(
    [("text", pa.string()), ("x0", pa.float64()), ("top", pa.float64())]
)
PAGES_SCHEMA = pa.schema(
    [
        ("source_file", pa.string()),
        ("page_count", pa.int32()),
        ("pages_decoded", pa.int32()),
        ("problem", pa.string()),
        ("page", pa.int32()),
        ("words", pa.list_(_WORD_TYPE)),
    ]
)
_PAGES_PER_BATCH = 256


class MissingDecoderError(RuntimeError):
    """Raised when a document's format requires a package that is not installed."""


def decode_word_dump(content: bytes, wanted: slice) -> tuple[int, list[Page]]:
    """Parse UTF-8 JSON of the form ``{"pages": [{"words": [{"text": ..., "x0": ..., "top": ...}]}]}`` in one pass.

    Each page is converted to Arrow as soon as it is parsed, so only one page at a time is held as Python objects.
    """
    try:
        dump = json.loads(
            content.decode(),
            parse_int=float,
            parse_constant=_reject_json_constant,
            object_hook=_try_pack_page,
        )
        pages = [page["words"] for page in _require_list(dump["pages"])]
        pages = [
            words if isinstance(words, pa.Array) else _to_word_array(words)
            for words in pages
        ]
        return len(pages), pages[wanted.start :]
    except (KeyError, TypeError, RecursionError) as error:
        raise ValueError(f"not a word dump: {error!r}") from error


def decode_pdf(content: bytes, wanted: slice) -> tuple[int, list[Page]]:
    """Extract words from a PDF. Requires the optional ``pdfplumber`` package on the executors."""
    try:
        import pdfplumber
    except ImportError as error:
        raise MissingDecoderError(
            "Reading PDF statements needs the pdfplumber package on every executor"
        ) from error
    try:
        with pdfplumber.open(io.BytesIO(content)) as document:
            pages = []
            for page in document.pages[wanted]:
                words = page.extract_words(use_text_flow=True)
                pages.append(
                    [
                        (word["text"], float(word["x0"]), float(word["top"]))
                        for word in words
                    ]
                )
                page.close()
            return len(document.pages), pages
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt files can raise many unrelated exception types.
        raise ValueError(f"not a readable PDF: {error!r}") from error


def decode_statement(content: bytes, wanted: slice) -> tuple[int, list[Page]]:
    """Decode a PDF or a word dump, detecting the format from magic bytes rather than the file name."""
    return (decode_pdf if content.startswith(b"%PDF-") else decode_word_dump)(
        content, wanted
    )


def decode_if_possible(content: bytes, wanted: slice) -> tuple[int, list[Page]]:
    """Decode like ``decode_statement``, but treat PDFs as unreadable if no decoder is installed. Used for reports."""
    try:
        return decode_statement(content, wanted)
    except MissingDecoderError as error:
        raise ValueError("no PDF decoder installed") from error


def decode_batches(
    batches: Iterator[pa.RecordBatch], decoder: Decoder
) -> Iterator[pa.RecordBatch]:
    """Decode (source_file, content, start, stop) splits into rows matching ``PAGES_SCHEMA``.

    A document's first split also emits a metadata row with a null ``page``, the total ``page_count`` and
    that split's ``pages_decoded``. An unreadable split emits a single row with the error in ``problem``.
    """
    buffer, row_count = [], 0
    for batch in batches:
        for source_file, content, start, stop in zip(*batch.columns):
            for decoded in _decode(
                source_file.as_py(),
                content.as_py(),
                slice(start.as_py(), stop.as_py()),
                decoder,
            ):
                buffer.append(decoded)
                row_count += len(decoded)
                if row_count >= _PAGES_PER_BATCH:
                    yield pa.concat_batches(buffer)
                    buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _decode(
    source_file: str, content: bytes, wanted: slice, decoder: Decoder
) -> Iterator[pa.RecordBatch]:
    def build_batch(row_count: int, **columns: Sequence) -> pa.RecordBatch:
        columns["source_file"] = [source_file] * row_count
        return pa.record_batch(
            [columns.get(name, [None] * row_count) for name in PAGES_SCHEMA.names],
            PAGES_SCHEMA,
        )

    try:
        page_count, pages = decoder(content, wanted)
        pages = [pa.array(words, _WORD_TYPE) for words in pages]
    except ValueError as error:
        yield build_batch(1, problem=[f"{type(error).__name__}: {error}"])
        return
    for offset in range(0, len(pages), _PAGES_PER_BATCH):
        chunk = pages[offset : offset + _PAGES_PER_BATCH]
        first_page = wanted.start + offset + 1
        words = pa.ListArray.from_arrays(
            list(accumulate(map(len, chunk), initial=0)), pa.concat_arrays(chunk)
        )
        yield build_batch(
            len(chunk), page=range(first_page, first_page + len(chunk)), words=words
        )
    if wanted.start == 0:
        yield build_batch(1, page_count=[page_count], pages_decoded=[len(pages)])


def _try_pack_page(parsed: dict) -> dict:
    """Convert a JSON object's ``words`` to Arrow if valid. Errors are deferred, since the object may not be a page."""
    if "words" in parsed:
        with suppress(KeyError, TypeError, ValueError):
            parsed["words"] = _to_word_array(parsed["words"])
    return parsed


def _to_word_array(words: object) -> pa.StructArray:
    return pa.array([_parse_word(word) for word in _require_list(words)], _WORD_TYPE)


def _require_list(value: object) -> list:
    if not isinstance(value, list):
        raise TypeError(f"expected an array, found {type(value).__name__}")
    return value


def _parse_word(word: dict) -> Word:
    text = word["text"]
    x0 = word["x0"]
    top = word["top"]
    if not (
        type(text) is str
        and type(x0) is type(top) is float
        and math.isfinite(x0)
        and math.isfinite(top)
    ):
        raise TypeError("a word needs a text and two finite coordinates")
    return text, x0, top


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
