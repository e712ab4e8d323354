"""Fill-in-the-middle training texts, cut from seekable compressed frames.

A text is stored as independent zstandard frames with a table of how many code points end with each
of them. A cut then needs one frame to be decompressed, whatever the length of the text: the frames
before and after it move as they are. Rearranged texts are frames again, so their digests, and the
texts rebuilt from them, are read frame by frame and never held whole.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

FRAME_BYTES = 1 << 16
# What introduces the prefix, the suffix and the middle of a rearranged text.
MARKS = (b"<P>", b"<S>", b"<M>")
# One frame of its own per mark. No frame of a text equals one: texts that hold a mark stay plain.
MARK_FRAMES = tuple(zstandard.ZstdCompressor().compress(mark) for mark in MARKS)
FRAMES = pa.list_(pa.binary())


def frames_of(text: memoryview, frame_bytes: int = FRAME_BYTES) -> tuple[list[int], list[bytes], bool]:
    """Cumulative code points, frames, and whether a mark occurs, for a text in UTF-8."""
    compress = zstandard.ZstdCompressor().compress
    ends, frames, marked, units, start = [], [], False, 0, 0
    while start < len(text):
        stop = min(start + frame_bytes, len(text))
        while stop < len(text) and text[stop] & 0xC0 == 0x80:  # inside a code point
            stop += 1
        part = bytes(text[start:stop])
        units += int(np.count_nonzero(np.frombuffer(part, np.uint8) & 0xC0 != 0x80))
        ends.append(units)
        frames.append(compress(part))
        across = part + bytes(text[stop : stop + 2])  # a mark may lie across two frames
        marked = marked or any(mark in across for mark in MARKS)
        start = stop
    return ends, frames, marked


def store_frames(docs: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """``doc_id, marked, ends, frames`` for every row of ``docs(doc_id, text)``.

    ``ends`` holds the code points up to the end of each frame, and ``marked`` tells whether the text
    contains one of the marks. A null or empty text has no frames.
    """

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):  # a batch of frames stays small
                part = batch.slice(at, 1024)
                rows = [frames_of(memoryview(text.as_buffer()) if text.is_valid else memoryview(b""), frame_bytes) for text in part.column(1)]
                ends, frames, marked = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(marked, pa.bool_()), pa.array(ends, pa.list_(pa.int64())), pa.array(frames, FRAMES)], ["doc_id", "marked", "ends", "frames"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(store, f"doc_id {kind}, marked boolean, ends array<long>, frames array<binary>")


def split(frames: list[bytes], ends: list[int], at: int) -> tuple[list[bytes], list[int], list[bytes]]:
    """The frames before code point ``at`` with their ends, and those after it.

    Decompresses the frame that holds the cut, if the cut is inside one.
    """
    i = bisect_right(ends, at)
    start = ends[i - 1] if i else 0
    if at == start:
        return frames[:i], ends[:i], frames[i:]
    text = zstandard.ZstdDecompressor().decompress(frames[i]).decode()
    left, right = (zstandard.ZstdCompressor().compress(part.encode()) for part in (text[: at - start], text[at - start :]))
    return [*frames[:i], left], [*ends[:i], at], [right, *frames[i + 1 :]]


def rearrange(doc_id, ends: list[int], frames: list[bytes], marked: bool, seed: int, rearranged: int, suffix_first: int) -> tuple[str, int | None, int | None, list[bytes]]:
    """Form, code points of prefix and middle, and the frames of the rearranged text."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    cut, other, draw, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not frames or marked or draw % 100 >= rearranged:
        return "plain", None, None, frames
    first, last = sorted((cut % (ends[-1] + 1), other % (ends[-1] + 1)))
    head, head_ends, suffix = split(frames, ends, last)
    prefix, _, middle = split(head, head_ends, first)
    p, s, m = MARK_FRAMES
    if order % 100 < suffix_first:
        return "spm", first, last - first, [s, *suffix, p, *prefix, m, *middle]
    return "psm", first, last - first, [p, *prefix, s, *suffix, m, *middle]


def fill_in_middle(stored: DataFrame, seed: int = 1, rearranged: int = 90, suffix_first: int = 20) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``store_frames``.

    ``rearranged`` of a hundred texts are cut in two places and reordered, and ``suffix_first`` of a
    hundred of those start with their suffix (``spm``), the others with their prefix (``psm``). Cuts
    and choices follow a hash of ``seed`` and the id. Empty texts and those with a mark stay
    ``plain``, without counts. ``output`` is the resulting text as frames: see ``read_frames``.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                ids, marked, ends, frames = (column.to_pylist() for column in part.columns)
                form, prefix, middle, output = zip(*(rearrange(i, e, f, m, seed, rearranged, suffix_first) for i, m, e, f in zip(ids, marked, ends, frames)))
                units = [e[-1] if e else 0 for e in ends]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(units, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, FRAMES)],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    kind = stored.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output array<binary>"
    return stored.select("doc_id", "marked", "ends", "frames").mapInArrow(fill, columns)


def original_order(form: str, frames: list[bytes]) -> list[bytes]:
    """The frames of the text that ``rearrange`` turned into ``frames``."""
    if form == "plain":
        return frames
    at = [frames.index(mark) for mark in MARK_FRAMES]
    stops = {start: stop for start, stop in zip(sorted(at), [*sorted(at)[1:], len(frames)])}
    prefix, suffix, middle = (frames[start + 1 : stops[start]] for start in at)
    return [*prefix, *middle, *suffix]


def read_frames(filled: DataFrame) -> DataFrame:
    """``doc_id, form, text`` with the rearranged texts of ``fill_in_middle`` as strings."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expand = zstandard.ZstdDecompressor().decompress
            texts = [b"".join(map(expand, frames.as_py())).decode() for frames in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["doc_id", "form", "text"])

    kind = filled.schema["doc_id"].dataType.simpleString()
    return filled.select("doc_id", "form", "output").mapInArrow(read, f"doc_id {kind}, form string, text string")


def frame_digests(filled: DataFrame) -> DataFrame:
    """The rows of ``fill_in_middle`` with SHA-256 digests in place of the texts.

    ``output_sha256`` is that of the rearranged text, and ``restored_sha256`` that of the original,
    rebuilt from the rearranged one and its form.
    """

    def digest(frames: list[bytes]) -> str:
        expand, total = zstandard.ZstdDecompressor().decompress, hashlib.sha256()
        for frame in frames:
            total.update(expand(frame))
        return total.hexdigest()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(form.as_py(), frames.as_py()) for form, frames in zip(batch.column("form"), batch.column("output"))]
            output = pa.array([digest(frames) for _, frames in rows], pa.string())
            restored = pa.array([digest(original_order(form, frames)) for form, frames in rows], pa.string())
            names = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), output, restored], [*names, "output_sha256", "restored_sha256"])

    kind = filled.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    return filled.mapInArrow(digests, columns)
