"""Removal of passages that occur more than once, anywhere in a corpus.

A byte is removed when some string of ``length`` bytes that covers it also starts
at another place, in the same document or another.  Every such string (a window) is
judged on the texts as given, and all of them are, at any size of the corpus:

1. Each window names its *anchor*: among its short substrings the one with the
   smallest hash.  Equal windows have equal anchors at the same offset.  Windows
   that follow each other mostly share an anchor, so a text becomes a short list of
   *runs*, each with the hash of its anchor and of all its bytes.
2. Runs with equal bytes repeat as a whole.  A run whose anchor is found nowhere
   else repeats nowhere.
3. What remains are the edges of repeated passages.  Only there are single windows
   compared, one run for each different content.

Texts are never shuffled.  The first step copies them, compressed, to shard files in
the shared folder; later steps bring the runs to the task that reads the shard.
Files of attempts that were lost are not listed and not read.

Defined cases: a null text is empty; texts shorter than ``length`` lose nothing;
documents that repeat, or have no id, are documents of their own.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelserve.llm.groups import whole_groups
from modelserve.llm.storage import new_folder, open_store, stored

ANCHOR_BYTES = 64
SEGMENT = 1 << 20
GROUP_LIMIT = 20_000
MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2 ** 64
RUNS = (
    "shard int, file string, row int, first int, last int, anchor bigint, content bigint, n bigint"
)
RESULT = (
    "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
)


@functools.lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every substring of ``width`` bytes of a segment."""
    size = 1 << max(12, (len(data) - 1).bit_length())
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((data + np.uint64(1)) * _powers(size, MULTIPLIER)[: len(data)], out=sums[1:])
    found = sums[width:] - sums[:-width]
    found *= _powers(size, pow(MULTIPLIER, -1, 1 << 64))[: len(found)]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    found ^= found >> np.uint64(32)
    return found


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - width + size], values[width - size :])


def window_runs(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(first window, last window, anchor hash) of each run, segment by segment."""
    anchor_bytes = min(ANCHOR_BYTES, length)
    places = np.uint64(2 * SEGMENT - 1)
    for start in range(0, len(text) - length + 1, SEGMENT):
        data = np.frombuffer(text, np.uint8, min(SEGMENT + length - 1, len(text) - start), start)
        hashes = rolling_hashes(data.astype(np.uint64), anchor_bytes)
        ranked = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
        anchors = (_sliding_least(ranked, length - anchor_bytes + 1) & places).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        last = np.append(first[1:], len(anchors)) - 1
        yield first + start, last + start, hashes[anchors[first]].view(np.int64)


def _document_runs(text: bytes, length: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Rows (first, last, anchor, content, n) for the different runs of a text, and
    the joined windows (first, last) of those that it holds more than once."""
    parts = list(window_runs(text, length))
    if not parts:
        return [np.empty(0, np.int64)] * 5, np.empty((0, 2), np.int64)
    first, last, anchor = (np.concatenate(column) for column in zip(*parts, strict=True))
    content = np.fromiter(
        (
            xxhash.xxh3_64_intdigest(text[a : b + length])
            for a, b in zip(first.tolist(), last.tolist(), strict=True)
        ),
        np.uint64,
        len(first),
    ).view(np.int64)
    _, one, back, n = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
    repeated = n[back] > 1
    edges = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0, append=0))
    own = np.stack([first[edges[::2]], last[edges[1::2] - 1]], 1)
    return [first[one], last[one], anchor[one], content[one], n], own


def _copy_and_split(docs: DataFrame, length: int) -> DataFrame:
    """Copy the texts to shard files and return the runs of every text.

    A row without an anchor holds windows known to repeat.  One row per shard names
    its file.
    """
    folder = new_folder(docs.sparkSession, "passage-shards")
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.large_binary())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, row = TaskContext.get().partitionId(), 0
        path = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex}.arrow"
        store, local = open_store(path)
        store.create_dir(local.rpartition("/")[0], recursive=True)
        yield _run_batch(shard, [path], [-1], *[[None]] * 5)
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with store.open_output_stream(local) as out, pa.ipc.new_stream(out, schema, options=options) as copy:
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    part = batch.slice(at, 1000)
                    texts = [(text or "").encode() for text in part["text"].to_pylist()]
                    copy.write_batch(
                        pa.record_batch([part["doc_id"], pa.array(texts, pa.large_binary())], schema=schema)
                    )
                    columns: list[list[np.ndarray]] = [[] for _ in range(6)]
                    for text in texts:
                        runs, own = _document_runs(text, length)
                        for column, values in zip(columns, [np.full(len(runs[0]), row), *runs], strict=True):
                            column.append(values)
                        if len(own):
                            yield _run_batch(shard, None, np.full(len(own), row), own[:, 0], own[:, 1], *[None] * 3)
                        row += 1
                    yield _run_batch(shard, None, *map(np.concatenate, columns))

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return stored(texts.mapInArrow(split, RUNS), "passage-runs")


def _run_batch(shard: int, file: list | None, row: np.ndarray, *columns: np.ndarray | None) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    size = len(row)
    return pa.record_batch(
        [
            pa.array(np.full(size, shard), pa.int32()),
            pa.array(file or [None] * size, pa.string()),
            pa.array(row, pa.int32()),
            *(
                pa.nulls(size, kind) if column is None else pa.array(column, kind)
                for column, kind in zip(columns, kinds, strict=True)
            ),
        ],
        [field.split()[0] for field in RUNS.split(",")],
    )


def _beside_texts(
    runs: DataFrame, spans: DataFrame, visit: Callable[[Iterator], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Bring ``spans`` (shard, row, and more) to the shard's texts and call ``visit``.

    ``visit`` gets (shard texts, spans of the shard as a table sorted by row) for each
    shard.  There are never more spans of a shard than windows in its texts.
    """
    files = runs.where("file is not null").select("shard", "row", "file")
    shards = files.count()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shard_tables(table: pa.Table) -> Iterator[tuple[Iterator[pa.RecordBatch], pa.Table]]:
            starts = [*np.flatnonzero(table["row"].to_numpy() < 0), table.num_rows]
            for first, last in zip(starts[:-1], starts[1:], strict=True):
                store, local = open_store(table["file"][int(first)].as_py())
                with store.open_input_stream(local) as source, pa.ipc.open_stream(source) as texts:
                    yield texts, table.slice(int(first) + 1, int(last - first) - 1)

        if own := list(batches):
            yield from visit(shard_tables(pa.Table.from_batches(own)))

    together = files.unionByName(spans, allowMissingColumns=True)
    return (
        together.repartitionById(max(1, shards), F.col("shard"))
        .sortWithinPartitions("shard", "row")
        .mapInArrow(read, schema)
    )


def _documents(texts: Iterator[pa.RecordBatch], spans: pa.Table) -> Iterator[tuple[int | None, bytes, slice]]:
    """Each document of a shard with the slice of its spans."""
    rows, row = spans["row"].to_numpy(), 0
    for batch in texts:
        bounds = np.searchsorted(rows, np.arange(row, row + batch.num_rows + 1))
        ids = batch["doc_id"].to_pylist()
        for i, doc_id in enumerate(ids):
            yield doc_id, batch["text"][i].as_py(), slice(int(bounds[i]), int(bounds[i + 1]))
        row += batch.num_rows


def _grouped(documents: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Documents in lists of bounded size."""
    some, size = [], 0
    for document in documents:
        some.append(document)
        size += len(document[1])
        if size >= SEGMENT:
            yield some
            some, size = [], 0
    if some:
        yield some


def _windows(contexts: pa.Table, length: int) -> tuple[np.ndarray, ...]:
    """(hash, position of its context, offset) of every window of the contexts."""
    found = [
        rolling_hashes(np.frombuffer(text, np.uint8).astype(np.uint64), length).view(np.int64)
        for text in contexts["text"].to_pylist()
    ]
    sizes = np.array([len(own) for own in found])
    offsets = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.concatenate(found), np.repeat(np.arange(len(found)), sizes), offsets.astype(np.int32)


def _edges(runs: DataFrame, contents: DataFrame, length: int, group_limit: int) -> DataFrame:
    """(content, offsets): windows of single runs that other contents hold as well.

    The bytes of all contents with the same anchor meet in one task.  Where these are
    more than ``group_limit``, their windows are counted across tasks instead.
    """
    mixed = (
        contents.groupBy("anchor")
        .agg(F.count("*").alias("size"), F.min("n").alias("least"))
        .where("size > 1 and least = 1")
        .select("anchor", (F.col("size") > group_limit).alias("wide"))
    )
    compared = contents.join(mixed, "anchor").select(
        "place.*", "anchor", "content", (F.col("n") == 1).alias("single"), "wide"
    )
    kept = ["anchor", "content", "single", "wide"]

    def bring(shards: Iterator) -> Iterator[pa.RecordBatch]:
        for texts, spans in shards:
            first, last = spans["first"].to_numpy(), spans["last"].to_numpy()
            for some in _grouped(_documents(texts, spans)):
                own = [
                    text[int(first[i]) : int(last[i]) + length]
                    for _, text, rows in some
                    for i in range(rows.start, rows.stop)
                ]
                if own:
                    part = spans.select(kept).slice(some[0][2].start, len(own)).combine_chunks()
                    yield from part.append_column("text", pa.array(own, pa.binary())).to_batches()

    contexts = stored(
        _beside_texts(
            runs, compared, bring,
            "anchor bigint, content bigint, single boolean, wide boolean, text binary",
        ),
        "passage-edges",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            window, owner, offset = _windows(table, length)
            _, back, n = np.unique(window, return_inverse=True, return_counts=True)
            single = table["single"].to_numpy()
            hit = (n[back] > 1) & single[owner]
            owners, starts = np.unique(owner[hit], return_index=True)
            if len(owners):
                offsets = pa.ListArray.from_arrays(
                    pa.array(np.append(starts, hit.sum()), pa.int32()), pa.array(offset[hit])
                )
                content = table["content"].to_numpy()[owners]
                yield pa.record_batch([pa.array(content), offsets], ["content", "offsets"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                table = pa.Table.from_batches([batch.slice(at, 1000)])
                window, owner, offset = _windows(table, length)
                content, single = (table[name].to_numpy()[owner] for name in ("content", "single"))
                yield pa.record_batch(
                    [pa.array(values) for values in (window, content, single, offset)],
                    ["window", "content", "single", "offset"],
                )

    near = (
        contexts.where("not wide")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(compare, "content bigint, offsets array<int>")
    )
    windows = contexts.where("wide").mapInArrow(
        spread, "window bigint, content bigint, single boolean, offset int"
    )
    repeated = windows.groupBy("window").count().where("count > 1").select("window")
    far = (
        windows.where("single")
        .join(repeated, "window", "left_semi")
        .groupBy("content")
        .agg(F.collect_list("offset").alias("offsets"))
    )
    return near.union(far)


def without_repeated_passages(
    docs: DataFrame, length: int = 400, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) per document; ``kept`` is binary."""
    runs = _copy_and_split(docs, length)
    anchored = runs.where("anchor is not null")
    contents = stored(
        anchored.groupBy("anchor", "content").agg(
            F.sum("n").alias("n"), F.min(F.struct("shard", "row", "first", "last")).alias("place")
        ),
        "passage-contents",
    )
    everywhere = F.lit(None).cast("array<int>")
    repeated = (
        contents.where("n > 1")
        .select("content", everywhere.alias("offsets"))
        .union(_edges(runs, contents, length, group_limit))
    )
    spans = anchored.join(repeated, "content").select("shard", "row", "first", "last", "offsets")
    sure = runs.where("anchor is null and file is null").select(
        "shard", "row", "first", "last", everywhere.alias("offsets")
    )

    names = [field.split()[0] for field in RESULT.split(",")]
    kinds = [*[pa.int64()] * 4, pa.binary()]

    def cut(text: bytes, first: np.ndarray, last: np.ndarray, offsets: pa.ChunkedArray, own: slice) -> tuple:
        if own.start == own.stop:
            return len(text), 0, 0, text
        change = np.zeros(len(text) + 1, np.int64)
        for i in range(own.start, own.stop):
            some = offsets[i].as_py()
            if some is None:
                change[first[i]] += 1
                change[last[i] + length] -= 1
            else:
                starts = int(first[i]) + np.array(some)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + length, -1)
        removed = np.cumsum(change[:-1]) > 0
        n_spans = int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1))
        kept = np.frombuffer(text, np.uint8)[~removed].tobytes()
        return len(text), len(text) - len(kept), n_spans, kept

    def remove(shards: Iterator) -> Iterator[pa.RecordBatch]:
        for texts, spans in shards:
            first, last = spans["first"].to_numpy(), spans["last"].to_numpy()
            for some in _grouped(_documents(texts, spans)):
                rows = [(doc_id, *cut(text, first, last, spans["offsets"], own)) for doc_id, text, own in some]
                columns = zip(*rows, strict=True)
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return _beside_texts(runs, spans.union(sure), remove, RESULT)
