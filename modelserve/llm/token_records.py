"""Token ids of documents in length-delimited binary files with an offset index.

A file is a sequence of records, each framed as

    length of the payload   8 bytes, little-endian
    masked CRC-32 of those  4 bytes
    payload
    masked CRC-32 of it     4 bytes

where ``masked`` rotates the checksum by 15 bits and adds a constant, so that a
checksum stored inside a payload does not disturb its own.  A payload is the
width of an id (2 or 4 bytes) as one byte, then the document's ids.

The index is a separate table with one row per document: ``doc_id``, ``shard``,
``file``, ``offset``, ``length``, ``n_tokens`` and ``before``, the ids ahead of
the document in its shard.  A shuffled read takes rows of the index in any order.

Shards follow ascending ``doc_id``, or the order of the given rows.  Each attempt of a task writes a file of its
own, and the index names only files of attempts that succeeded.  Files that a lost
executor left behind are never read.

Defined cases: a null or empty text is the end id alone.  Documents that share a
``doc_id``, or have none, each keep a record.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from modelserve.llm.storage import new_folder, open_store, stored

END_ID = 0
INDEX = (
    "doc_id bigint, shard int, file string, offset bigint, length bigint,"
    " n_tokens bigint, before bigint"
)
# Byte-level vocabularies write a byte as its Latin-1 character if that is visible, and the
# others, in order, as the characters from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(b for b in range(0x100) if b not in _VISIBLE)}
SPACE = chr(BYTE_LETTERS[0x20])
STOPS = ".,"
CACHED_PIECES = 700_000
READ_BYTES = 32 * 1024 * 1024
FRAME = struct.Struct("<QI")
MASK_DELTA = 0xA282EAD8


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join(
        (length, struct.pack("<I", masked_crc(length)), payload,
         struct.pack("<I", masked_crc(payload)))
    )


def unframed(record: bytes) -> bytes:
    """The payload of a record; a damaged record raises ``ValueError``."""
    length, crc = FRAME.unpack_from(record)
    payload = record[FRAME.size : FRAME.size + length]
    if crc != masked_crc(record[:8]) or len(record) != FRAME.size + length + 4:
        raise ValueError("damaged record length")
    if struct.unpack_from("<I", record, FRAME.size + length)[0] != masked_crc(payload):
        raise ValueError("damaged record payload")
    return payload


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces seen before.

    A byte-level vocabulary never merges across the start of a space that a
    visible character follows, so a text is cut there.
    """

    _cut = re.compile(r"(?= [^\s\x1c-\x1f\x85])")
    _odd_space = re.compile(r" (?:[\s\x1c-\x1f\x85]|$)")

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.end = np.array([END_ID], self.dtype).tobytes()
        self.known: dict[str, bytes] = {}  # ids of a space and the piece
        vocabulary = self.tokenizer.get_vocab()
        self.starts_with_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts_with_space[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def _pieces(self, text: str) -> tuple[str, list[str]]:
        """The first piece, and the others without the space that each starts with."""
        if self._odd_space.search(text):
            first, *rest = self._cut.split(text)
            return first, [piece[1:] for piece in rest]
        first, *rest = text.split(" ")
        return first, rest

    def _ids(self, pieces: list[str]) -> list[bytes]:
        found = []
        for at in range(0, len(pieces), 5_000):
            some = self.tokenizer.encode_batch_fast(pieces[at : at + 5_000], add_special_tokens=False)
            found += [np.array(encoding.ids, self.dtype).tobytes() for encoding in some]
        return found

    def _single_ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces without a space inside, encoded as one text, in which each token
        that starts with a space starts a piece."""
        found = []
        for at in range(0, len(pieces), 5_000):
            text = " " + " ".join(pieces[at : at + 5_000])
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)
            starts = (np.flatnonzero(self.starts_with_space[ids]) * self.dtype.itemsize).tolist()
            data = ids.tobytes()
            found += [data[i:j] for i, j in zip(starts, [*starts[1:], len(data)], strict=True)]
        return found

    def _letter_ids(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters alone.  Each is one input of the merges, so the search
        for token boundaries is left out."""
        if not words:
            return []
        merge, code = self.tokenizer.model.tokenize, self.dtype.char
        written = " ".join(words).encode().decode("latin-1").translate(BYTE_LETTERS)
        return [array(code, [token.id for token in merge(SPACE + word)]).tobytes() for word in written.split(SPACE)]

    def _learn(self, pieces: set[str]) -> None:
        """Remember new pieces.  A stop after a last letter is a token of its own, so words
        are encoded without it."""
        stopped = [piece for piece in pieces if piece[-1] in STOPS and piece[-2:-1].isalpha()]
        pieces = pieces.difference(stopped).union([piece[:-1] for piece in stopped]).difference(self.known)
        letters = [piece for piece in pieces if piece.isalpha()]
        single = [piece for piece in pieces if " " not in piece and not piece.isalpha()]
        others = [" " + piece for piece in pieces if " " in piece]
        self.known.update(zip(letters, self._letter_ids(letters), strict=True))
        self.known.update(zip(single, self._single_ids(single), strict=True))
        self.known.update([(piece[1:], ids) for piece, ids in zip(others, self._ids(others), strict=True)])
        stops = dict(zip(STOPS, self._ids(list(STOPS)), strict=True))
        self.known.update([(piece, self.known[piece[:-1]] + stops[piece[-1]]) for piece in stopped])

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text with the end id, as little-endian bytes."""
        cut = [self._pieces(text or "") for text in texts]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        self._learn(set().union(*(rest for _, rest in cut)).difference(self.known))
        known, firsts = self.known.__getitem__, self._ids([first for first, _ in cut])
        return [
            first + b"".join(map(known, rest)) + self.end
            for first, (_, rest) in zip(firsts, cut, strict=True)
        ]


_encoders: dict[int, PieceEncoder] = {}


def _encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder of this worker process, kept from task to task with its pieces."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(tokenizer_json)
    return _encoders[key]


def write_token_records(
    docs: DataFrame, tokenizer_file: str, folder: str | None = None, by_id: bool = True
) -> DataFrame:
    """Encode every document, write the shards, and return the stored index.

    Without ``by_id`` the shards keep the order in which the rows of ``docs`` come, such as
    that of a mix.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "token-records")
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json.value)
        shard = TaskContext.get().partitionId()
        path = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex}.rec"
        store, local = open_store(path)
        store.create_dir(local.rpartition("/")[0], recursive=True)
        offset = before = 0
        with store.open_output_stream(local) as out:
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    part = batch.slice(at, 500)
                    rows = []
                    ids = encoder.encode(part["text"].to_pylist())
                    for doc_id, own in zip(part["doc_id"].to_pylist(), ids, strict=True):
                        record = framed(bytes([encoder.dtype.itemsize]) + own)
                        out.write(record)
                        n = len(own) // encoder.dtype.itemsize
                        rows.append((doc_id, shard, path, offset, len(record), n, before))
                        offset += len(record)
                        before += n
                    yield _index_batch(rows)

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text")
    if by_id:
        ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return stored(ordered.mapInArrow(write, INDEX), "token-index")


def _index_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.string(), *[pa.int64()] * 4]
    names = [field.split()[0] for field in INDEX.split(",")]
    columns = zip(*rows, strict=True)
    return pa.record_batch(
        [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names
    )


def _spans(files: list[str], offsets: list[int], lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Runs of index rows that lie one after the other in a file, of bounded size."""
    first = 0
    for i in range(1, len(files) + 1):
        if (
            i == len(files)
            or files[i] != files[first]
            or offsets[i] != offsets[i - 1] + lengths[i - 1]
            or offsets[i] + lengths[i] - offsets[first] > READ_BYTES
        ):
            yield first, i
            first = i


def read_token_records(index: DataFrame) -> DataFrame:
    """The documents' ids from the files, in any order of the index rows.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids``, little-endian unsigned 32-bit integers.
    """
    totals = index.groupBy("shard").agg(F.sum("n_tokens")).collect()  # a row for each file
    starts, start = [], 0
    for shard, n_tokens in sorted(totals):
        starts.append((shard, start))
        start += n_tokens
    starts_of = index.sparkSession.createDataFrame(starts, "shard int, shard_start bigint")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, offsets, lengths = (
                batch[name].to_pylist() for name in ("file", "offset", "length")
            )
            for first, last in _spans(files, offsets, lengths):
                store, local = open_store(files[first])
                with store.open_input_file(local) as file:
                    block = file.read_at(
                        offsets[last - 1] + lengths[last - 1] - offsets[first], offsets[first]
                    )
                ids = []
                for i in range(first, last):
                    at = offsets[i] - offsets[first]
                    payload = unframed(block[at : at + lengths[i]])
                    own = np.frombuffer(payload, f"<u{payload[0]}", offset=1)
                    ids.append(own.astype("<u4").tobytes())
                part = batch.slice(first, last - first)
                yield pa.record_batch(
                    [part["doc_id"], part["start"], pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array(ids, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    rows = index.join(F.broadcast(starts_of), "shard").select(
        "doc_id", "file", "offset", "length", (F.col("shard_start") + F.col("before")).alias("start")
    )
    return rows.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
