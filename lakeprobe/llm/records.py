"""Token sequences in length-delimited binary files, with an index for shuffled reads.

A record is the length of its data in bytes (64 bits), the masked checksum of that length (32 bits), the data, and the
masked checksum of the data (32 bits); all numbers are little-endian.  The data are token ids of 16 bits each, or of 32
bits where the vocabulary has more than 65,536 entries; the file name ends in the number of bytes.  Checksums are
CRC-32, rotated and shifted, so that checksums of data that hold checksums stay apart.  Files hold documents in ascending order
of id; the index, a Parquet table, names each document's file, place and number of tokens.
"""

from __future__ import annotations

import re
import struct
import uuid
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

END_ID = 2
#: Pieces of text whose token ids a Python worker remembers, and the longest piece that it does.
CACHED_PIECES, CACHED_LENGTH = 350_000, 40

_HEAD, _CHECK = struct.Struct("<QI"), struct.Struct("<I")
_ODD_SPACE = re.compile(r" (?=\s|$)|\n(?=\s)|[^\S \n]\n")
_BEFORE_WORD = re.compile(r"(?= \S)")
_WORD_AND_MARKS = re.compile(r"( ?[^\W\d_]+)([!-/:-@\[-`{-~]+)")
#: The first character beyond the Latin letters; what counts as a letter there can differ between versions of Unicode.
_BEYOND_LATIN = "\u0250"


def masked_checksum(data: bytes) -> int:
    c = crc32(data)
    return ((c >> 15 | c << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """One record."""
    length = len(data).to_bytes(8, "little")
    return b"".join((length, _CHECK.pack(masked_checksum(length)), data, _CHECK.pack(masked_checksum(data))))


def read_frame(file) -> bytes:
    """The data of the record that starts at the file's position; raises ValueError where a checksum fails."""
    head = file.read(_HEAD.size)
    if len(head) < _HEAD.size or _HEAD.unpack(head)[1] != masked_checksum(head[:8]):
        raise ValueError("damaged record length")
    data = file.read(_HEAD.unpack(head)[0])
    if _CHECK.unpack(file.read(_CHECK.size))[0] != masked_checksum(data):
        raise ValueError("damaged record data")
    return data


class Encoder(dict):
    """Token ids of whole texts as bytes, from a byte-level BPE tokenizer file of the tokenizers library.

    Such a tokenizer never joins a word with the space or line break after it, or with marks, so a text is encoded as pieces cut there.
    The mapping holds the pieces met before.  Words of Latin letters are never cut any further; they go straight to the tokenizer's model, which takes half the time.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        self._encode, self._model = tokenizer.encode, tokenizer.model.tokenize
        self._older: dict[str, bytes] = {}
        # The model sees each byte as a character of its own.
        as_seen = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._seen = {byte: seen for c in range(32, ord(_BEYOND_LATIN)) for byte, seen in zip(chr(c).encode(), as_seen(chr(c))[0][0])}
        self.id_bytes = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._code = "H" if self.id_bytes == 2 else "I"

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece)
        if ids is None:
            word = piece[1:] if piece[:1] == " " else piece
            if word.isalpha() and (word.isascii() or max(word) < _BEYOND_LATIN):
                tokens = self._model(piece.encode().decode("latin-1").translate(self._seen))
                ids = array(self._code, [t.id for t in tokens]).tobytes()
            elif cut := _WORD_AND_MARKS.fullmatch(piece):
                ids = self[cut[1]] + self[cut[2]]
            else:
                ids = array(self._code, self._encode(piece, add_special_tokens=False).ids).tobytes()
        if len(piece) <= CACHED_LENGTH:
            self[piece] = ids
        return ids

    def rest(self) -> None:
        """Keep only recent pieces while the worker does something else."""
        self._older = {}

    def __call__(self, text: str) -> bytes:
        if len(self) > CACHED_PIECES:  # forget what no text has used since the last time
            self._older = dict(self)
            self.clear()
        if "\0" in text or _ODD_SPACE.search(text):
            pieces = _BEFORE_WORD.split(text)
        else:
            pieces = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        return b"".join(map(self.__getitem__, pieces))


_encoders: dict[str, Encoder] = {}


def _encoder(path: str) -> Encoder:
    """One encoder per Python worker, so that later tasks find pieces known."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = _encoder(tokenizer)
    width = encode.id_bytes
    end = end_id.to_bytes(width, "little")
    store, path = fs.FileSystem.from_uri(folder)
    # every attempt writes a file of its own; the index names only those of tasks that ended well
    part, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.records{width}"
    file, place, before = None, 0, 0
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            rows = batch.slice(start, 256)
            texts = rows.column(1).fill_null("").to_pylist()
            file = file or store.open_output_stream(f"{path}/{name}", compression=None)
            offsets, lengths, earlier = [], [], []
            for text in texts:
                ids = encode(text) + end
                record = frame(ids)
                file.write(record)
                offsets.append(place)
                lengths.append(len(ids) // width)
                earlier.append(before)
                place += len(record)
                before += lengths[-1]
            n = len(offsets)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([part] * n, pa.int32()), pa.array([name] * n), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64()), pa.array(earlier, pa.int64())],
                ["id", "part", "file", "offset", "n_tokens", "earlier"],
            )
    if file:
        file.close()
    encode.rest()


def write_records(docs: DataFrame, folder: str, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode every text, append ``end_id``, and write ``<folder>/*.records2`` (or 4) and ``<folder>/index``; returns the index.

    ``folder`` must be new, and in a store that all executors share.  The index has a row per document: (id, file, offset,
    n_tokens, start), where ``start`` counts the tokens of all documents before it.  Documents stand in ascending order of
    id, NULL first; documents that share an id stand in any order.  A NULL or empty text has only the end token.  An empty
    table gives an empty index.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    id_type = docs.schema[id_column].dataType.simpleString()
    (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(lambda x: _write(x, folder, tokenizer, end_id), f"id {id_type}, part int, file string, offset long, n_tokens long, earlier long")
        .write.parquet(f"{folder}/places")
    )
    places = docs.sparkSession.read.parquet(f"{folder}/places")
    # tokens before each file; one row per file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = places.groupBy("part", "file").agg(F.sum("n_tokens").alias("tokens"))
    files = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("file_start"))
    index = places.join(files, "file").select("id", "file", "offset", "n_tokens", (F.col("file_start") + F.col("earlier")).alias("start"))
    index = index.sortWithinPartitions("file", "offset")  # read back file by file
    index.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) per row of the index, from the files themselves; damaged records raise an error.

    Any rows of the index can be read, in any order: each is found by its file and offset.
    """
    id_type = index.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name = file = None
        for batch in batches:
            counts, sums = [], []
            for wanted, offset in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if wanted != name:
                    name, file = wanted, store.open_input_file(f"{path}/{wanted}")
                if file.tell() != offset:
                    file.seek(offset)
                ids = np.frombuffer(read_frame(file), f"<u{name[-1]}").astype("<u4")
                counts.append(len(ids))
                sums.append(crc32(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(sums, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"]
            )

    return index.select("id", "start", "file", "offset").mapInArrow(run, f"id {id_type}, start long, n_tokens long, ids_crc32 long")
