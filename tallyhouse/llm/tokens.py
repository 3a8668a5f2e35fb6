"""Token ids of documents, and a compact file format for them.

Texts become ids with a vocabulary file of the tokenizers library.  Ids are
ranked by how often the corpus uses them, so that frequent ids are small
numbers, and stored with one to four bytes each.  Two bits for each id, kept
apart in control bytes, say how many bytes it takes.  Both directions work on
whole batches: a table gives the byte lengths for each control byte.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import new_location
from tallyhouse.llm.arrow import binary_column, ragged, text_slices, values_of

END_ID = 1
# Larger slices repeat more of their pieces.
TOKEN_SLICE_BYTES = 8 << 20
VOCABULARY = "word_bpe_49k.json"

_BLANK = np.isin(np.arange(256), [9, 10, 13, 32])
_STOP = np.isin(np.arange(256), [ord(c) for c in ",.;:!?"])
_PLAIN = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123)])


def default_vocabulary() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class PieceEncoder:
    """Encodes texts piece by piece and remembers the pieces it has seen.

    The vocabulary drops white space and never joins a letter or digit with
    the punctuation after it, so a text's ids are those of its pieces, cut
    before white space and before such punctuation.  Most pieces repeat, and
    only new ones go through the tokenizers library.  At most `remember`
    pieces are kept.
    """

    def __init__(self, vocabulary: str, remember: int = 400_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        rules = json.loads(vocabulary)
        drops_space = "\\s+" in json.dumps(rules.get("normalizer")).replace("\\\\", "\\")
        if not drops_space or rules["model"].get("end_of_word_suffix") != "</w>":
            raise ValueError("the vocabulary must split words at white space and mark their ends")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.kind = "<u2" if self.tokenizer.get_vocab_size() < 1 << 16 else "<u4"
        self.known: dict[str, bytes] = {}
        self.remember = remember

    def _encode(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of new pieces.  Lower-case ASCII words need no normalising and go straight to the model."""
        model, out, rest = self.tokenizer.model, {}, []
        for piece in pieces:
            word = piece.strip(" \n\t\r")
            if word.isascii() and word.isalpha():
                out[piece] = np.array([t.id for t in model.tokenize(word.lower())], self.kind).tobytes()
            else:
                rest.append(piece)
        for piece, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            out[piece] = np.array(found.ids, self.kind).tobytes()
        return out

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many each text has."""
        if not len(data):
            return np.zeros(0, self.kind), np.zeros(len(offsets) - 1, np.int64)
        cut = _BLANK[data]
        cut[1:] |= _STOP[data[1:]] & _PLAIN[data[:-1]]
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        new = self._encode([p for p in distinct if p not in self.known])
        codes = [new[p] if p in new else self.known[p] for p in distinct]
        if len(self.known) + len(new) <= self.remember:
            self.known.update(new)
        lengths = np.fromiter(map(len, codes), np.int64, len(codes)) // np.dtype(self.kind).itemsize
        flat = np.frombuffer(b"".join(codes), self.kind)
        which = pieces.indices.to_numpy()
        each = lengths[which]
        ids = flat[ragged((np.cumsum(lengths) - lengths)[which], each)]
        ends = np.concatenate([[0], np.cumsum(each)])
        return ids, np.diff(ends[np.searchsorted(starts, offsets)])


_encoders: dict[int, PieceEncoder] = {}


def encoder(vocabulary: str) -> PieceEncoder:
    """This worker's encoder for a vocabulary; it outlives the task."""
    key = zlib.crc32(vocabulary.encode())
    if key not in _encoders:
        _encoders[key] = PieceEncoder(vocabulary)
    return _encoders[key]


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with the end id after each document, and the new offsets."""
    offsets = np.concatenate([[0], np.cumsum(counts + 1)])
    out = np.full(offsets[-1], end_id, ids.dtype)
    keep = np.ones(offsets[-1], bool)
    keep[offsets[1:] - 1] = False
    out[keep] = ids
    return out, offsets


def token_batches(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int, slice_bytes: int = TOKEN_SLICE_BYTES):
    """(documents' ids, all token ids, offsets) for runs of documents."""
    encode = encoder(vocabulary)
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1), slice_bytes):
            ids, counts = encode(data, offsets)
            yield batch.column(0).slice(row, end - row), *with_end(ids, counts, end_id)


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text; it travels with the tasks, whose machines may lack the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def tokenize(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, ids): each document's ids with the end id, as little-endian unsigned integers.

    They take two bytes each if the vocabulary has fewer than 65,536 ids, else four.
    A null or empty text has the end id only.  Repeated rows stay repeated.
    """
    def encode(batches):
        for doc_ids, ids, offsets in token_batches(batches, vocabulary, end_id):
            yield pa.RecordBatch.from_arrays([doc_ids, binary_column(ids, offsets)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


# Variable-length coding ----------------------------------------------------

# Byte lengths (1 to 4) of the four numbers that a control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1
_FILLED = np.arange(4) < np.arange(1, 5)[:, None]


def pack_numbers(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Control bytes, their offsets, data bytes and their offsets; each row begins a control byte of its own."""
    values = values.astype("<u4")
    size = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    counts = np.diff(offsets)
    control_offsets = np.concatenate([[0], np.cumsum((counts + 3) // 4)])
    codes = np.zeros(control_offsets[-1] * 4, np.uint8)
    codes[ragged(control_offsets[:-1] * 4, counts)] = size
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[_FILLED[size]]
    ends = np.concatenate([[0], np.cumsum(size.astype(np.int64) + 1)])
    return control, control_offsets, data, ends[offsets]


def unpack_numbers(control: np.ndarray, control_offsets: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of all rows, in order."""
    lengths = LENGTHS[control].reshape(-1)[ragged(control_offsets[:-1] * 4, counts)]
    out = np.zeros((len(lengths), 4), np.uint8)
    out[_FILLED[lengths - 1]] = data
    return out.view("<u4").reshape(-1)


# Token files ---------------------------------------------------------------

def id_ranks(tokens: DataFrame, kind: str) -> np.ndarray:
    """All ids from most to least frequent, ties by id.  As long as the vocabulary in use, whatever the corpus."""
    def count(batches):
        seen = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(values_of(batch.column(0), kind)[0])
            if len(found) > len(seen):
                seen, found = found, seen
            seen[:len(found)] += found
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["id", "n"])

    found = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return found.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(np.uint32)


def write_tokens(tokens: DataFrame, path: str, kind: str) -> np.ndarray:
    """Writes (doc_id, ids) as token files in ascending doc_id order and returns the ids by rank.

    Each row of the files has a document's id, its number of tokens, control
    bytes and data bytes.  `part` and `at` place it: the file's number in
    order, and the tokens of that file before it.  Documents without an id
    come first; equal ones are ordered by their tokens.
    """
    ranked = id_ranks(tokens, kind)
    rank_of = np.zeros(int(ranked.max()) + 1 if len(ranked) else 1, np.uint32)
    rank_of[ranked] = np.arange(len(ranked))

    def pack(batches):
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, offsets = values_of(batch.column(1), kind)
            control, control_offsets, data, data_offsets = pack_numbers(rank_of[ids], offsets)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(batch), part, np.int32)), pa.array(before + offsets[:-1]), batch.column(0),
                pa.array(np.diff(offsets)), binary_column(control, control_offsets), binary_column(data, data_offsets),
            ], ["part", "at", "doc_id", "n_tokens", "control", "data"])
            before += int(offsets[-1])

    tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids").mapInArrow(
        pack, "part int, at long, doc_id long, n_tokens long, control binary, data binary").write.parquet(path)
    return ranked


def read_tokens(spark: SparkSession, path: str, ranked: np.ndarray) -> DataFrame:
    """(doc_id, start, n_tokens, ids) from token files; start counts the tokens of all documents before."""
    files = spark.read.parquet(path)
    totals = sorted((r[0], r[1]) for r in files.groupBy("part").agg(F.sum("n_tokens")).collect())
    before = dict(zip([p for p, _ in totals], np.cumsum([0, *(n for _, n in totals)]).tolist()))

    def unpack(batches):
        for batch in batches:
            part, at, doc_id, counts, control, data = batch.columns
            control, control_offsets = values_of(control, np.uint8)
            ids = ranked[unpack_numbers(control, control_offsets, values_of(data, np.uint8)[0], counts.to_numpy())]
            start = at.to_numpy() + np.array([before[p] for p in part.to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([
                doc_id, pa.array(start), counts, binary_column(ids.astype("<u4"), np.concatenate([[0], np.cumsum(counts)])),
            ], ["doc_id", "start", "n_tokens", "ids"])

    return files.select("part", "at", "doc_id", "n_tokens", "control", "data").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids binary")


def store_tokens(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> tuple[str, np.ndarray]:
    """Encodes documents once and writes their token files to a new shared folder."""
    spark = docs.sparkSession
    staged, path = new_location(spark, "tokens-staged"), new_location(spark, "tokens")
    tokenize(docs, vocabulary, end_id).write.option("compression", "zstd").parquet(staged)
    return path, write_tokens(spark.read.schema("doc_id long, ids binary").parquet(staged), path, encoder(vocabulary).kind)


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's tokens lie in the corpus's token files, with their checksum, as read back."""
    path, ranked = store_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), read_vocabulary(default_vocabulary()))
    return read_tokens(spark, path, ranked).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
