"""Writing a corpus as flat files of token ids, and reading them back.

Each file holds the documents of one range of ids, in ascending order:

* the token ids of all its documents, one after the other, as unsigned
  little-endian integers of 16 bits (32 where the vocabulary needs them), each
  document closed by the end id;
* for each document its id and its end, both as 64-bit integers, the end
  counted in tokens from the start of the file;
* the number of documents as a 64-bit integer, and the end id once more.

:class:`TokenFile` maps such a file into memory, so training code reads any
document without loading the rest.  A file counts tokens from its own start;
:func:`file_bases` adds up the files' sizes to give each its place in the corpus.

The files are written by Spark's text writer: a document's ids are the bytes of
a line and the end id is the line separator.  So they reach any store that
Spark writes to, and a task that is repeated replaces its own file.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import cache
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfstats.llm.storage import stored
from shelfstats.llm.textual import text_blocks
from shelfstats.sources.tables import read_table
from shelfstats.workspace import fresh_dir

END_ID = 2
FILE_BYTES = 16_000_000
NO_ID = -(1 << 63)
CACHED_PIECES = 600_000
CACHED_CHARS = 24

#: A single space between two other characters.  Byte-level vocabularies never
#: merge across it, since a space can only open a token there.
_SAFE_CUT = re.compile(r" (?=\S)(?<=\S )")
_MARKS = ".,;:!?*&$%#|"
#: How byte-level vocabularies write a space.
_SPACE = "\u0120"


class Pieces(dict):
    """Ids of pieces of text as bytes; a piece not met before is encoded.

    Byte-level vocabularies don't merge letters with the marks that follow
    them either, so ``word,`` takes its ids from those of ``word`` and ``,``.
    """

    def __init__(self, tokenizer: Tokenizer, before: str, by_piece: bool, room: int):
        super().__init__()
        self.tokenizer, self.kind, self.room = tokenizer, id_kind(tokenizer), room
        self.before, self.by_piece = before, by_piece
        self.marks: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids,
                        dtype=self.kind).tobytes()

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(_MARKS)
        if len(word) < len(piece) and word.isalpha() and self.by_piece:
            found = self[word] + self.of_marks(piece[len(word):])
        else:
            found = self._encode(self.before + piece)
        self.keep({piece: found})
        return found

    def of_marks(self, marks: str) -> bytes:
        return self.marks.get(marks) or self.marks.setdefault(marks, self._encode(marks))

    def keep(self, found: dict[str, bytes]) -> None:
        """Keep short pieces at hand as long as there is room."""
        if len(self) < self.room:
            self.update((piece, ids) for piece, ids in found.items() if len(piece) <= CACHED_CHARS)


class Encoder:
    """Token ids of texts as bytes, with the ids of frequent pieces kept at hand."""

    def __init__(self, model: str, room: int = CACHED_PIECES):
        tokenizer, settings = Tokenizer.from_str(model), json.loads(model)
        before = settings.get("pre_tokenizer") or {}
        self.by_piece = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                         and not before.get("add_prefix_space") and not settings.get("normalizer")
                         and not any(" " in t["content"] for t in settings.get("added_tokens", [])))
        self.first = Pieces(tokenizer, "", self.by_piece, room)
        self.later = Pieces(tokenizer, " ", self.by_piece, room)
        self.opens = np.zeros(max(tokenizer.get_vocab().values(), default=0) + 1, dtype=bool)
        self.opens[[i for token, i in tokenizer.get_vocab().items() if token.startswith(_SPACE)]] = True

    def __call__(self, text: str) -> bytes:
        if not self.by_piece:
            return self.first[text]
        first, *later = _SAFE_CUT.split(text)
        found = list(map(self.later.get, later))
        gaps = [i for i, ids in enumerate(found) if not ids]
        if gaps:
            new = self._encoded({later[i] for i in gaps})
            for i in gaps:
                found[i] = new.get(later[i]) or self.later[later[i]]
        return self.first[first] + b"".join(found)

    def _encoded(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of the pieces without a space of their own, encoded together.

        That is far quicker than one by one.  Each piece follows a space, so the
        ids that open with one tell the pieces apart.
        """
        plain = {}
        for piece in pieces:
            word = piece.rstrip(_MARKS)
            if word.isalpha():
                plain[piece] = word
            elif " " not in piece and not piece[-1].isspace():
                plain[piece] = piece
        words = {word: self.later.get(word) for word in plain.values()}
        asked = [word for word, ids in words.items() if not ids]
        if asked:
            ids = np.array(self.later.tokenizer.encode(" " + " ".join(asked), add_special_tokens=False).ids)
            at = (np.append(np.flatnonzero(self.opens[ids]), len(ids)) * self.later.kind.itemsize).tolist()
            held = ids.astype(self.later.kind).tobytes()
            words.update(zip(asked, map(held.__getitem__, map(slice, at, at[1:])), strict=True))
        new = {piece: words[word] if word == piece else words[word] + self.later.of_marks(piece[len(word):])
               for piece, word in plain.items()}
        self.later.keep(new)
        return new


def id_kind(tokenizer: Tokenizer) -> np.dtype:
    """The smallest unsigned integer that holds every id of the vocabulary."""
    return np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")


@cache
def _encoder(model: str, room: int) -> Encoder:
    """One encoder for each worker process, so its pieces serve later tasks too."""
    return Encoder(model, room)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID,
                      doc_id: str = "doc_id", text: str = "text",
                      file_bytes: int = FILE_BYTES, cached_pieces: int = CACHED_PIECES) -> None:
    """Encode every text and write the files to the new folder ``path``.

    A null text has the end id alone.  Rows with a null id come first, and
    equal ids follow one another in any order.  ``file_bytes`` is the size of
    text that goes into a file, roughly.  Each worker process keeps the ids of
    ``cached_pieces`` pieces of text at hand, about 350 bytes for each; fewer
    take less memory and more time, and the files stay the same.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    model, kind = tokenizer.to_str(), id_kind(tokenizer)
    end = np.array([end_id], dtype=kind).tobytes()
    docs = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.col(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def encode(batches):
        encoder, ids, ends, total = _encoder(model, cached_pieces), [], [], 0
        for rows, texts in text_blocks(batches):
            lines = [encoder(t.decode()) for t in texts]
            sizes = np.array([len(x) // kind.itemsize + 1 for x in lines])
            ids.append(rows["id"].to_numpy())
            ends.append(total + np.cumsum(sizes))
            total = int(ends[-1][-1])
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary())], names=["line"])
        if total:
            index = np.concatenate([*ids, *ends, [sum(map(len, ids))]]).astype("<i8")
            yield pa.RecordBatch.from_arrays([pa.array([index.tobytes()], pa.binary())], names=["line"])

    (docs.repartitionByRange(int(size // file_bytes) + 1, "id").sortWithinPartitions("id")
     .mapInArrow(encode, "line binary").select(F.col("line").cast("string"))
     .write.option("lineSep", end.decode("latin-1")).option("encoding", "ISO-8859-1").text(path))


class TokenFile:
    """One file of token ids, from its path (mapped into memory) or its content."""

    def __init__(self, source: str | bytes, kind: str | np.dtype = "<u2"):
        kind = np.dtype(kind)
        data = np.memmap(source, dtype=np.uint8, mode="r") if isinstance(source, str) \
            else np.frombuffer(source, dtype=np.uint8)
        stop = len(data) - kind.itemsize
        count = int(data[stop - 8:stop].view("<i8")[0])
        index = data[stop - 8 - 16 * count:stop - 8].view("<i8")
        self.doc_ids, self.ends = index[:count], index[count:]
        self.tokens = data[:int(self.ends[-1]) * kind.itemsize].view(kind)

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, i: int) -> np.ndarray:
        """The ids of document ``i`` of this file, its end id included."""
        return self.tokens[int(self.ends[i - 1]) if i else 0:int(self.ends[i])]


def file_bases(sizes: DataFrame) -> DataFrame:
    """``file, base`` with the tokens in all files before each, from ``file, first, tokens`` (one row a file).

    Files stand by the ``first`` id in them; their names are no guide beyond 100,000 files.
    """
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))


def read_token_files(spark: SparkSession, path: str, kind: str | np.dtype = "<u2") -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids_crc32`` for each document of a folder.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.  Tasks map
    the files into memory where the folder is mounted, and load each whole
    from a store that only Spark reads.
    """
    kind = str(np.dtype(kind).str)

    files = spark.read.format("binaryFile").load(path).where("length > 0")
    some = files.select("path").first()
    mounted = some is not None and some.path.startswith("file:")

    def documents(batches):
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                tokens = TokenFile(unquote(urlparse(name).path) if mounted else content.as_buffer(), kind)
                sizes = np.diff(tokens.ends, prepend=0)
                sums = [zlib.crc32(tokens[i].astype("<u4")) for i in range(len(tokens))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.rpartition("/")[2]] * len(tokens)), pa.array(tokens.doc_ids),
                     pa.array(tokens.ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                    names=["file", "doc_id", "begin", "n_tokens", "ids_crc32"])

    content = F.lit(None).cast("binary").alias("content") if mounted else F.col("content")
    found = files.select("path", content).mapInArrow(
        documents, "file string, doc_id long, begin long, n_tokens long, ids_crc32 long")
    found = stored(found, "token-index")
    bases = file_bases(found.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("tokens")))
    return found.join(bases, "file").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), (F.col("base") + F.col("begin")).alias("start"),
        "n_tokens", "ids_crc32")


def token_index(spark: SparkSession, docs: DataFrame, tokenizer_file: str,
                cached_pieces: int = CACHED_PIECES) -> DataFrame:
    """Write ``docs`` to token files in the shared folder and return their index."""
    path = fresh_dir(spark, "tokens")
    write_token_files(docs, tokenizer_file, path, cached_pieces=cached_pieces)
    return read_token_files(spark, path, id_kind(Tokenizer.from_file(tokenizer_file)))


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids lie in the written files, and their checksum."""
    return token_index(spark, read_table(spark, tables_dir, "documents"),
                       os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
