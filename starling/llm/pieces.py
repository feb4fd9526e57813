"""Encode texts into SentencePiece ids and decode them again, word by word.

No piece of the vocabulary goes on past a white-space marker, so the ids of a
text are the ids of its marked words, one after the other. A task keeps a table
of the distinct words it has met: each is segmented once, and texts are put
together from the table by position. The model is checked for this property
when it is loaded; the table's size is bounded, and nothing is shuffled.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.common import read_table
from starling.llm.words import slices

MARKER = "▁"
_MARKED_WORD = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")
TABLE_CHARS = 1_000_000
BATCH_BYTES = 1 << 20


class WordTable:
    """Distinct words with their ids, and the pieces' UTF-8 bytes, for one SentencePiece model."""

    def __init__(self, model: bytes, max_chars: int = TABLE_CHARS):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = list(map(self.processor.id_to_piece, range(self.processor.get_piece_size())))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("the model has pieces that cross white space; its words can't be segmented one by one")
        surfaces = [self._bytes_of(i, piece) for i, piece in enumerate(pieces)]
        self.bytes = np.frombuffer(b"".join(surfaces), np.uint8)
        self.byte_begins = np.concatenate([[0], np.cumsum(list(map(len, surfaces)))])
        self.max_chars = max_chars
        self.clear()

    def _bytes_of(self, i: int, piece: str) -> bytes:
        if self.processor.is_control(i):
            return b""
        if self.processor.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return " ⁇ ".encode() if self.processor.is_unknown(i) else piece.replace(MARKER, " ").encode()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.begins = np.zeros(1, np.int64)
        self.chars = 0

    def add(self, words: list[str]) -> None:
        """Segment new words, given without their first marker, which encoding puts before them."""
        ids = self.processor.encode([word.replace(MARKER, " ") for word in words], num_threads=1)
        if "" in words:  # a marker with no word after it
            ids[words.index("")] = self.processor.encode("a ")[len(self.processor.encode("a")) :]
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words)), strict=True))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.int32)])
        self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(list(map(len, ids)))])
        self.chars += sum(map(len, words))

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Places in the table of words that are given without their first marker."""
        if self.chars > self.max_chars:
            self.clear()
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [word for word in distinct if word not in self.places]:
            self.add(new)
        return np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]


def marked_words(texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
    """The marked words of each text, each without its first marker, and the texts' rows in that order."""
    odd = pc.match_substring_regex(texts, f"^$|^ | $|  |{MARKER}").to_numpy(zero_copy_only=False)
    words = pc.split_pattern(texts.filter(pa.array(~odd)), " ")
    if odd.any():  # markers that follow each other belong to one word, so these texts take a pattern
        rest = [[word[1:] for word in _MARKED_WORD.findall(MARKER + text.replace(" ", MARKER))] if text else []
                for text in texts.filter(pa.array(odd)).to_pylist()]
        words = pa.concat_arrays([words, pa.array(rest, words.type)])
    return words, np.concatenate([np.flatnonzero(~odd), np.flatnonzero(odd)])


@functools.lru_cache(maxsize=2)
def word_table(model: bytes) -> WordTable:
    return WordTable(model)


def _gather(pool: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``pool`` with these begins and lengths, one after the other."""
    ends = np.cumsum(lengths)
    return pool[np.repeat(begins - (ends - lengths), lengths) + np.arange(lengths.sum())]


def encode_texts(texts: pa.Array, table: WordTable, end_id: bool) -> pa.StructArray:
    """A struct of ``ids`` and ``decoded`` for each text."""
    words, rows = marked_words(texts)
    places = table.look_up(words.flatten())
    n = np.diff(table.begins)[places]
    ids = _gather(table.ids, table.begins[places], n)
    bounds = np.concatenate([[0], np.cumsum(n)])[words.offsets.to_numpy() - words.offsets[0].as_py()]

    begins, sizes = table.byte_begins[ids], np.diff(table.byte_begins)[ids]
    first = bounds[:-1][np.diff(bounds) > 0]  # their marker stands for no character
    begins[first] += 1
    sizes[first] -= 1
    text_bounds = np.concatenate([[0], np.cumsum(sizes)])[bounds].astype(np.int32)
    utf8 = _gather(table.bytes, begins, sizes)
    decoded = pa.StringArray.from_buffers(len(texts), pa.py_buffer(text_bounds), pa.py_buffer(utf8))

    if end_id:
        ids = np.insert(ids, bounds[1:], table.processor.eos_id())
        bounds = bounds + np.arange(len(bounds))
    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
    return pa.StructArray.from_arrays([lists, decoded], ["ids", "decoded"]).take(pa.array(np.argsort(rows)))


def encode(docs: DataFrame, model: bytes, text_col: str = "text", end_id: bool = True,
           output: str = "pieces") -> DataFrame:
    """``docs`` with a struct column ``output``: the text's ``ids`` and the text ``decoded`` from them.

    A null text counts as empty and gives no ids but the end id. Every row is
    encoded by itself, so repeated rows and ties need no rule, an empty table
    gives an empty one, and other columns pass through; one that is named like
    ``output`` is replaced.
    """

    @F.arrow_udf("ids array<int>, decoded string")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = word_table(model)
        for batch in batches:
            texts = batch.fill_null("")
            for first, _, offsets in slices(texts, BATCH_BYTES):  # each goes back at once, so none pile up
                yield encode_texts(texts.slice(first, len(offsets) - 1), table, end_id)

    return docs.withColumn(output, pieces.asNondeterministic()(F.col(text_col)))


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default the 32,000-piece model in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of ids, with digests of its ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode(docs, read_model()).select(
        "doc_id",
        F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("pieces.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("pieces.decoded"), 256).alias("decoded_sha256"),
    )
