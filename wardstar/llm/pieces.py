"""SentencePiece encoding through a table of distinct chunks, and decoding.

A *chunk* is a word with the whitespace markers before it. If no piece of a model reaches from one
chunk into the next, a text's ids are those of its chunks in order, and a chunk needs to be
segmented only once however often it occurs. :mod:`wardstar.llm.chunk_table` shares out that work.
"""

import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.llm.batches import map_slices, make_struct_array
from wardstar.llm.chunk_table import BLOCK_BYTES, join_token_ids
from wardstar.llm.documents import (
    DeriveColumns,
    join_results,
    select_keyed_text,
    unique_column_name,
    with_derived_columns,
)
from wardstar.llm.words import from_bytes, to_bytes
from wardstar.operators.skew import route_hot_keys

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"


class PieceModel:
    """A SentencePiece model that can be sent to tasks.

    Without ``path``, the default model is read from the folder that ``TOKENIZER_DIR`` names.
    """

    def __init__(self, path: str | Path | None = None):
        self._proto = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        pieces = self._processor.id_to_piece(list(range(self._processor.vocab_size())))
        if any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces):
            raise ValueError("The model has pieces that cross whitespace")
        if self._processor.normalize("a") != f"{_SPACE_MARKER}a":
            raise ValueError("The model doesn't mark the first word of a text")

    def __getstate__(self) -> dict:
        return {"_proto": self._proto}

    @cached_property
    def _processor(self):
        return sentencepiece.SentencePieceProcessor(model_proto=self._proto)

    @property
    def vocabulary_size(self) -> int:
        return self._processor.vocab_size()

    def split(self, texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The chunks of all texts in order, with spaces for markers, and each text's bounds."""
        normalised = (self._processor.normalize(text.decode()) for text in texts)
        spaced = [text.replace(_SPACE_MARKER, " ") for text in normalised]
        marked = to_bytes(pa.array(spaced, pa.string()))
        is_marker = marked.values == ord(" ")
        is_cut = np.append(is_marker, True)
        is_cut[1:] &= ~is_marker
        is_cut[marked.bounds] = True
        cuts = np.flatnonzero(is_cut)
        chunks = from_bytes(marked.values, cuts, pa.binary())
        return chunks.dictionary_encode(), np.searchsorted(cuts, marked.bounds)

    def segment(self, chunks: list[bytes]) -> list[list[int]]:
        """The ids of each chunk. The library adds the first marker itself, if anything follows."""
        words = [chunk[1:].decode() for chunk in chunks]
        encoded = self._processor.encode(words, num_threads=1) if words else []
        lone_marker = [self._processor.piece_to_id(_SPACE_MARKER)]
        return [ids or lone_marker for ids in encoded]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        rows = id_lists.fill_null([]).to_numpy(zero_copy_only=False)
        texts = [
            self._processor.decode(ids.tolist()) if len(ids) else "" for ids in rows
        ]
        return pa.array(texts, pa.string())


def encode_pieces(
    docs: DataFrame, model: PieceModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add the ``token_ids`` of each whole text, as the library gives them without begin or end ids.

    ``block_bytes`` is the amount of text that asks the table for its chunks together, and doesn't
    change the result. A null or empty text has no ids.
    """
    return _encode(
        docs,
        model,
        lambda ids: ids,
        "array<int>",
        lambda ids: {"token_ids": ids},
        block_bytes,
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add the ``decoded_text`` of each row's ``token_ids``; empty if they are null or empty."""
    decoded = map_slices(model.decode, "string", F.col("token_ids"))
    return with_derived_columns(encoded, decoded, lambda text: {"decoded_text": text})


def encode_and_decode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """:func:`encode_pieces` and :func:`decode_pieces` with one Python worker per task, not two."""
    return _encode(
        docs,
        model,
        lambda ids: make_struct_array(ids=ids, text=model.decode(ids)),
        "struct<ids: array<int>, text: string>",
        lambda both: {"token_ids": both.ids, "decoded_text": both.text},
    )


def _encode(
    docs: DataFrame,
    model: PieceModel,
    finish: Callable[[pa.ListArray], pa.Array],
    result_type: str,
    derive: DeriveColumns,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Join ids to all rows. A row repeated so often that it would swell its block is done apart."""

    def each(rows: DataFrame, columns: DeriveColumns = derive) -> DataFrame:
        return join_token_ids(rows, model, finish, result_type, columns, block_bytes)

    def once(rows: DataFrame) -> DataFrame:
        encoded = each(
            select_keyed_text(rows).distinct(), lambda result: {"pieces": result}
        )
        return join_results(
            rows, encoded.drop("text"), lambda found: derive(found.pieces)
        )

    key = unique_column_name(docs, "row_hash")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    return route_hot_keys(key, keyed, ordinary=each, hot=once).drop(key)
