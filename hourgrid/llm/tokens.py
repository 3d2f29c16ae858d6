"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from hourgrid.llm import arrays

ID_BYTES = 4

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_MAX_CACHED_IDS = 8_000_000
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` file on the driver, and the end-of-document token id.

    Set ``by_word`` if the tokenizer drops whitespace and encodes words independently of their context. Each distinct
    word is then encoded once per worker and cached, which gives the same ids several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False


def tokenize_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each row's full ``text``, append the end token, and split documents longer than ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (the token offset in the document), ``length`` and ``ids``
    (little-endian uint32). Null or empty text produces only the end token. Rows with a null or duplicate ``doc_id``
    are kept, because a data mix repeats documents on purpose. The ``carried`` columns are passed through to each
    piece; all other columns are dropped.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"file": Path(vocabulary.path).read_text(encoding="utf-8")}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Cache the encoder in the broadcast value, since a worker reuses its copy across tasks.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = (
                _CachingWordEncoder if vocabulary.by_word else _Encoder
            )(broadcast.value["file"])
        for chunk in arrays.iter_chunks(batches, arrays.CHUNK_BYTES // 2):
            ids, offsets = broadcast.value["encoder"].encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], vocabulary.end_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // max_length)
            piece_indices = arrays.concat_ranges(0, piece_counts)
            piece_lengths = np.minimum(
                np.repeat(doc_lengths, piece_counts) - piece_indices * max_length,
                max_length,
            )
            row_indices = arrays.parent_indices(arrays.counts_to_offsets(piece_counts))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_length,
                    "length": piece_lengths,
                    "ids": arrays.to_binary(
                        ids, ID_BYTES * arrays.counts_to_offsets(piece_lengths)
                    ),
                    **{name: chunk[name].take(row_indices) for name in carried},
                }
            )

    text = make_valid_utf8(coalesce("text", lit("")))
    schema = StructType(
        [*StructType.fromDDL(_PIECES_SCHEMA), *(docs.schema[name] for name in carried)]
    )
    return docs.select(
        col("doc_id").cast("long"), text.alias("text"), *carried
    ).mapInArrow(tokenize_partition, schema)


class _Encoder:
    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, "<u4") for encoding in encodings]
        return np.concatenate(ids), arrays.counts_to_offsets(
            np.array([len(text_ids) for text_ids in ids])
        )


class _CachingWordEncoder(_Encoder):
    """An encoder that caches token ids by 64-bit word hash and clears the cache when it exceeds its size limit."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, "<u4")
        self._starts, self._counts = np.empty(0, np.int32), np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        data, offsets = arrays.from_binary(texts)
        starts, ends, word_offsets = arrays.find_words(data, offsets)
        hashes, inverse = np.unique(
            arrays.hash_ranges(data, starts, ends), return_inverse=True
        )
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[inverse] = np.arange(len(inverse))

        is_new = np.searchsorted(self._hashes, hashes) == np.searchsorted(
            self._hashes, hashes, "right"
        )
        content = data.tobytes()
        spans = zip(
            starts[word_indices[is_new]].tolist(), ends[word_indices[is_new]].tolist()
        )
        self._learn(
            hashes[is_new], [content[start:end].decode() for start, end in spans]
        )

        cache_indices = np.searchsorted(self._hashes, hashes)
        counts = self._counts[cache_indices][inverse]
        return (
            self._ids[
                arrays.concat_ranges(self._starts[cache_indices][inverse], counts)
            ],
            arrays.counts_to_offsets(counts)[word_offsets],
        )

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = [self._ids]
        counts = np.empty(len(words), np.int32)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, "<u4"))
            counts[start : start + len(batch)] = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            )
        insert_indices = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_indices, hashes)
        self._starts = np.insert(
            self._starts,
            insert_indices,
            len(self._ids) + arrays.counts_to_offsets(counts)[:-1],
        )
        self._counts = np.insert(self._counts, insert_indices, counts)
        self._ids = np.concatenate(ids)
