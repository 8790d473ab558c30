"""Tokenize documents and split the token ids into pieces that fit the sequence length."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterline.llm.frames import ColumnBatch, split_batch, map_batches, encode_text
from meterline.llm.inputs import broadcast_vocabulary
from meterline.llm.words import NON_WHITESPACE, TokenizedTexts, sizes_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 2**21
_WORD_CACHE_SIZE = 600_000
_WORDS_PER_CALL = 256
_WHITESPACE = b" \t\n\v\f\r"
_PROBE_TEXT = (
    b"It's a test, of  3 lines.\n\tSpaced OUT (or not), na\xc3\xafve x.y 12,50 end. "
)
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, eos_id: int = 1
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split documents longer than `capacity` tokens.

    `tokenizer_path` is a JSON file for the `tokenizers` library; no special tokens are added.
    Returns one row per piece: `doc_id`, its index `piece`, its `start` offset in the document,
    `length`, and `ids` packed as little-endian uint32. Other columns are ignored.

    A null or empty text yields only the EOS token. Every row is a document, even if it is a
    duplicate or its id is null. Texts are never truncated, and invalid UTF-8 becomes U+FFFD.
    """
    tokenizer_json = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    eos_bytes = np.array([eos_id], TOKEN_ID_DTYPE).tobytes()
    itemsize = TOKEN_ID_DTYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        encoder = None
        for chunk in (
            chunk for batch in batches for chunk in split_batch(batch, _CHUNK_BYTES)
        ):
            encoder = encoder or _CachingEncoder(tokenizer_json.value)
            pieces = []
            encoded = encoder.encode(chunk["text"].to_pylist())
            for doc_id, ids in zip(chunk["doc_id"].to_pylist(), encoded):
                ids += eos_bytes
                for piece_index, start in enumerate(
                    range(0, len(ids) // itemsize, capacity)
                ):
                    piece_ids = ids[start * itemsize : (start + capacity) * itemsize]
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            len(piece_ids) // itemsize,
                            piece_ids,
                        )
                    )
            yield dict(zip(("doc_id", "piece", "start", "length", "ids"), zip(*pieces)))

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), encode_text(F.make_valid_utf8("text"))
    )
    return map_batches(texts_df, tokenize_batches, _PIECES_SCHEMA)


class _CachingEncoder:
    """Encodes texts as packed token ids, caching the ids of each distinct word.

    Caching is several times faster, and is correct for tokenizers that use an end-of-word suffix
    and drop whitespace. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab() if suffix else {}
        self._ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._splits = bool(suffix) and self._by_word([_PROBE_TEXT]) == self._whole(
            [_PROBE_TEXT]
        )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        return self._by_word(texts) if self._splits else self._whole(texts)

    def _whole(self, texts: Sequence[bytes]) -> list[bytes]:
        encodings = (
            self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0]
            for text in texts
        )
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]

    def _by_word(self, texts: Sequence[bytes]) -> list[bytes]:
        pretokens, text_offsets = _split_trailing_punctuation(
            TokenizedTexts(texts, NON_WHITESPACE, lower=False)
        )
        dict_array = pretokens.dictionary_encode()
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        self._learn([word for word in distinct_words if word not in self._known])
        ids = pa.array(map(self._known.get, distinct_words), pa.large_binary()).take(
            dict_array.indices
        )
        _, offsets, data = ids.buffers()
        bounds = np.frombuffer(offsets, np.int64)[text_offsets].tolist()
        return [data[start:end].to_pybytes() for start, end in zip(bounds, bounds[1:])]

    def _learn(self, words: list[bytes]) -> None:
        """Encode and cache words, batching alphabetic ones if each yields one end-of-word token."""
        alpha_words = [word for word in words if word.decode().isalpha()]
        for start in range(0, len(alpha_words), _WORDS_PER_CALL):
            batch = alpha_words[start : start + _WORDS_PER_CALL]
            [ids] = self._whole([b" ".join(batch)])
            word_ends = np.flatnonzero(
                self._ends_word[np.frombuffer(ids, TOKEN_ID_DTYPE)]
            )
            if len(word_ends) == len(batch):
                byte_ends = ((word_ends + 1) * TOKEN_ID_DTYPE.itemsize).tolist()
                self._known.update(
                    zip(batch, (ids[a:b] for a, b in zip([0, *byte_ends], byte_ends)))
                )
        uncached = [word for word in words if word not in self._known]
        self._known.update(zip(uncached, self._whole(uncached)))


def _split_trailing_punctuation(words: TokenizedTexts) -> tuple[pa.Array, np.ndarray]:
    """Split off a word's final period or comma after a-z; return pre-tokens and text offsets."""
    data = np.frombuffer(words.data, np.uint8)
    sizes = words.ends - words.starts
    last_byte = data[words.ends - 1]
    prev_byte = data[words.ends - 2]
    ends_with_punct = (last_byte == ord(".")) | (last_byte == ord(","))
    split_indices = np.flatnonzero(
        ends_with_punct & (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    )
    offsets = sizes_to_offsets(sizes)
    offsets = np.insert(offsets, split_indices + 1, offsets[split_indices + 1] - 1)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(words.data.translate(None, _WHITESPACE)),
    ]
    pretokens = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return pretokens, words.offsets + np.searchsorted(split_indices, words.offsets)
