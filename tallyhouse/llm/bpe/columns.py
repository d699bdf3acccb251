"""BPE encoding and decoding as column functions. Each task streams its own rows, with no shuffle."""

from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallyhouse.llm.bpe.streams import Decoder, Encoder
from tallyhouse.llm.bpe.vocabulary import Vocabulary
from tallyhouse.llm.support.tasks import make_arrow_udf, iter_texts

CHUNK_LENGTH = 2**15
CHARS_PER_BATCH = 2**18


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode the full text as an array of token ids. Null or empty text yields an empty array.

    Special token strings in the text are encoded as those tokens, and no special tokens are added.
    """

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            ids, offsets = array("i"), [0]
            for chunks in _iter_chunk_batches(iter_texts(batch)):
                for (_, is_final), tokens in zip(chunks, encoder.feed_many(chunks)):
                    ids += tokens
                    if is_final:
                        offsets.append(len(ids))
            yield pa.ListArray.from_arrays(offsets, np.frombuffer(ids, np.int32))

    return make_arrow_udf(encode_texts, "ARRAY<INT>")(text)


def decode(ids: Column | str, vocabulary: Vocabulary, readable: bool = False) -> Column:
    """Decode an array of token ids with ``Decoder``. Null ids are skipped; a null array yields an empty string."""
    decoder = Decoder(vocabulary, readable)

    def decode_ids(batch: pa.Array) -> pa.Array:
        lengths = batch.value_lengths().fill_null(0).to_numpy()
        rows = np.split(batch.flatten().fill_null(-1).to_numpy(), np.cumsum(lengths))[
            :-1
        ]
        return pa.array(
            ["".join(starmap(decoder.feed, _pieces(row))) for row in rows], pa.string()
        )

    return make_arrow_udf(decode_ids, "STRING")(ids)


def _pieces(sequence: Sequence) -> Iterator[tuple[Sequence, bool]]:
    """Yield (chunk, is_final) pairs. An empty sequence yields one empty chunk."""
    for start in range(0, max(len(sequence), 1), CHUNK_LENGTH):
        yield sequence[start : start + CHUNK_LENGTH], start + CHUNK_LENGTH >= len(
            sequence
        )


def _iter_chunk_batches(texts: Iterable[str]) -> Iterator[list[tuple[str, bool]]]:
    """Yield the chunks of all texts in batches of bounded size, regardless of individual text length."""
    batch, num_chars = [], 0
    for chunk, is_final in chain.from_iterable(map(_pieces, texts)):
        batch.append((chunk, is_final))
        num_chars += len(chunk)
        if num_chars >= CHARS_PER_BATCH:
            yield batch
            batch, num_chars = [], 0
    yield batch
