import hashlib
import json
import os
import random
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import jobs
from tallyhouse.llm.bpe import streams
from tallyhouse.llm.bpe.columns import decode, encode
from tallyhouse.llm.bpe.merges import MergeList, MergeTransducer
from tallyhouse.llm.bpe.streams import Decoder, Encoder
from tallyhouse.llm.bpe.vocabulary import load_vocabulary
from tallyhouse.llm.tables import read_table
from tallyhouse.operators.frames import create_local_dataframe
from tests.llm.corpora import (
    make_documents,
    random_text,
    make_documents_with_ids,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"abersltvd'' \n\t!.19éΣςİß世😀",
    *"\x00\x1c\x85\xa0\N{COMBINING ACUTE ACCENT}\N{COMBINING DOT BELOW}\N{ZERO WIDTH SPACE}\N{EN QUAD}",
    *"\N{HANGUL CHOSEONG KIYEOK}\N{HANGUL JUNGSEONG A}\N{HANGUL JONGSEONG KIYEOK}\N{ANGSTROM SIGN}",
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|end", "</w>", "the"],
    *["aaaaaaaaaaa", "       ", "!!!!!!!'"],
]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=80).map(
    "".join
) | st.text(max_size=60)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codec(request):
    vocabulary = load_vocabulary(tokenizer_path(request.param))
    return (
        Encoder(vocabulary),
        Decoder(vocabulary),
        Tokenizer.from_file(tokenizer_path(request.param)),
    )


@settings(max_examples=1500)
@given(TEXTS, st.integers(1, 40))
def test_streaming_encoding_matches_reference_for_any_chunk_size(
    codec, text, chunk_size
):
    encoder, _, reference = codec
    ids = [
        token
        for start in range(0, len(text), chunk_size)
        for token in encoder.feed(text[start : start + chunk_size])
    ]
    assert [*ids, *encoder.feed("", final=True)] == reference.encode(
        text, add_special_tokens=False
    ).ids


@settings(max_examples=300)
@given(st.lists(TEXTS, max_size=6), st.integers(0, 80))
def test_batch_encoding_matches_reference_when_cache_overflows(codec, texts, split_at):
    encoder, _, reference = codec
    with patch.object(streams, "CACHED_WORDS", 5):
        ids = encoder.feed_many(
            chunk
            for text in texts
            for chunk in [(text[:split_at], False), (text[split_at:], True)]
        )
    expected = reference.encode_batch_fast(texts, add_special_tokens=False)
    assert [[*head, *tail] for head, tail in zip(ids[::2], ids[1::2])] == [
        encoding.ids for encoding in expected
    ]


def test_encoding_matches_reference_across_unicode_characters(codec):
    encoder, _, reference = codec
    characters = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    texts = [
        f"a{char}b {char}{char}! 1{char}\N{COMBINING DOT BELOW}" for char in characters
    ]
    expected = reference.encode_batch_fast(texts, add_special_tokens=False)
    assert [
        text
        for text, encoding in zip(texts, expected)
        if encoder.feed(text, final=True).tolist() != encoding.ids
    ] == []


@pytest.mark.parametrize("alphabet", ["a", "ha", "etaoinshr", "=-*!'", "世界你好"])
def test_encodes_very_long_word_in_constant_memory(codec, alphabet):
    encoder, _, reference = codec
    text = "".join(random.Random(0).choices(alphabet, k=20_000))
    ids = []
    for start in range(0, len(text), 50):
        ids += encoder.feed(text[start : start + 50])
        assert encoder.held_back < 450
    assert [*ids, *encoder.feed("", final=True)] == reference.encode(
        text, add_special_tokens=False
    ).ids


def test_lookahead_covers_merge_chain_where_last_byte_determines_first_token():
    chain = [(left, right, 300 + left) for left, right in pairwise(range(21))][::-1]
    merges = MergeList(chain, range(256), range(256))
    assert merges.apply(bytes(range(20)))[0] != merges.apply(bytes(range(21)))[0]
    assert merges.lookahead == 20


@pytest.mark.parametrize("seed", range(30))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = [0, 1, 2]
    rules = {}
    for merged in range(256, 268):
        pair = rng.choice(tokens), rng.choice(tokens[:4])
        tokens.append(rules.setdefault(pair[:: rng.choice([1, -1])], merged))
    merges = MergeList(
        [(*pair, merged) for pair, merged in rules.items()], range(256), range(256)
    )
    word = bytes(rng.choices(range(3), k=400))
    expected = merges.apply(word)
    for split_at in range(1, len(word)):
        prefix_tokens = merges.apply(word[:split_at])
        num_stable = int(
            (
                np.cumsum([merges.lengths[token] for token in prefix_tokens])
                <= split_at - merges.lookahead
            ).sum()
        )
        assert prefix_tokens[:num_stable] == expected[:num_stable]
    assert MergeTransducer(merges).feed(word, ends_word=True) == expected


@settings(max_examples=300)
@given(st.lists(st.integers(0, 300) | st.integers(0, 51_000), max_size=30))
def test_streaming_decoding_matches_reference_for_arbitrary_ids(codec, ids):
    _, decoder, reference = codec
    text = "".join(decoder.feed(np.array([token])) for token in ids) + decoder.feed(
        np.array([], int), final=True
    )
    assert text == reference.decode(ids, skip_special_tokens=False)


def test_edge_case_rows_round_trip(spark):
    vocabulary = load_vocabulary(tokenizer_path("byte_bpe_50k.json"))
    rows = [
        (None, "".join(EDGE_CASE_FRAGMENTS)),
        (1, None),
        (2, ""),
        (3, random_text(1, 100_000) + "😀" * 40_000),
        (4, "a"),
        (4, "a"),
    ]
    docs = with_conflicting_columns(make_documents_with_ids(spark, rows))
    decoded_rows = (
        docs.select("doc_id", decode(encode("text", vocabulary), vocabulary))
        .orderBy("doc_id")
        .collect()
    )
    assert list(map(tuple, decoded_rows)) == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    invalid_ids_df = create_local_dataframe(
        spark, [(None,), ([None, 64, -1],)], "ids ARRAY<INT>"
    )
    assert [
        text for (text,) in invalid_ids_df.select(decode("ids", vocabulary)).collect()
    ] == ["", "a"]
    assert make_documents(spark, []).select(encode("text", vocabulary)).isEmpty()


def test_readable_decoding_converts_byte_level_tokens_and_end_of_word_markers():
    vocabulary = jobs.load_default_vocabulary()
    ids = np.array(Encoder(vocabulary).feed("Grüße  aus Köln!", final=True))
    assert (
        Decoder(vocabulary, readable=True).feed(ids, final=True) == "grüße aus köln ! "
    )


def test_rejects_non_streamable_tokenizers(tmp_path):
    spec = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_text()) | {
        "normalizer": {"type": "NFKD"}
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="normalizer"):
        load_vocabulary(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="before it is made"):
        MergeList([(256, 2, 257), (0, 1, 256)], range(256), range(256))


def test_sample_token_digests_match_reference(spark, sample_dir):
    reference = Tokenizer.from_file(tokenizer_path(jobs.VOCABULARY_FILE))
    expected = []
    for doc_id, text in (
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = reference.encode(text, add_special_tokens=False).ids
        outputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(output.encode()).hexdigest() for output in outputs),
            )
        )
    assert sorted(
        map(tuple, jobs.token_digests(spark, sample_dir).collect())
    ) == sorted(expected)
