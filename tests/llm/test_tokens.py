"""Compare token IDs and counts with the tokenizers library's output on unsplit texts."""

import json
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsift.llm import tokens, transducers
from starsift.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from starsift.llm.token_counts import CompiledTokenizer, compile_tokenizer, count_tokens
from starsift.llm.tokens import TokenEncoder, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TOKENIZERS,
    documents,
    reference_token_ids,
    library_tokenizer,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, executed_plan, to_tuples

FRAGMENTS = [*" \n\t'.,!:)1aelrstvEΣé́ 　\x1c\x85٣😀", "  ", " the", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join) | st.text(),
    min_size=5,
    max_size=20,
)


@cache
def compiled() -> CompiledTokenizer:
    return compile_tokenizer(get_tokenizer_path(BYTE_TOKENIZER))


@cache
def encoder(name: str) -> TokenEncoder:
    return TokenEncoder(get_tokenizer_path(name))


def encode(token_encoder: TokenEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = token_encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def assert_token_counts(texts: list[str]) -> None:
    expected = [len(reference_token_ids(BYTE_TOKENIZER, text)) for text in texts]
    assert compiled().count(pa.array(texts, pa.string())).tolist() == expected


@settings(deadline=None, max_examples=150, derandomize=True)
@given(TEXTS)
def test_token_counts_and_ids_match_tokenizers_library(texts):
    assert_token_counts(texts)
    for name in TOKENIZERS:
        assert encode(encoder(name), texts) == [
            [*reference_token_ids(name, text), 0] for text in texts
        ]


def test_token_counts_are_independent_of_chunk_boundaries():
    edge_case_text = "x'll  'r\n\n're's 1 !'ve "
    assert_token_counts([edge_case_text * 300, "", ""])
    assert_token_counts([""])


def test_counts_long_pre_tokens_using_state_maps():
    rng = random.Random(0)
    periodic_texts = [
        prefix + pattern * 700
        for prefix in ("", " ", " b")
        for pattern in ("a", "ab", "-", "0", "\n", "語")
    ]
    assert_token_counts(
        [
            *periodic_texts,
            *("".join(rng.choices("etaoin", k=size)) for size in range(120, 400, 7)),
        ]
    )


def test_transition_and_word_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(transducers, "MAX_TRANSITIONS", 50)
    monkeypatch.setattr(transducers, "BYTES_PER_RUN", 300)
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 40)
    for seed in range(3):
        texts = [
            generate_text(seed, 300),
            generate_text(seed, 200).replace(" ", ""),
            *filter(None, EDGE_CASE_TEXTS),
        ]
        assert_token_counts(texts)
        expected = [[*reference_token_ids(WORD_TOKENIZER, text), 0] for text in texts]
        assert encode(encoder(WORD_TOKENIZER), texts) == expected


def test_prefix_scan_matches_sequential_state_transitions():
    state_maps = np.random.default_rng(0).permuted(
        np.tile(np.arange(5), (77, 1)), axis=1
    )
    states = [0]
    for state_map in state_maps[:-1]:
        states.append(state_map[states[-1]])
    assert transducers.compute_entry_states(state_maps).tolist() == states


def test_unsupported_tokenizer_fails_to_compile_and_falls_back_to_full_text_encoding(
    tmp_path,
):
    config = json.loads(library_tokenizer(BYTE_TOKENIZER).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "other.json"
    path.write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        compile_tokenizer(str(path))
    text = "One, two.\nThree"
    expected = [*Tokenizer.from_file(str(path)).encode(text).ids, 7]
    assert encode(TokenEncoder(str(path), end_id=7), [text]) == [expected]
    assert all(encoder(name).by_word for name in TOKENIZERS)


def test_count_tokens_handles_edge_case_rows_without_shuffle(spark):
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, edge_case_rows())), compiled()
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(BYTE_TOKENIZER, text)),
            "clash",
        )
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "count"), expected
    )
    assert "Exchange" not in executed_plan(counts_df)
    assert to_tuples(count_tokens(documents(spark, []), compiled())) == []


def test_invalid_utf8_counts_as_replacement_character(spark):
    # The invalid byte in this test is synthetic.
    counts_df = count_tokens(
        spark.sql("SELECT CAST(X'61FF62' AS string) AS text"), compiled()
    )
    assert to_tuples(counts_df.select("n_tokens")) == [
        (len(reference_token_ids(BYTE_TOKENIZER, "a�b")),)
    ]
