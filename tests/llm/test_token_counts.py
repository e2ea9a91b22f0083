"""Test token counts against the tokenizers library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyloom.llm import jobs
from tallyloom.llm.__main__ import main
from tallyloom.llm.token_counts import MergeTable
from tests.comparing import assert_same_rows
from tests.llm.corpus import get_physical_plan, read_corpus_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\u1680.,;:!?'\"-<|>0aAsé漢🙂\u0301\u0558Σ",
    *(
        "'s",
        "'ll",
        "the",
        "  ",
        "aaaa",
        "123",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endoftext",
    ),
]
TEXTS = st.lists(
    st.one_of(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), st.text()
    ),
    max_size=20,
)


@pytest.fixture(scope="module")
def library(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(f"{tokenizer_dir}/{jobs.COUNTING_TOKENIZER}")


@pytest.fixture(scope="module")
def table(tokenizer_dir) -> MergeTable:
    return MergeTable.from_file(f"{tokenizer_dir}/{jobs.COUNTING_TOKENIZER}")


def expected_counts(tokenizer: Tokenizer, texts: list[str]) -> list[int]:
    return [
        len(encoding)
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(max_examples=400, deadline=None)
@given(texts=TEXTS)
def test_counts_match_reference_for_arbitrary_texts(table, library, texts):
    assert table.count(pa.array(texts, pa.string())).tolist() == expected_counts(
        library, texts
    )


def test_repeated_symbols_merge_left_to_right(table, library):
    texts = [
        symbol * length
        for symbol in ("a", "=", " ", "\n", "ab", "0", "é")
        for length in (*range(40), 50_001)
    ]
    assert table.count(pa.array(texts)).tolist() == expected_counts(library, texts)


def test_job_counts_tokens_for_every_document_without_shuffle(
    spark, library, corpus_dir
):
    rows = read_corpus_rows(corpus_dir)
    texts = [text or "" for _, text, _ in rows]
    counts = expected_counts(library, texts)
    result_df = jobs.token_counts(spark, corpus_dir)
    assert_same_rows(
        result_df,
        [
            (row[0], len(text.encode()), n, n > 1024)
            for row, text, n in zip(rows, texts, counts)
        ],
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_rejects_unsupported_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        MergeTable.from_file(f"{tokenizer_dir}/{jobs.PACKING_TOKENIZER}")


def test_cli_writes_token_counts(spark, odd_corpus, tmp_path):
    assert (
        main(
            [
                "token_counts",
                "--data-dir",
                odd_corpus,
                "--limit",
                "0",
                "--output",
                f"{tmp_path}/counts",
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/counts"),
        jobs.token_counts(spark, odd_corpus, limit=0),
    )
