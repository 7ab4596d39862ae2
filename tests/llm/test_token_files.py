import os
import shutil
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from runframe.llm import pfor
from runframe.llm.token_files import TokenFile, read_tokens, write_tokens
from runframe.llm.tokenizing import build_text_encoder
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text

WORD_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

NUMBERS = st.one_of(
    st.integers(1000, 1015), st.integers(0, 2**32 - 1), st.just(2**32 - 1)
)
TEXT_FRAGMENTS = [
    *"aJsZ .,!$)'\n1<ªµßÿÀ\u030c\u00a0\u0085\x1cΣİé猫😀",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
]


@settings(max_examples=200)
@given(
    st.lists(NUMBERS, min_size=1, max_size=40), st.integers(1, 30), st.integers(0, 100)
)
def test_pfor_round_trips_any_values_at_any_percentile(values, repeats, percentile):
    values = np.repeat(np.array(values, np.uint32), repeats)
    data, sizes = pfor.encode(values, percentile)
    assert len(data) == sizes.sum()
    assert (
        pfor.decode(data, np.cumsum(sizes) - sizes)[: len(values)].tolist()
        == values.tolist()
    )


def test_pfor_stores_outliers_as_exceptions_without_increasing_bit_width():
    values = np.array([5000 + n % 8 for n in range(128)], np.uint32)
    values[[9, 100]] = 5000 + 2**18, 5000 + 24
    data, _ = pfor.encode(values)
    assert data[:7] == (5000).to_bytes(4, "little") + bytes([3, 2, 2])
    assert data[7 + 3 * 16 :] == bytes([9, 0, 128, 100, 3, 0])
    assert len(pfor.encode(values, percentile=100)[0]) == 7 + 19 * 16


@pytest.mark.parametrize("file", [WORD_BPE_PATH, BYTE_BPE_PATH], ids=["words", "bytes"])
def test_cached_word_encoding_matches_full_text_tokenization(file):
    tokenizer = Tokenizer.from_file(file)
    encode = build_text_encoder(tokenizer.to_str())

    @settings(max_examples=1500)
    @given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
    def assert_ids_match(text):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert (
            np.frombuffer(encode(pa.array([text]))[0].as_py(), np.uint32).tolist()
            == expected
        )

    assert_ids_match()


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((n * 37 % 101, generate_text(n, n)) for n in range(101)),
    ]
    rows.append((500, generate_text("longer than one step of the encoder", 150_000)))
    write_tokens(
        documents(spark, rows), str(tmp_path), WORD_BPE_PATH, end_id=1, file_tokens=500
    )
    files = list(tmp_path.glob("*.pfor"))
    assert len(files) > 12
    # Simulate an orphan file from a failed attempt; it is not listed in the manifest.
    shutil.copy(files[0], tmp_path / "000000-000-abandoned.pfor")

    result_rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(WORD_BPE_PATH)
    expected = (
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for doc_id, text, *_ in rows
    )
    assert Counter((row.doc_id, *row.ids) for row in result_rows) == Counter(expected)
    sorted_doc_ids = sorted(row[0] for row in rows if row[0] is not None)
    assert [row.doc_id for row in result_rows] == [*sorted_doc_ids, None, None]
    assert [row.start for row in result_rows] == [
        0,
        *accumulate(len(row.ids) for row in result_rows[:-1]),
    ]
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, rows), str(tmp_path), WORD_BPE_PATH, end_id=1)


def test_block_index_supports_range_reads_and_truncated_file_raises(spark, tmp_path):
    text = generate_text(1, 900)
    write_tokens(
        documents(spark, [(1, text)]), str(tmp_path), BYTE_BPE_PATH, end_id=2**32 - 1
    )
    ids = [*Tokenizer.from_file(BYTE_BPE_PATH).encode(text).ids, 2**32 - 1]
    (content,) = (file.read_bytes() for file in tmp_path.glob("*.pfor"))
    for start, end in [(0, 1), (127, 129), (128, 256), (700, len(ids))]:
        assert (
            TokenFile(pa.BufferReader(content)).ids(start, end).tolist()
            == ids[start:end]
        )
    with pytest.raises(ValueError, match="cut short"):
        TokenFile(pa.BufferReader(content[:-3]))


def test_empty_input_round_trips(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), WORD_BPE_PATH, end_id=1)
    assert read_tokens(spark, str(tmp_path)).count() == 0
