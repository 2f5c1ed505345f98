import random
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import collect_by_id, read_table_rows
from tillwatch.llm.bpe import Encoder, decode_tokens
from tillwatch.llm.jobs import MERGES_FILE, token_report
from tillwatch.llm.vocabularies import MergeVocabulary, tokenizer_file
from tillwatch.session import create_small_dataframe

FRAGMENTS = [
    "a",
    "aa",
    "A",
    "in",
    "'s",
    "'",
    "'l",
    "l",
    "re",
    "0",
    "00",
    "=",
    "-",
    "é",
    "語",
    "😀",
]
FRAGMENTS += [
    " ",
    "  ",
    "\n",
    "\x00",
    "\x1c",
    "\x85",
    "\xa0",
    "\u3000",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_file(MERGES_FILE)))


@pytest.fixture(scope="module")
def agree(vocabulary, library):
    encoder = Encoder(vocabulary)
    return lambda *texts: encoder.encode(texts).tolist() == [
        library.encode(t).ids for t in texts
    ]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4)
)
def test_encoding_matches_reference_for_arbitrary_text(agree, texts):
    assert agree(*texts)


def test_pretokenization_matches_reference_across_code_points(agree):
    chars = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    for start in range(0, len(chars), 2000):
        assert agree(
            "".join(f"{char}'s {char} " for char in chars[start : start + 2000])
        ), start


def test_encoding_matches_reference_for_concatenated_tokens_and_repeated_chars(
    agree, vocabulary
):
    tokens = [token.decode() for token in vocabulary.tokens if token.isalpha()]
    assert agree("".join(random.Random(1).choices(tokens, k=20_000)))
    assert all(
        agree(char * count) for char in "a=0 \n.ab" for count in (*range(70), 5001)
    )


@pytest.mark.parametrize(
    "alphabet", ["ab", "etaoin", "0123456789", "=-_.*", " \n", "語言éぁ"]
)
def test_encoding_matches_reference_for_long_random_strings(agree, alphabet):
    rng = random.Random(2)
    assert agree(
        *("".join(rng.choices(alphabet, k=size)) for size in (256, 257, 20_000))
    )


def test_token_report_matches_reference(spark, sample_dir, library):
    def make_expected_row(row):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return (
            row["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    report = token_report(spark, sample_dir).collect()
    assert sorted(map(tuple, report)) == sorted(
        map(make_expected_row, read_table_rows(sample_dir))
    )


def test_decoding_handles_truncated_null_and_invalid_ids(spark, vocabulary, library):
    truncated_ids = library.encode("a😀").ids[:-1]
    rows = [(1, truncated_ids), (2, None), (3, [64, None, -5, 10**6, 50256]), (4, [])]
    tokens_df = create_small_dataframe(spark, rows, "doc_id int, token_ids array<int>")
    expected = {1: library.decode(truncated_ids), 2: "", 3: "a<|endoftext|>", 4: ""}
    assert collect_by_id(decode_tokens(tokens_df, vocabulary), "decoded") == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        MergeVocabulary.read(tokenizer_file("word_bpe_49k.json"))
