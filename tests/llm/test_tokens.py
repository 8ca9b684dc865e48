import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from evenkeel.llm import jobs
from evenkeel.llm.tokens.counts import count_tokens, load_counter
from evenkeel.llm.tokens.lattice import LatticeEncoder
from evenkeel.llm.tokens.pieces import decode_pieces, encode_pieces
from evenkeel.llm.tokens.vocabulary import SPACE_MARK, load_vocabulary
from tests.llm.support import generate_text, run_sql, table, with_conflicting_columns
from tests.support import assert_rows_equal, rows

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip(
        "TOKENIZER_DIR does not name a folder of tokenizers", allow_module_level=True
    )

MODEL_PATH = jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)
TOKENIZER_PATH = jobs.resolve_tokenizer_path(jobs.BYTE_TOKENIZER)

FRAGMENTS = [
    *" \n\t\r\0\x1c\x85\xa0\u2003aé=.'1日🙂",
    "  ",
    "the",
    "ing",
    "'s",
    "<s>",
    "<|endoftext|>",
    SPACE_MARK,
]
edge_case_texts = st.lists(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
    ).map("".join),
    min_size=1,
)
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (None, " "),
    (3, "Twice  the same\n"),
    (3, "Twice  the same\n"),
    (4, "x" * 30_000 + " " * 1000 + "𐍈" * 300),
    (5, generate_text(random.Random(0), 200_000)),
    (6, f"a{SPACE_MARK}b <|endoftext|> c"),
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL_PATH)


@pytest.fixture(scope="module")
def encoder():
    return LatticeEncoder(load_vocabulary(MODEL_PATH))


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(deadline=None)
@given(edge_case_texts)
def test_lattice_encoder_matches_sentencepiece(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_lattice_encoder_matches_sentencepiece_on_concatenated_pieces(encoder, library):
    rng = random.Random(1)
    texts = [
        library.decode(rng.choices(range(259, 32_000), k=4)) for _ in range(20_000)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encodes_and_decodes_edge_case_documents(spark, library):
    docs_df = with_conflicting_columns(table(spark, EDGE_CASE_DOCS))
    encoded_df = encode_pieces(docs_df, MODEL_PATH, keep=["doc_id", "piece_ids", "n"])
    expected = []
    for doc_id, text in EDGE_CASE_DOCS:
        ids = library.encode(text or "")
        expected.append(
            (
                doc_id,
                "extra",
                ids,
                len(ids),
                doc_id != 6,
                (text or "").replace(SPACE_MARK, " "),
            )
        )
    assert_rows_equal(decode_pieces(encoded_df, MODEL_PATH), expected)


def test_decode_matches_sentencepiece_and_returns_null_for_invalid_ids(spark, library):
    rng = random.Random(2)
    id_pool = [
        *range(261),
        *(
            library.piece_to_id(piece)
            for piece in [SPACE_MARK, "a", "<unk>", "<s>", "<0x20>"] * 20
        ),
    ]
    valid_sequences = [rng.choices(id_pool, k=rng.randint(1, 6)) for _ in range(3000)]
    pieces_df = table(
        spark,
        enumerate([*valid_sequences, [], None, [5, None], [32_000], [-1]]),
        "n long, piece_ids array<int>",
    )
    expected = [*map(library.decode, valid_sequences), "", None, None, None, None]
    assert_rows_equal(
        decode_pieces(pieces_df, MODEL_PATH).select("n", "text"),
        list(enumerate(expected)),
    )


@settings(deadline=None)
@given(edge_case_texts)
def test_token_counts_match_reference_tokenizer(library_count, texts):
    assert load_counter(TOKENIZER_PATH).count(pa.array(texts)).to_pylist() == list(
        map(library_count, texts)
    )


def test_fast_path_excludes_tokens_unreachable_by_bpe_merges(tmp_path):
    config = json.loads(Path(TOKENIZER_PATH).read_text(encoding="utf-8"))
    alphabet = [token for token in config["model"]["vocab"] if len(token) == 1]
    # "b" and "c" merge first, so "ab" never forms within "abc".
    config["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    config["model"]["vocab"] = {
        token: token_id for token_id, token in enumerate([*alphabet, "bc", "ab", "abc"])
    }
    config["added_tokens"] = []
    (tmp_path / "tiny.json").write_text(json.dumps(config))
    counter = load_counter(str(tmp_path / "tiny.json"))
    assert [token for token in counter.whole.to_pylist() if len(token) > 1] == [
        b"bc",
        b"ab",
    ]
    assert counter.count(pa.array(["abc", "ab", "ab abc"])).to_pylist() == [2, 1, 4]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="no normaliser"):
        load_counter(jobs.resolve_tokenizer_path("word_bpe_49k.json"))


def test_counts_tokens_in_edge_case_documents(spark, library_count):
    docs_df = with_conflicting_columns(table(spark, EDGE_CASE_DOCS))
    counts_df = count_tokens(docs_df, TOKENIZER_PATH)
    assert counts_df.columns == docs_df.columns
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, library_count(text)) for doc_id, text in EDGE_CASE_DOCS],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(decode_pieces(encode_pieces(table(spark, []), MODEL_PATH), MODEL_PATH))
        == []
    )
    assert rows(count_tokens(table(spark, []), TOKENIZER_PATH)) == []


def test_jobs_match_reference_tokenizers(spark, medium_dir, library, library_count):
    docs = rows(run_sql(medium_dir, "SELECT doc_id, text FROM documents"))
    expected_pieces = [
        (doc_id, ids := library.encode(text), len(ids), True) for doc_id, text in docs
    ]
    expected_counts = [
        (doc_id, len(text.encode()), n := library_count(text), n > 512)
        for doc_id, text in docs
    ]
    assert_rows_equal(jobs.sentence_pieces(spark, medium_dir), expected_pieces)
    assert_rows_equal(jobs.token_counts(spark, medium_dir), expected_counts)
