"""Tests for lattice encoding and round-trip decoding against the sentencepiece library."""

import random
import struct

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from creditloom.execution import create_local_dataframe
from creditloom.llm import jobs
from creditloom.llm.lattice import encode_words
from creditloom.llm.piece_model import SPACE_MARKER, load_piece_model
from creditloom.llm.sentence_pieces import decode, encode_documents
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import apply_column_function, physical_plan, records


@pytest.fixture(scope="module")
def path():
    return jobs.resolve_tokenizer_path(jobs.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.mark.parametrize("broadcast_bytes", [0, 5000])
def test_encoding_matches_sentencepiece_on_adversarial_texts(
    spark, path, library, broadcast_bytes
):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(piece_id)
        for piece_id in range(259, library.get_piece_size())
    ]
    texts = ["".join(rng.choices(pieces, k=12)) for _ in range(400)]
    texts += [
        "".join(rng.choices(alphabet, k=60))
        for alphabet in ("ae", "ls ", "-=*. ", "é\n\U0001f9a6") * 40
    ]
    texts += [f"x{char * length}y" for char in " -=.ao" for length in range(1, 140)]
    encoded_df = encode_documents(
        documents(spark, enumerate(texts)), path, broadcast_bytes
    )
    assert records(encoded_df.select("doc_id", "ids")) == list(
        enumerate(library.encode(texts))
    )


def test_unigram_model_selects_most_likely_segmentation(spark, tmp_path):
    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, piece_type, score=0.0):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    # Build a synthetic model protobuf with <unk>, byte pieces and scored pieces.
    # Byte fallback is enabled and extra whitespace is preserved.
    rng = random.Random(0)
    vocab = {
        "".join(rng.choices(f"ab{SPACE_MARKER}", k=rng.randint(1, 4)))
        for _ in range(90)
    }
    entries = [
        encode_piece("<unk>", 2),
        *(encode_piece(f"<0x{byte:02X}>", 6) for byte in range(256)),
    ]
    entries += [
        encode_piece(text, 1, -rng.randint(4, 40) / 4) for text in sorted(vocab)
    ]
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        b"".join(
            [*entries, encode_field(2, b"\x98\x02\x01"), encode_field(3, b"\x20\x00")]
        )
    )

    texts = ["".join(rng.choices("aaabbb  é", k=i % 40)) for i in range(200)]
    expected = SentencePieceProcessor(model_file=str(model_path)).encode(texts)
    encoded_df = encode_documents(documents(spark, enumerate(texts)), str(model_path))
    assert records(encoded_df.select("doc_id", "ids")) == list(enumerate(expected))


def test_edge_case_rows_round_trip(spark, path, library):
    rows = [
        *[(None, "twice <s>")] * 2,
        *enumerate(EDGE_CASE_TEXTS),
        (20, "one id"),
        (20, "two texts"),
    ]
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, rows)), path, 40
    )
    result_df = encoded_df.select(
        "doc_id", "text", "ids", "n_tokens", decode(F.col("ids"), path), "word"
    )
    assert records(result_df) == [
        (doc_id, text, ids := library.encode(text or ""), len(ids), text or "", "extra")
        for doc_id, text in rows
    ]
    assert encode_documents(documents(spark, []), path).isEmpty()


def test_decoding_matches_sentencepiece_and_handles_invalid_ids(spark, path, library):
    word_id = library.piece_to_id(f"{SPACE_MARKER}the")
    space_id = library.piece_to_id(SPACE_MARKER)
    id_lists = [
        [1, word_id, word_id, 2],
        [0, word_id],
        [space_id, word_id],
        [35, word_id],
        [word_id, 3 + 0xC3, word_id],
    ]
    edge_cases = [[], None, [None, -1, 10**6]]
    actual = apply_column_function(
        spark, lambda ids: decode(ids, path), id_lists + edge_cases, "array<int>"
    )
    assert actual == [*library.decode(id_lists), "", None, library.decode([0] * 3)]


def test_lattice_runs_in_jvm_without_extra_shuffles(spark, path, capsys):
    words_df = create_local_dataframe(
        spark, [(" lattice",)], "word string"
    ).repartition(2, "word")
    plan = physical_plan(encode_words(words_df, load_piece_model(path)), capsys)
    assert plan.count("hashpartitioning") == 1 and "Python" not in plan


def test_job_encodes_every_document(spark, small_data, library):
    docs = records(jobs.read_corpus_table(spark, small_data, "documents"))
    expected = [
        (doc_id, len(ids := library.encode(text)), ids, True)
        for doc_id, text, *_ in docs
    ]
    assert records(jobs.encode_document_pieces(spark, small_data)) == expected
