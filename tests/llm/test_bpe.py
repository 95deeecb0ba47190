from hashlib import sha256
from itertools import batched
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from herdpool.llm import bpe, queries
from herdpool.llm.tokenizer import WordTokenizer, default_tokenizer_file
from herdpool.llm.transducer import Transducer, compile_transducer
from tests.llm.corpus import make_documents_df, random_words, read_stored_rows
from tests.support import make_df, collect_sorted

# Synthetic inputs that cover tokenizer edge cases.
EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "It's they'RE we'll ''s !'t rock'n'roll",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ ẞ é ́a K",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "1234 ½ x² a b c\u0085d\x1ce\x00f​g",
    "漢字とかな、한글 👩‍👩‍👧 \U0010ffff",
    "a" * 49 + " " + "ab" * 3000 + " " + "!" * 999,
    "".join(random_words(Random(0), 2000)),
]


def build_transducer(folder: Path, entries: dict) -> Transducer:
    (folder / "lexicon").write_bytes(compile_transducer(entries.items()))
    return Transducer(str(folder / "lexicon"))


def expected_ids(library, texts) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in library.encode_batch(list(texts), add_special_tokens=False)
    ]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", max_size=5), st.lists(st.integers(0, 2), max_size=3)
    ),
    st.text("abé", max_size=6),
)
def test_transducer_translates_only_lexicon_words(
    tmp_path_factory, entries, extra_word
):
    words = [*entries, extra_word]
    is_known, ids = build_transducer(
        tmp_path_factory.mktemp("lexicon"), entries
    ).translate(pa.array(words))
    assert is_known.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries.get(word, []) for word in words]


def test_transducer_shares_suffix_states(tmp_path):
    entries = {
        stem + suffix: [i, j]
        for i, stem in enumerate(["talk", "walk"])
        for j, suffix in enumerate(["ed", "ing"])
    }
    # The start state, four states for "?alk", then "e", "i", "in", the end of the word, and the state after it.
    assert build_transducer(tmp_path, entries).n_states == 10


def test_token_ids_match_with_and_without_lexicon(tokenizer, library, tmp_path):
    words = pa.array(["it", "'s", "a", "b", "rock", "roller", "1", "é"])
    transducer = build_transducer(
        tmp_path,
        dict(zip(words.to_pylist(), tokenizer.encode_words(words).to_pylist())),
    )
    for lexicon in (None, transducer):
        assert tokenizer.encode(
            pa.array(EDGE_CASE_TEXTS), lexicon
        ).to_pylist() == expected_ids(library, EDGE_CASE_TEXTS)


def test_encode_looks_up_known_words_in_lexicon(tokenizer, library, tmp_path):
    ids = tokenizer.encode(
        pa.array(["Cow goat"]), build_transducer(tmp_path, {"cow": [7, 7]})
    )
    assert ids.to_pylist() == [[7, 7, *expected_ids(library, ["goat"])[0]]]


def test_encode_matches_reference_across_code_points(tokenizer, library):
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    texts = [
        " ".join(f"a{chr(point)}.{chr(point)}1" for point in batch)
        for batch in batched(code_points, 256)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected_ids(library, texts)


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aAsStT'’ .1é́Σ\n"), min_size=1, max_size=4))
def test_encode_and_decode_match_reference_on_arbitrary_text(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == expected_ids(library, texts)
    assert tokenizer.decode(ids).to_pylist() == library.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        WordTokenizer(
            str(Path(default_tokenizer_file()).with_name("byte_bpe_50k.json"))
        )


def test_encodes_edge_case_rows(spark, tokenizer, library):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "cow"),
        (20, None),
        (21, "cow " * 9),
        (21, "cow " * 9),
    ]
    expected = zip(
        (doc_id for doc_id, _ in input_rows),
        expected_ids(library, (text or "" for _, text in input_rows)),
    )
    encoded_df = bpe.encode_documents(make_documents_df(spark, input_rows), tokenizer)
    assert collect_sorted(encoded_df) == collect_sorted(
        make_df(spark, "doc_id bigint, ids array<int>", expected)
    )
    assert bpe.encode_documents(make_documents_df(spark, []), tokenizer).count() == 0


def test_text_larger_than_batch_is_not_truncated(spark, tokenizer):
    docs_df = spark.range(3, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('cow ', if(id = 1, 2000000, 1)) AS text"
    )
    assert collect_sorted(
        bpe.encode_documents(docs_df, tokenizer).selectExpr("size(ids)")
    ) == [(1,), (1,), (2_000_000,)]


def test_counts_words_across_documents(spark, tokenizer):
    docs_df = make_documents_df(spark, [(1, "Cow, cow"), (2, "COW's"), (3, None)])
    assert collect_sorted(bpe.count_words(docs_df, tokenizer)) == [
        ("'s", 1),
        (",", 1),
        ("cow", 3),
    ]


def test_decode_skips_invalid_token_ids(spark, tokenizer):
    ids_df = make_df(
        spark, "ids array<int>", [(None,), ([],), ([0, None, -1, 99999, 49407],)]
    )
    assert collect_sorted(ids_df.select(bpe.decode_tokens("ids", tokenizer))) == [
        ("",),
        ("",),
        ("! <|endoftext|>",),
    ]


def test_corpus_token_digests_match_reference(spark, data_dir, library):
    doc_ids, texts = zip(*read_stored_rows(data_dir, "documents", "doc_id", "text"))
    expected = []
    for doc_id, ids in zip(doc_ids, expected_ids(library, texts)):
        digest_inputs = " ".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in digest_inputs),
            )
        )
    assert collect_sorted(queries.token_digests(spark, data_dir)) == sorted(expected)
