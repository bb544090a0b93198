"""Token operators against the libraries that define their results."""

import base64
import hashlib
import random

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from schemashift.llm import byte_pairs, packing, token_counts
from schemashift.llm.pieces import BYTE_LEVEL


def odd_texts():
    rnd = random.Random(3)
    signs = ["a", "b", " ", "  ", "\n", "\t", "é", "日", "'s", "12", "<|endoftext|>", "…", " ", "Zz", ".", "🙂", "\0"]
    return [None, "", " ", "a", " a", "a ", "x" * 5000, "same text", "same text", "a\r\n\n b",
            *("".join(rnd.choice(signs) for _ in range(80)) for _ in range(150))]


def test_token_counts_equal_the_library(documents, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    texts = odd_texts()
    got = {r["doc_id"]: r for r in token_counts.token_counts(documents(texts), path, limit=100).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False))
        assert (got[i]["n_tokens"], got[i]["over_limit"], got[i]["n_bytes"]) == (n, n > 100, len((text or "").encode()))


def test_byte_pairs_equal_the_library_and_decode_to_the_text(documents, tokenizers):
    path = f"{tokenizers}/byte_bpe_multi_50k.tiktoken"
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts()
    ids = {r["doc_id"]: r["token_ids"] for r in byte_pairs.encoded(documents(texts), path).collect()}
    back = {r["doc_id"]: r for r in byte_pairs.round_trip(documents(texts), path).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(ids[i], "<u4").tolist() == library.encode_ordinary(text or "")
        assert back[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_long_pieces_equal_the_library(tokenizers):
    path = f"{tokenizers}/byte_bpe_multi_50k.tiktoken"
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(8)
    known = [t.decode() for t in ranks if t.isalpha()]
    n = byte_pairs.LONG_PIECE
    pieces = ["a" * n, "ab" * n, "aab" * n, *("".join(rnd.choices(letters, k=n)) for letters in ("ab", "etaoinsrh", known) for _ in range(5))]
    got = byte_pairs.BytePairs(path).encode([p.encode() for p in pieces])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == list(map(library.encode_ordinary, pieces))


def test_packing_keeps_every_token_once(documents, tokenizers):
    path, capacity = f"{tokenizers}/word_bpe_49k.json", 16
    library = Tokenizer.from_file(path)
    texts = odd_texts()
    parts = packing.pieces(documents(texts), path, capacity, end_id=1)
    rows = packing.best_fit_packing(parts, capacity, partition_pieces=40).collect()
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: (r["piece"], r["offset"])):
        assert r["start"] == by_doc.get(r["doc_id"], 0)
        by_doc[r["doc_id"]] = r["start"] + r["length"]
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert by_doc == {i: len(library.encode(t or "", add_special_tokens=False)) + 1 for i, t in enumerate(texts)}
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(by_sequence) <= 1.05 * sum(by_doc.values()) / capacity + 2
    assert packing.best_fit_packing(packing.pieces(documents([]), path, capacity, 1), capacity).count() == 0


def test_bound_is_below_every_packing():
    rng = np.random.default_rng(1)
    for capacity in (10, 97):
        for _ in range(50):
            lengths = rng.integers(1, capacity + 1, rng.integers(1, 60))
            assert packing.fewest_sequences(lengths, capacity) <= packing.best_fit_decreasing(lengths, capacity)[2]
    assert packing.fewest_sequences(np.array([6, 6, 6]), 10) == 3


def test_words_encode_as_within_whole_texts(tokenizers):
    """Every character below U+0250 at the edges of words, with signs, capitals and contractions."""
    encoder = packing.WordEncoder(f"{tokenizers}/word_bpe_49k.json")
    for form in ("{0}a{0}", "a{0}'s", "{0}", "Ab{0}, {0}Ab", "ab.{0}"):
        text = " ".join(form.format(chr(code)) for code in range(1, 0x250)) + " Naïve. ΌΣ é it's"
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.of_text(text), dtype="<u4").tolist() == want
