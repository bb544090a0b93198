"""Packing by the histogram of lengths, against the tokenizer library."""

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from schemashift.llm import histogram_packing as packing


def odd_texts():
    rnd = random.Random(11)
    signs = ["a", "b", " ", "  ", "\n", "\t", "é", "日", "'s", "12", "<|endoftext|>", "…", "Zz", ".", "🙂", "\0"]
    return [None, "", " ", "a ", "x" * 3000, "same text", "same text",
            *("".join(rnd.choice(signs) for _ in range(rnd.randint(1, 90))) for _ in range(200))]


def test_every_token_lies_in_one_piece_and_little_room_is_left(documents, tokenizers):
    path, capacity = f"{tokenizers}/byte_bpe_50k.json", 32
    library = Tokenizer.from_file(path)
    texts = odd_texts()
    docs = documents(texts).repartition(5).withColumnRenamed("lang", "_task")  # a column named like one made on the way
    rows = packing.pack_by_histogram(docs, path, capacity, end_id=0).collect()
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    done, sequences = dict.fromkeys(ids, 0), {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        own = ids[r["doc_id"]]
        assert r["start"] == done[r["doc_id"]] and r["doc_tokens"] == len(own)
        part = own[r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(part, dtype="<u4").tobytes())
        done[r["doc_id"]] += r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert done == {i: len(own) for i, own in ids.items()}
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert len(sequences) <= 1.05 * sum(done.values()) / capacity + 1
    assert packing.pack_by_histogram(documents([]), path, capacity, 0).count() == 0


def test_patterns_hold_the_histogram():
    rng = np.random.default_rng(2)
    for capacity in (8, 50, 1024):
        lengths, counts = np.unique(rng.integers(1, capacity + 1, 500), return_counts=True)
        histogram = dict(zip(lengths.tolist(), (counts * 10 ** 9).tolist()))
        held = dict.fromkeys(histogram, 0)
        for pattern in packing.shortest_pack_first(histogram, capacity):
            assert sum(pattern.lengths) <= capacity
            for length in pattern.lengths:
                held[length] += pattern.count
        assert held == histogram
