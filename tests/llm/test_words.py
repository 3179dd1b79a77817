"""Words that polynomials of their letters cannot tell apart."""

import numpy as np
from tokenizers import Tokenizer

from graphpeel.llm import near_dedup, packing
from graphpeel.llm.tokens import Places, WordEncoder, encode_texts
from graphpeel.llm.words import hash_words, new_seed


def twins(steps):
    """Two words of 2^steps letters whose polynomials agree modulo 2^64 in every odd number, if long enough."""
    a, b = "a", "b"
    for _ in range(steps):
        a, b = a + b, b + a
    return a, b


def test_each_word_has_its_own_hash():
    for seed in (0, new_seed()):
        for steps in range(12):
            assert len(set(hash_words([w.encode() for w in twins(steps)], seed=seed).hashes.tolist())) == 2
    assert hash_words([b"word"], seed=1).hashes != hash_words([b"word"], seed=2).hashes


def test_such_words_keep_their_own_ids():
    encoder, whole = WordEncoder.of(packing.default_tokenizer()), Tokenizer.from_file(packing.default_tokenizer())
    for word, ids in zip(twins(10), encode_texts(encoder, twins(10)), strict=True):
        assert ids.tolist() == whole.encode(word, add_special_tokens=False).ids


def test_such_words_do_not_link_documents(spark):
    a, b = twins(10)
    docs = spark.createDataFrame([(1, " ".join([a] * 9)), (2, " ".join([b] * 9)), (3, " ".join([a] * 9))], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.group_near_copies(docs).collect()}
    assert found == {1: 1, 2: 2, 3: 1}


def test_the_table_of_known_words_grows_with_them():
    places = Places()
    small = len(places.keys)
    hashes = np.random.default_rng(1).integers(0, 2**64, 70_000, np.uint64)
    for at in range(0, len(hashes), 7_000):
        places.add(hashes[at : at + 7_000])
    assert places.find(hashes).tolist() == list(range(len(hashes)))
    assert (places.find(~hashes) == -1).all()
    assert small < 100_000 < len(places.keys) < 300_000
