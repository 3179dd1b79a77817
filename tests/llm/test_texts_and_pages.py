"""Packing, token counts, mixing, quality, personal data, archive, search and the whole pipeline."""

import base64
import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from graphpeel.llm import mixing, packing, personal_data, quality, token_counts, top_k, warc
from graphpeel.llm.tables import new_folder
from graphpeel.llm.tokens import WordEncoder, encode_texts
from tests.llm.texts import no_documents, odd_documents


def test_word_ids_are_those_of_whole_texts():
    encoder, whole = WordEncoder.of(packing.default_tokenizer()), Tokenizer.from_file(packing.default_tokenizer())
    texts = ["", "don't STOP!!!'s", "a<|endoftext|>b", "İstanbul ΣΣ µm\xa0x　b\x1cc", "́x é,ÇA", "中文🙂, 12.5", None]
    for text, ids in zip(texts, encode_texts(encoder, texts), strict=True):
        assert ids.tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_packed_pieces_rebuild_every_document(spark):
    docs = odd_documents(spark)
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    rows = packing.pack_documents(docs, length=64, with_ids=True).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= -(-sum(r.length for r in rows) // 64) + 1
    want = Counter(
        (r.doc_id, tuple(ids[at : at + 64]))
        for r in docs.collect()
        for ids in [[*tokenizer.encode(r.text or "", add_special_tokens=False).ids, packing.END_ID]]
        for at in range(0, len(ids), 64)
    )
    assert Counter((r.doc_id, tuple(r.ids)) for r in rows) == want
    assert packing.pack_documents(no_documents(spark)).count() == 0


def test_edited_trees_equal_new_ones():
    encoder, rng = WordEncoder.of(packing.default_tokenizer()), random.Random(5)

    def count(text):
        return len(next(encode_texts(encoder, [text])))

    for _ in range(200):
        parts = [" ".join(rng.choices(["hello", "é", "x,", "don't"], k=64)) + " " for _ in range(rng.randint(1, 5))]
        text = "".join(parts)
        first, last = sorted(rng.choices(range(len(text) + 1), k=2))
        edit = {"first": first, "last": last, "put": rng.choice(["", " ", "new words"])}
        sums = token_counts.sum_tree(np.array([count(p) for p in parts]))
        lengths, tree, _ = token_counts.edit_tree(encoder, text, [len(p) for p in parts], sums.tolist(), [edit])
        new = text[:first] + edit["put"] + text[last:]
        assert (lengths.sum(), tree[1]) == (len(new), count(new))


def test_recount_covers_all_documents(spark):
    docs, file = odd_documents(spark), packing.default_tokenizer()
    trees = token_counts.count_tokens(docs, file)
    edits = trees.where("id = 9").selectExpr("id", "content", "array(named_struct('first', 0, 'last', 0, 'put', 'one ')) edits")
    rows = token_counts.recount_tokens(docs, trees, edits.dropDuplicates(["id", "content"]), file).collect()
    assert len(rows) == docs.count()
    assert {r.tokens - r.tokens_before for r in rows if r.id == 9} == {1}
    assert all(r.tokens == r.tokens_before and not r.encoded for r in rows if r.id != 9)


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join(["word"] * (i % 50)), s) for i, s in enumerate(["a"] * 900 + ["b"] * 300 + ["c"] * 50 + [None] * 90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).collect()
    size = Counter()
    taken, target = Counter(), {}
    for r in found:
        source = rows[r.doc_id][2]
        size[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
        assert r.size == r.doc_id % 50 and r.taken in (0, r.size, 2 * r.size)
    level = {s: target[s] / w for s, w in {"a": 5, "b": 2, "c": 1, None: 5}.items() if target[s] < 2 * size[s]}
    assert max(level.values()) - min(level.values()) < 1e-6
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 25 for s in target)
    again = Counter(mixing.mix_sources(docs.repartition(5)).collect())
    assert again == Counter(found)
    assert mixing.take_mix(docs).count() == sum(r.taken // r.size for r in found if r.size)
    copies = Counter(r.doc_id for r in mixing.take_mix(docs).collect())
    assert copies == Counter({r.doc_id: r.taken // r.size for r in found if r.taken})
    odd = odd_documents(spark)
    assert mixing.mix_sources(odd).count() == odd.count()
    assert mixing.take_mix(odd).columns == odd.columns
    assert mixing.mix_sources(no_documents(spark)).count() == 0


def test_better_texts_are_drawn_more_often(spark):
    rows = [(i, "some words", "ab"[i % 2], [0.9, 0.1, None][i % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, good double")
    taken = Counter()
    for r in mixing.mix_sources(docs, share=0.1, weight="good").collect():
        taken[rows[r.doc_id][3]] += r.taken
    assert taken[0.9] > 3 * taken[0.1] > 3 * taken[None]
    assert mixing.take_mix(docs, share=0.1, weight="good").groupBy("good").count().where("good = 0.9").first()["count"] * 2 == taken[0.9]


def test_quality_on_held_out_rows(spark):
    rng = random.Random(4)
    syllables = ["an", "re", "tion", "the", "ou", "is", "men", "la"]

    def text(junk):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(120)]
        return " ".join(w + rng.choice(["###", "$$$", "&&&"]) if junk else w for w in words)

    docs = spark.createDataFrame([(i, text(i % 5 == 0)) for i in range(600)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 > 0) quality").where("doc_id < 400")
    model = quality.fit_quality(docs, labels)
    held = quality.score_quality(docs.where("doc_id >= 400"), model).collect()
    assert np.mean([(r.score >= quality.GOOD) == (r.doc_id % 5 > 0) for r in held]) > 0.97
    odd = quality.score_quality(odd_documents(spark), model).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    unlabelled = quality.fit_quality(docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(docs.limit(3), unlabelled).collect()} == {0.5}
    assert quality.keep_good(docs, unlabelled).count() == docs.count()
    # One very long text, the first that the fit reads of its label, does not hide the others.
    first = labels.where("quality = 0").selectExpr("min_by(doc_id, xxhash64(doc_id))").first()[0]
    long = docs.selectExpr("doc_id", f"if(doc_id = {first}, repeat(text, 30000), text) text")
    assert long.selectExpr("max(length(text))").first()[0] > 24_000_000
    held = quality.score_quality(docs.where("doc_id >= 400"), quality.fit_quality(long, labels)).collect()
    assert np.mean([(r.score >= quality.GOOD) == (r.doc_id % 5 > 0) for r in held]) > 0.97


def test_dictionaries_see_all_of_a_long_text():
    text = bytes(range(256)) * 1000 + b"the end"
    blocks = quality._spread_blocks(text)
    assert len(blocks) == quality.TEXT_BLOCKS and text.startswith(blocks[0]) and text.endswith(blocks[-1])
    assert b"".join(quality._spread_blocks(text[:4000])) == text[:4000] and quality._spread_blocks(b"") == []


def plain_spans(text):
    """The patterns as written down, searched one after another."""

    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(checks) for m in re.finditer(p, text) if ok(m))


def test_personal_data_patterns():
    rng = random.Random(1)
    for _ in range(30_000):
        text = "".join(rng.choices("a1@.+- (9_,05\n", k=rng.randint(0, 40)))
        assert personal_data.base_spans(text) == plain_spans(text)
    personal_data.base_spans("1" * 200_000 + "a" * 200_000 + "@")  # in linear time


def test_revealing_words_are_removed(spark):
    # Made-up people and addresses.
    near = [(i, f"{w} Zorblax writes {w}{w} mail jo@x.com now {w}") for i, w in enumerate(["one", "red", "é", "k"])]
    rest = [(20 + i, f"writes mail now {i}") for i in range(60)]
    docs = spark.createDataFrame([*near, (9, "Only Zorblax, é."), (10, None), *rest], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert clean[1] == "red  writes redred mail [email] now red"
    assert clean[9] == "Only , é." and clean[10] is None and clean[20] == "writes mail now 0"
    assert personal_data.find_personal_data(odd_documents(spark)).count() == odd_documents(spark).count()
    assert personal_data.find_personal_data(no_documents(spark)).count() == 0


def test_shared_footers_reveal_and_copies_do_not(spark):
    # Made-up people and addresses.
    footer = "our office desk has a clerk Quixby q@y.org call any day before noon"
    docs = [f"text{i} about{i} {footer}" for i in range(6)] + ["a clerk Vexlor v@y.org call any day"] * 6
    docs += [f"our office desk has a clerk call any day before noon {i}" for i in range(80)]
    clean = personal_data.sanitise(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[3] == "text3 about3 our office desk has a clerk  [email] call any day before noon"
    assert texts[7] == "a clerk Vexlor [email] call any day" and texts[20] == docs[20]


def test_words_far_from_an_entity_reveal_it(spark):
    # Made-up people and numbers.
    filler = "one two three four five six seven eight"
    docs = [f"{i} Quixby {filler if i > 3 else ''} +49 30 1234567 {filler}" for i in range(10)]
    docs += [f"{filler} {i}" for i in range(100)]
    clean = personal_data.sanitise(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[2] == f"2   [phone] {filler}" and texts[7] == f"7  {filler} [phone] {filler}"
    assert texts[50] == docs[50]


def test_archive_round_trip(spark):
    pages = [(1, "u", "same"), (7, "v\r\nX: y", "same"), (7, "v", "same"), (3, None, None), (4, "w", ""), (5, "é", "<p>é\r\n\r\n")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    archive = warc.write_archive(df, new_folder(df, "test-archive"))
    records = warc.read_records(spark, archive).collect()
    assert Counter((r.id, bytes(r.payload).decode()) for r in records) == Counter((i, t or "") for i, _, t in pages)
    for r in records:
        lines = dict(line.split(": ", 1) for line in r.header.split("\r\n")[1:])
        assert lines["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(bytes(r.payload)).digest()).decode()
        assert (lines["WARC-Type"] == "revisit") == ("WARC-Refers-To" in lines)
    kinds = Counter((r.id, "revisit" in r.header) for r in records)
    assert kinds == Counter({(1, True): 1, (7, True): 1, (7, False): 1, (3, True): 1, (4, False): 1, (5, False): 1})
    assert spark.read.parquet(archive.payloads).count() == 3
    warc.export_warc(spark, archive, out := new_folder(df, "test-warc"))
    assert spark.read.option("lineSep", "\r\n\r\nWARC/1.1\r\n").text(out).count() >= 1


def test_top_k_equals_all_scores(spark):
    rng = np.random.default_rng(2)
    rows = [(int(i), rng.normal(0, 0.2, 8).round(1).tolist()) for i in range(300)]
    odd = [(2, None), (4, [None] * 8), (6, [float("nan")] * 8), (None, rows[0][1]), (8, [1.0, 2.0]), rows[20], (301, rows[20][1])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in top_k.top_k(df, top_k.F.col("id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    usable = [*rows, (301, rows[20][1])]
    whole = {i: np.floor(np.array(v) * 64).astype(int) for i, v in usable}
    for q in range(0, 300, 20):
        scores = sorted((-int(whole[i] @ whole[q]), i) for i in whole if i != q)[:7]
        assert found[q] == [(i, -s) for s, i in scores]
    assert top_k.top_k(df.limit(0), top_k.F.col("id") % 20 == 0).count() == 0


def test_pipeline_keeps_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns
        assert left.select("doc_id").distinct().count() >= 0.5 * docs.select("doc_id").distinct().count()
    assert corpus_pipeline.run(spark, folder).groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0
