"""Find personal data, and the words that give it away.

Addresses and numbers are found by pattern: e-mail, IP, payment card and
phone.  Each distinct one is a protected entity.  A word that stands in the same
documents as an entity, and in few others, reveals it even where the entity itself
is hidden.  How much is measured over the whole corpus: with ``n(t)`` documents
that hold the term t, ``n(t, e)`` of them with the entity e as well and N documents
in all, the term leaves -log2(n(t, e) / n(t)) bits of doubt about e, and tells
log2(n(t, e) N / (n(t) n(e))) bits.  Terms that leave little doubt are marked to be
removed, those that leave some to be generalised.

Copies of a text are no evidence: texts that are equal but for white space count as
one document, and a term must share ``DIFFERENT`` documents with the entity.

Defined cases: null and empty texts have no spans; spans count code points,
their end is exclusive; each kind is searched from left to right without
overlaps, a match that fails its check is dropped and not tried again, and
spans of different kinds may overlap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphpeel.llm.exact_dedup import drop_exact_copies
from graphpeel.llm.tables import keep
from graphpeel.llm.words import PUNCTUATION, code_points, hash_words, in_groups, new_seed, texts_of
from graphpeel.sources.tables import load_table

KINDS = ("email", "ip", "card", "phone", "remove", "generalise")
#: Documents of different text that a term must share with an entity.
DIFFERENT = 3
#: Pairs of an entity and a term that a worker hands over together.
PAIRS_AT_ONCE = 500_000
#: Bits of doubt up to which a term is removed, or generalised.
REMOVE_BITS, GENERALISE_BITS = 0.5, 1.0
#: Bits that a term must tell at least.
TOLD_BITS = 3.0
#: Most bits of the filter that tells workers which terms to look up: 32 MB.
MAX_FILTER_BITS = 2**28

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts within digits, so the look-behind only saves time.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
# Shorter runs of digits are dropped by the count of digits anyway.
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){11,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """One match for each ``@`` at most, so its sides are looked at once."""
    end = 0
    at = text.find("@")
    while at >= 0:
        first = at
        while first > end and LOCAL.match(text, first - 1, first):
            first -= 1
        if first < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield first, end
        at = text.find("@", max(at + 1, end))


def _is_card(digits: str) -> bool:
    if not 12 <= len(digits) <= 19:
        return False
    doubled = "0246813579"
    return sum(int(doubled[int(d)] if i % 2 else d) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all patterns, in order; the kind counts in ``KINDS``."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    if "." in text:
        for m in IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                spans.append((m.start(), 1, m.end()))
    spans += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if _is_card(NO_DIGIT.sub("", m[0]))]
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(NO_DIGIT.sub("", m[0])) <= 15]
    return sorted(spans)


def _entity(kind: int, value: str) -> bytes:
    """An entity however it is written: numbers without their separators."""
    return f"{kind}:{value.lower() if kind < 2 else NO_DIGIT.sub('', value)}".encode()


def _covered(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """Which words touch a span."""
    inside = np.zeros(len(starts), bool)
    for first, _, last in spans:
        inside[np.searchsorted(ends, first, "right") : np.searchsorted(starts, last)] = True
    return inside


def _entities_of(text: str, spans: list[tuple[int, int, int]], seed: int) -> np.ndarray:
    """Hashes of the distinct entities of a text."""
    return np.unique(hash_words([_entity(kind, text[a:b]) for a, kind, b in spans], np.arange(256) == 10, seed).hashes)


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter lets through: those whose two bits are set."""

    def is_set(slots: np.ndarray) -> np.ndarray:
        slots = slots & np.uint64(8 * len(bits) - 1)
        return (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    passed = is_set(hashes)
    some = np.flatnonzero(passed)
    passed[some] = is_set(hashes[some] >> np.uint64(32))
    return passed


def _entities(seed: int):
    """``term``: the entities of each document, once per document."""

    def entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_entities_of(t, spans, seed) for t in texts_of(batch.column(0)) if t and (spans := base_spans(t))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64))], ["term"])

    return entities


def _holding(filter_, seed: int):
    """The documents that hold an entity of the filter: ``id`` and ``text``."""

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [
                bool(t and (spans := base_spans(t)) and _passes(filter_.value, _entities_of(t, spans, seed)).any())
                for t in texts_of(batch.column(1))
            ]
            yield batch.filter(pa.array(held, pa.bool_())).rename_columns(["id", "text"])

    return holding


def _pairs(filter_, seed: int):
    """``entity`` and ``term`` for all words of the documents that hold an entity of the filter, once per document.

    The term 0 stands for the entity itself, and the entity 0 for any of them.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def gathered() -> pa.RecordBatch:
            columns = [np.concatenate([np.empty(0, np.uint64), *c]) for c in (zip(*found, strict=True) if found else ((), ()))]
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["entity", "term"])

        size = 0
        for text in chain.from_iterable(texts_of(batch.column(0)) for batch in batches):
            if not text or not (spans := base_spans(text)):
                continue
            entities = _entities_of(text, spans, seed)
            entities = entities[_passes(filter_.value, entities)]
            if not len(entities):
                continue
            words = hash_words([text.encode("utf-8", "replace")], PUNCTUATION, seed)
            terms = np.unique(np.append(words.hashes[~_covered(*code_points(words, 0), spans)], np.uint64(0)))
            for entity in (np.uint64(0), *entities):
                found.append((np.full(len(terms), entity), terms))
                size += len(terms)
                if size >= PAIRS_AT_ONCE:
                    yield gathered()
                    size = 0
        yield gathered()

    return pairs


def _holders(filter_, seed: int):
    """``term`` and ``documents``: how many of a task's texts hold each term of the filter.

    The term 0 stands for all texts.
    """

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, documents = np.zeros(1, np.uint64), np.zeros(1, np.int64)
        new: list[np.ndarray] = []  # each term once per document

        def summed() -> tuple[np.ndarray, np.ndarray]:
            every, places = np.unique(np.concatenate([terms, *new]), return_inverse=True)
            counts = np.bincount(places[len(terms) :], minlength=len(every))
            counts[places[: len(terms)]] += documents
            new.clear()
            return every, counts

        for batch in batches:
            texts = batch.column(0).to_pylist()
            at = 0
            for words in in_groups(texts, PUNCTUATION, seed=seed):
                size = len(words.bounds) - 1
                hit = _passes(filter_.value, words.hashes)
                for i in range(size):
                    if spans := base_spans(texts[at + i] or ""):
                        hit[words.bounds[i] : words.bounds[i + 1]] &= ~_covered(*code_points(words, i), spans)
                places = np.flatnonzero(hit)
                owner, own = np.searchsorted(words.bounds, places, "right") - 1, words.hashes[places]
                order = np.lexsort((owner, own))
                owner, own = owner[order], own[order]
                first = np.ones(len(own), bool)
                first[1:] = (own[1:] != own[:-1]) | (owner[1:] != owner[:-1])
                new.append(own[first])
                documents[0] += size  # 0 is the smallest of the terms
                if sum(map(len, new)) >= PAIRS_AT_ONCE:
                    terms, documents = summed()
                at += size
        terms, documents = summed()
        yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(documents)], ["term", "documents"])

    return holders


def _term_filter(terms: DataFrame) -> np.ndarray | None:
    """Bits of a bounded filter over the terms' hashes, packed in bytes; null for no terms."""
    count = terms.count()
    if not count:
        return None
    # Few words pass by chance, so what tasks hand on grows with the terms' own places.
    size = min(MAX_FILTER_BITS, max(2**20, 2 ** int(np.ceil(np.log2(512 * count)))))
    both = F.array("term", F.shiftrightunsigned("term", 32))
    slots = terms.select(F.explode(both).alias("slot")).select(F.col("slot").bitwiseAND(F.lit(size - 1)).alias("slot"))
    blocks = slots.groupBy(F.shiftright("slot", 15).alias("block")).agg(
        F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit(2**15 - 1))).alias("bits")
    )
    bits = np.zeros((size >> 15, 4096), np.uint8)
    for row in blocks.toLocalIterator():  # at most MAX_FILTER_BITS in all
        bits[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def _find(filter_, seed: int):
    """Base spans of every text, and the places of the words that pass the filter."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = filter_.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            spans = [base_spans(t or "") for t in texts]
            places: list[list[tuple]] = [[] for _ in texts]
            at = 0
            for words in in_groups(texts, PUNCTUATION, seed=seed) if bits is not None else ():
                hits = np.flatnonzero(_passes(bits, words.hashes))
                texts_hit = np.searchsorted(words.bounds, hits, "right") - 1
                for text in np.unique(texts_hit).tolist():
                    own = hits[texts_hit == text] - words.bounds[text]
                    starts, ends = code_points(words, text)
                    own = own[~_covered(starts, ends, spans[at + text])[own]]
                    terms = words.hashes[own + words.bounds[text]].view(np.int64)
                    places[at + text] = list(zip(terms.tolist(), starts[own].tolist(), ends[own].tolist(), strict=True))
                at += len(words.bounds) - 1
            counts = [[sum(kind == k for _, kind, _ in s) for s in spans] for k in range(4)]
            flat = list(chain.from_iterable(places))
            offsets = pa.array(np.cumsum([0, *map(len, places)]), pa.int32())
            structs = pa.StructArray.from_arrays(
                [pa.array([p[i] for p in flat], pa.int64()) for i in range(3)], ["term", "first", "last"]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    *[pa.array(c, pa.int64()) for c in counts],
                    pa.array([[{"first": a, "kind": k, "last": b} for a, k, b in s] for s in spans], _SPANS),
                    pa.ListArray.from_arrays(offsets, structs),
                ],
                ["id", *(f"n_{kind}" for kind in KINDS[:4]), "base", "places"],
            )

    return rows


_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("kind", pa.int32()), ("last", pa.int64())]))


def _joined(spans: str):
    """``kind:start:end`` of an array of spans, joined by commas."""
    names = ", ".join(f"'{kind}'" for kind in KINDS)
    return F.expr(f"concat_ws(',', transform({spans}, s -> concat_ws(':', array({names})[s.kind], s.first, s.last)))")


def revealing_terms(docs: DataFrame, key: str, text: str, seed: int) -> DataFrame | None:
    """Terms that give an entity away: ``term`` and what to do (``kind``); null if no entity is in enough documents."""
    spark = docs.sparkSession
    documents = F.count(F.lit(1)).alias("documents")
    entities = docs.select(text).mapInArrow(_entities(seed), "term long").groupBy("term").agg(documents)
    repeated = _term_filter(keep(entities.where(F.col("documents") >= DIFFERENT), "repeated-entities"))
    if repeated is None:
        return None
    filter_ = spark.sparkContext.broadcast(repeated)
    kind = docs.schema[key].dataType.simpleString()
    holding = keep(docs.select(key, text).mapInArrow(_holding(filter_, seed), f"id {kind}, text string"), "holding-entities")
    pairs = drop_exact_copies(holding, "id", "text").select("text").mapInArrow(_pairs(filter_, seed), "entity long, term long")
    both = keep(pairs.groupBy("entity", "term").agg(documents).where(F.col("documents") >= DIFFERENT), "shared-documents")
    # A term in more documents than this leaves too much doubt about every
    # entity; those that hold any entity are enough to rule out common words.
    most = F.max(F.when(F.col("entity") != 0, F.col("documents"))) * 2**GENERALISE_BITS
    here = F.max(F.when(F.col("entity") == 0, F.col("documents")))
    candidates = _term_filter(keep(both.where("term != 0").groupBy("term").agg((here <= most).alias("rare")).where("rare"), "rare-terms"))
    if candidates is None:
        return None
    distinct = drop_exact_copies(docs.select(key, text), key, text).select(text)
    holders = distinct.mapInArrow(_holders(spark.sparkContext.broadcast(candidates), seed), "term long, documents long")
    terms = keep(holders.groupBy("term").agg(F.sum("documents").alias("n_term")), "term-documents")
    total = terms.where("term = 0").first()["n_term"]
    share = F.col("documents") / F.col("n_term")
    doubt, told = -F.log2(share), F.log2(share * total / F.col("n_entity"))
    return keep(
        both.where("term != 0 AND entity != 0")
        .join(terms, "term")
        .where(doubt <= GENERALISE_BITS)
        .join(both.where("term = 0").select("entity", F.col("documents").alias("n_entity")), "entity")
        .where(told >= TOLD_BITS)
        .groupBy("term")
        .agg(F.min(F.when(doubt <= REMOVE_BITS, KINDS.index("remove")).otherwise(KINDS.index("generalise"))).alias("kind")),
        "revealing-terms",
    )


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, counts by kind, ``base`` (spans by pattern) and ``all_spans``.

    Spans are arrays of ``(first, kind, last)``; the kind counts in ``KINDS``.
    """
    spark = docs.sparkSession
    seed = new_seed()
    terms = revealing_terms(docs, key, text, seed)
    filter_ = spark.sparkContext.broadcast(None if terms is None else _term_filter(terms))
    kind = docs.schema[key].dataType.simpleString()
    span = "array<struct<first: long, kind: int, last: long>>"
    found = keep(
        docs.select(key, text)
        .mapInArrow(
            _find(filter_, seed),
            f"id {kind}, n_email long, n_ip long, n_card long, n_phone long, base {span}, "
            "places array<struct<term: long, first: long, last: long>>",
        )
        .withColumn("row", F.monotonically_increasing_id()),
        "spans",
    )
    if terms is None:
        terms = spark.createDataFrame([], "term long, kind int")
    marks = (
        found.select("row", F.inline("places"))
        .join(terms, "term")
        .groupBy("row")
        .agg(F.collect_list(F.struct("first", "kind", "last")).alias("more"))  # spans of one document
    )
    return found.join(marks, "row", "left").select(
        F.col("id").alias(key),
        *[f"n_{name}" for name in KINDS[:4]],
        "base",
        F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more"))).alias("all_spans"),
    )


def sanitise_text(text: str | None, spans: list[tuple[int, int, int]]) -> str:
    """``text`` without the spans: names of kinds for entities, a general word or nothing for terms."""
    out, at = [], 0
    for first, kind, last in spans:
        if last <= at:
            continue
        out += [text[at : max(first, at)], "" if KINDS[kind] == "remove" else f"[{'word' if kind > 3 else KINDS[kind]}]"]
        at = last
    return "".join([*out, (text or "")[at:]])


def sanitise(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data and revealing terms taken out of ``text``; keys must be unique."""
    clean = F.udf(lambda t, spans: None if t is None else sanitise_text(t, spans), "string", useArrow=True)
    spans = find_personal_data(docs, key, text).select(F.col(key).alias("__key"), "all_spans")
    return (
        docs.join(spans, F.col(key).eqNullSafe(F.col("__key")))
        .withColumn(text, clean(F.col(text), F.col("all_spans")))
        .select(*docs.columns)
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all ``documents``."""
    found = find_personal_data(load_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *[f"n_{name}" for name in KINDS[:4]],
        F.sha2(_joined("base").cast("binary"), 256).alias("base_sha256"),
        _joined("all_spans").alias("spans"),
    )
