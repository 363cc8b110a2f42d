"""Corpus operations against plain Python versions, on small made-up texts with odd rows."""

import base64
import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from geoposts.llm import decontamination, language, mixing, near_duplicates, packed_ids, quality, repeats
from geoposts.llm import token_counts, vector_search, warc
from geoposts.llm.components import connected_components
from geoposts.llm.words import Words

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, id long, n int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def invented(seed: int, n: int, vocabulary: int = 400) -> str:
    """Words made up for the tests."""
    chance = random.Random(seed)
    return " ".join(f"w{chance.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base, shared = invented(1, 300), invented(2, 70)
    words = base.split()
    near = " ".join([*words[:150], "changed", *words[151:]])
    return {
        3: base,
        4: base,
        5: near,
        6: f"{invented(3, 90)}\n{shared}  {invented(4, 20)}",
        7: f"{shared} {invented(5, 120)}",
        8: None,
        9: "",
        10: " \t\n",
        11: "one two three",
        12: "one two three",
        13: "<|endoftext|>'s  é　x\x85y \n\n 中文",
        14: "again " * 3000,
        15: invented(6, 20_000),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Further columns have the names that the operators use inside.
    rows = [(i, text, None if i % 5 == 0 else "en", None if i % 3 == 0 else f"s{i % 3}", -i, 0) for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_match_the_library(docs, texts, nothing):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(TOKENIZER)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, TOKENIZER).collect()}
    for i, text in texts.items():
        held = text or ""
        assert got[i] == (len(held.encode()), len(model.encode(held, add_special_tokens=False).ids))
    assert token_counts.count_tokens(nothing, TOKENIZER).count() == 0


def test_packed_ids_come_back(spark, docs, texts, nothing, scratch):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(TOKENIZER)
    packed_ids.write_packed(docs, f"{scratch}/ids", TOKENIZER, end_id=0)
    before = 0
    for row in packed_ids.read_packed(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        ids = [*model.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens) == (before, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        before += len(ids)
    packed_ids.write_packed(nothing, f"{scratch}/none", TOKENIZER)
    assert packed_ids.read_packed(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("bits", [1, 5, 8, 13, 16, 17, 24, 31])
def test_bit_fields_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003).astype(np.uint32)
    data = packed_ids.pack(ids, bits)
    assert len(data) == math.ceil(len(ids) * bits / 8)
    assert (packed_ids.unpack(data, bits, len(ids)) == ids).all()


def test_archives_round_trip(spark, scratch):
    pages = {1: "<p>a</p>", 2: None, 3: "<p>a</p>", 4: "", 5: "WARC/1.1\r\n\r\né", 6: "x" * 3_000_000, 7: "<p>a</p>"}
    table = spark.createDataFrame([(i, f"http://h.example/{i} b", h) for i, h in pages.items()], "page_id long, url string, html string")
    warc.write_captures(table, f"{scratch}/warc")
    captures = warc.assemble_captures(warc.read_records(spark, f"{scratch}/warc")).collect()
    assert len(captures) == len(pages)
    for row in captures:
        about = dict(row.metadata[0].fields)
        key = int(about["capture"])
        payload = (pages[key] or "").encode()
        first = min(i for i, html in pages.items() if (html or "") == (pages[key] or ""))
        assert row.request.record_type == "request"
        assert row.captured.payload_bytes == len(payload)
        assert row.captured.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.captured.record_type == ("response" if first == key else "revisit")
        assert row.captured.payload == (bytearray(payload) if first == key else None)
        assert about.get("revisited") == (None if first == key else str(first))


def test_records_that_name_the_request_are_found(spark):
    rows = [("r", "response", ["q"]), ("q", "request", []), ("m", "metadata", ["q"]), ("x", "request", ["gone"])]
    found = warc.assemble_captures(spark.createDataFrame(rows, "record_id string, record_type string, concurrent_to array<string>"))
    got = {r.capture_id: (r.captured and r.captured.record_id, r.request.record_id, len(r.metadata)) for r in found.collect()}
    assert got == {"r": ("r", "q", 1), "x": (None, "x", 0)}


def test_repeats_match_brute_force(docs, texts, nothing):
    words = {i: WORDS.findall(text or "") for i, text in texts.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][at : at + 50]), i)
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, held in words.items():
        stays = [True] * len(held)
        for at in range(len(held) - 49):
            if first[tuple(held[at : at + 50])] < i:
                stays[at : at + 50] = [False] * 50
        kept = [w for w, stay in zip(held, stays, strict=True) if stay]
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(held), len(held) - len(kept), " ".join(kept))
    assert repeats.remove_repeats(nothing).count() == 0


def test_passages_that_only_share_hashes_are_not_equal(monkeypatch):
    """With one hash for all words every anchor is the same, and digests still tell passages apart."""
    monkeypatch.setattr(Words, "hashes", lambda self: np.zeros(len(self.text), np.uint64))
    texts = [" ".join(f"{c}{i}" for i in range(60)) for c in "aba"] + ["ab c " * 25, "a bc " * 25]
    batch = pa.record_batch({"id": list(range(5)), "text": texts})
    found = pa.Table.from_batches(repeats._paths(iter([batch]))).to_pylist()
    assert len({row["anchor"] for row in found}) == 1
    paths = {row["id"]: (row["path"], row["path_more"]) for row in found}
    assert paths[0] == paths[2]
    assert len(set(paths.values())) == 4


def test_benchmark_passages_match_brute_force(spark, docs, texts):
    long = texts[3].split()
    items = {1: " ".join(long[20:35]).upper(), 2: "two, THREE", 3: None, 4: "...", 5: texts[7], 6: "never seen"}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    spelled = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = {i: i + 32 for i in range(65, 91)}
    windows = {}
    for item, text in items.items():
        words = spelled.findall((text or "").translate(lower))
        for at in range(len(words) - min(10, len(words)) + 1 if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(str(item))
    for row in decontamination.find_items(docs, table).collect():
        words = spelled.findall((texts[row.doc_id] or "").translate(lower))
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[at : at + size])):
                    hit |= set(range(at, at + size))
                    found |= items_here
        assert row.n_words == len(words)
        assert {i for span in row.spans for i in range(span.start, span.end)} == hit
        assert row["items"] == sorted(found)


def test_nearest_vectors_match_brute_force(spark):
    chance = np.random.default_rng(3)
    vectors = {i: chance.normal(size=24).round(1).tolist() for i in range(300)}
    vectors[7] = vectors[8]
    odd = {300: None, 301: [float("nan")] * 24, 302: [None] * 24, 303: [1.0, 2.0], 304: []}
    table = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<float>").repartition(3)
    got = {}
    for r in vector_search.top_products(table, table.where("vec_id % 10 = 0"), 5).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = {i: np.floor(np.float32(v).astype(float) * 256).astype(int) for i, v in vectors.items()}
    assert set(got) == {i for i in vectors if i % 10 == 0}
    for query, found in got.items():
        best = sorted((-int(whole[query] @ row), i) for i, row in whole.items() if i != query)[:5]
        assert sorted(found) == [(n + 1, i, -score) for n, (score, i) in enumerate(best)]


def test_mix_meets_its_targets(docs, texts, nothing):
    rows = mixing.mix_sources(docs).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(WORDS.findall(text or "")) for i, text in texts.items()}
    assert all(0 <= r.copies <= 2 for r in rows)
    assert rows and sorted(rows) == sorted(mixing.mix_sources(docs.repartition(7)).collect())
    assert mixing.mix_sources(nothing).count() == 0


def test_source_totals_are_near_their_targets(spark):
    chance = random.Random(5)
    rows = [(i, "w " * chance.randrange(1, 400), "abcd"[i % 4] if i % 3 else "a") for i in range(1200)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken = {}
    for r in mixed:
        taken[r.target] = taken.get(r.target, 0) + r.copies * r.size
    assert all(abs(words - target) < 0.001 * target for target, words in taken.items())


def test_near_duplicates_share_a_class(docs, nothing):
    classes = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert classes == {i: {4: 3, 5: 3, 12: 11}.get(i, i) for i in classes} and len(classes) == 13
    assert near_duplicates.duplicate_classes(nothing).count() == 0


def test_signatures_estimate_weighted_similarity():
    words = invented(9, 600).split()
    a, b = " ".join(words[:500]), " ".join(words[60:560])
    cells, first = near_duplicates.weighted_shingles(pa.array([a, b]))
    one, two = set(cells[: first[1]].tolist()), set(cells[first[1] :].tolist())
    signatures = near_duplicates.dart_signatures(cells, first, 4000)
    assert abs((signatures[0] == signatures[1]).mean() - len(one & two) / len(one | two)) < 0.03


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (50, 50)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {99: 99, 100: 99, 50: 50}


def test_odd_texts_have_no_language(docs, nothing):
    profiles = language.fit_profiles(docs)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_languages(docs, profiles).collect()}
    assert all(got[i] == ("und", 0.0) for i in (8, 9, 10))
    assert got[3][0] == "en" and 0 < got[3][1] <= 1
    assert language.fit_profiles(nothing) == {}
    assert {r.lang_pred for r in language.predict_languages(docs, {}).collect()} == {"und"}


def test_held_out_languages_are_recognised(spark, data_root):
    held = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    profiles = language.fit_profiles(held.where("doc_id % 4 != 2"))
    tested = language.predict_languages(held.where("doc_id % 4 = 2"), profiles).join(held.select("doc_id", "lang"), "doc_id")
    assert tested.where("lang_pred = lang").count() >= 0.97 * tested.where("lang is not null").count()


@pytest.fixture(scope="module")
def judged(spark, data_root):
    """Held-out documents by (bad, rejected)."""
    held = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").selectExpr("doc_id", "quality = 0 form", "toxic = 1 abuse")
    tested = labels.where("doc_id % 4 = 0").selectExpr("doc_id", "form or abuse bad")
    known = labels.where("doc_id % 4 != 0")
    scores = quality.score_quality(held, quality.fit_scorers(held, known)).join(tested, "doc_id")
    return {(r.bad, r.rejected): r["count"] for r in scores.groupBy("bad", "rejected").count().collect()}


def test_most_bad_documents_are_rejected(judged):
    assert judged[True, True] >= 0.9 * (judged[True, True] + judged[True, False])


def test_good_documents_are_kept(judged):
    assert judged.get((False, True), 0) <= 0.01 * judged[False, False]


def test_many_labels_leave_room_for_a_language_without_any(spark, data_root):
    held = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "lang", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").selectExpr("doc_id", "quality = 0 form", "toxic = 1 abuse")
    english = held.where("lang = 'en'").select("doc_id")
    known = labels.join(english, "doc_id", "left_anti")
    # Copies under new ids, so that there are more labelled texts than the scorers train on.
    copies = spark.range(1, 9).selectExpr("id * 10000000 shift")
    more = known.crossJoin(copies).selectExpr("doc_id + shift doc_id", "form", "abuse")
    texts = held.join(known, "doc_id").crossJoin(copies).selectExpr("doc_id + shift doc_id", "lang", "text")
    known = known.unionByName(more)
    assert known.count() > quality.TRAINING_TEXTS
    scorers = quality.fit_scorers(held.unionByName(texts), known)
    tested = labels.join(english, "doc_id").selectExpr("doc_id", "form or abuse bad")
    scores = quality.score_quality(held, scorers).join(tested, "doc_id")
    found = {(r.bad, r.rejected): r["count"] for r in scores.groupBy("bad", "rejected").count().collect()}
    assert found[True, True] >= 0.9 * (found[True, True] + found.get((True, False), 0))
    assert found.get((False, True), 0) <= 0.01 * found[False, False]


def test_quality_of_an_empty_table(nothing):
    assert quality.score_quality(nothing, quality.fit_scorers(nothing)).count() == 0
