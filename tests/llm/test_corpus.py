"""Corpus operators against brute force on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelens.llm import (
    decontamination,
    embedding_links,
    line_repeats,
    mixing,
    near_duplicates,
    passage_repeats,
    quality,
    sharding,
    substring_repeats,
)
from tradelens.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, home long, size long"


def _texts() -> list[str | None]:
    """Made-up prose with copies, shared passages, a periodic text, blanks and nulls."""
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    shared, base = prose(40), prose(120)
    near = base.split()
    near[60] = "changed"
    lines = "\n".join(prose(4) for _ in range(5))
    return [prose(80), None, "", " \t\n", "one two", "One  two", base, base, " ".join(near), f"{prose(30)} {shared} {prose(20)}",
            f"{prose(10)} {shared} {prose(35)}", "ab " * 200, lines, f"{prose(5)}\n{lines}\n{prose(5)}", shared, prose(3000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 + 1, text, "en", None if i % 3 == 0 else f"s{i % 3}", 1, 2) for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _bytes(docs) -> dict[int, bytes]:
    return {r["doc_id"]: (r["text"] or "").encode() for r in docs.orderBy("doc_id").collect()}


def test_suffix_array_orders_suffixes():
    draw = np.random.default_rng(1)
    for _ in range(500):
        text = draw.integers(0, draw.integers(1, 5), draw.integers(0, 30))
        own = text.tolist()
        assert suffix_array(text).tolist() == sorted(range(len(own)), key=lambda i: own[i:])


def test_substrings(docs, empty):
    seen, want = set(), {}
    for i, text in _bytes(docs).items():
        gone = [False] * len(text)
        for k in range(len(text) - 99):
            if text[k : k + 100] in seen:
                gone[k : k + 100] = [True] * 100
            seen.add(text[k : k + 100])
        want[i] = (sum(gone), bytes(b for b, out in zip(text, gone) if not out))
    got = substring_repeats.drop_repeated_substrings(docs).collect()
    assert {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in got} == want
    assert all(r["kept_sha256"] == hashlib.sha256(r["kept"]).hexdigest() for r in got)
    assert substring_repeats.drop_repeated_substrings(empty).count() == 0


def test_a_seed_with_more_segments_than_one_array_holds(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(substring_repeats, "BATCH_BYTES", 300)
    draw = random.Random(3)
    texts = [bytes(draw.choices(b"abc", k=20)) + b"x" * 90 + bytes(draw.choices(b"abc", k=4)) for _ in range(60)]
    batch = pa.record_batch({"seed": [5] * 60, "bytes": pa.array(texts, pa.binary()), "doc_id": list(range(60)), "start": [0] * 60})
    got = {(r["doc_id"], r["start"] + k) for out in substring_repeats._placed([batch]) for r in out.to_pylist() for k in range(r["length"])}
    seen, want = set(), set()
    for i, text in enumerate(texts):
        for k in range(len(text) - 99):
            if text[k : k + 100] not in seen:
                want.add((i, k))
            seen.add(text[k : k + 100])
    assert got == want


def test_lines(docs, empty):
    seen, want = set(), {}
    for i, text in _bytes(docs).items():
        lines = text.split(b"\n")
        gone = [False] * len(lines)
        for k in range(len(lines) - 2):
            if (window := tuple(lines[k : k + 3])) in seen:
                gone[k : k + 3] = [True] * 3
            seen.add(window)
        want[i] = b"\n".join(line for line, out in zip(lines, gone) if not out).decode()
    assert {r["doc_id"]: r["text"] for r in line_repeats.drop_repeated_lines(docs).collect()} == want
    assert line_repeats.drop_repeated_lines(empty).count() == 0


def test_passages(docs, empty):
    first, want = {}, {}
    for i, text in _bytes(docs).items():
        words = text.split()
        gone = [False] * len(words)
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                gone[k : k + 13] = [True] * 13
        want[i] = b" ".join(w for w, out in zip(words, gone) if not out).decode()
    assert {r["doc_id"]: r["text"] for r in passage_repeats.drop_repeated_passages(docs).collect()} == want
    assert passage_repeats.drop_repeated_passages(empty).count() == 0


def test_near_duplicates(docs, empty):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs).collect()}
    ids = sorted(found)
    assert [found[ids[k]] for k in (1, 2, 3)] == [(0, ids[1]), (0, ids[2]), (0, ids[3])]
    assert found[ids[5]] == (1, ids[4])
    assert found[ids[7]][1] == found[ids[8]][1] == ids[6]
    assert sum(component != i for i, (_, component) in found.items()) == 3
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_a_single_link_between_large_groups(spark):
    draw = random.Random(4)
    base = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(400)]

    def edited(words: list[str], name: str, places: list[int]) -> list[str]:
        return [f"{name}{k}" if k in places else w for k, w in enumerate(words)]

    other = edited(base, "other", range(3, 400, 50))
    rows = [(200, base), (201, other)]
    for i in range(60):  # five edits each: close to their own group, too far from the other
        rows += [(first + i, edited(words, f"e{first + i}-", [x * 10 + 8 for x in draw.sample(range(39), 5)])) for first, words in ((0, base), (400, other))]
    texts = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates.near_duplicates(texts).collect()} == {0}


def test_shards(docs, empty):
    rows = sharding.assign_shards(docs.union(docs), 5, ["doc_id"]).collect()
    assert sorted((r["slot"], r["shard"]) for r in rows) == [(k // 5, k % 5) for k in range(len(rows))]
    assert sharding.assign_shards(empty, 5, ["doc_id"]).count() == 0
    for n in (1, 2, 5, 1000, 1025):
        assert sorted(sharding.permuted(np.arange(n), n, 3)) == list(range(n))


def test_targets_share_what_full_sources_leave(spark, docs, empty):
    sizes = spark.createDataFrame([(1, 1), (10, 2), (89, 3), (0, 1)], "source_size long, weight int")
    got = {r["source_size"]: r["target"] for r in mixing.source_targets(sizes, F.lit(100)).collect()}
    assert got == pytest.approx({0: 0, 1: 3, 10: 30, 89: 67})
    mix = mixing.mix_sources(docs).collect()
    for name in (None, "s1", "s2"):
        own = [r for r in mix if r["source"] == name]
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own) / 2
    assert mixing.mix_sources(empty).count() == 0


def test_small_documents_fill_what_large_ones_leave(spark):
    # Made-up sizes: one document of each source is larger than its target, repeated rows included.
    sizes = {"a": [900, *range(1, 40)], "b": [2500, 7, 7, 7, 300, 20, 20], "c": [1, 2, 3], None: [5000, 40, 41, 42]}
    rows = [(100 * k + (0 if n == 7 else i), name, "w " * n) for k, (name, own) in enumerate(sizes.items()) for i, n in enumerate(own)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert len(mix) == len(rows) and all(0 <= r["copies"] <= 3 for r in mix)
    for name, own in sizes.items():
        sent = [r for r in mix if r["source"] == name]
        assert abs(sum(r["copies"] * r["size"] for r in sent) - sent[0]["target"]) <= (1 if name in ("a", "c") else max(own) / 2)


def test_quality_on_unseen_rows(spark, empty):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    rows = [(i, " ".join(word() + ("##" if i % 2 else "") for _ in range(30)), i % 2) for i in range(200)] + [(200, None, None), (201, "", 1)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit_quality(texts.drop("label"), texts.where("doc_id < 100"))
    scored = quality.score_quality(texts, model, ["doc_id", "label"]).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert all((r["score"] > 0.5) == bool(r["label"]) for r in scored if 100 <= r["doc_id"] < 200)
    assert quality.fit_quality(empty, texts)[0] == 0


def test_benchmark_items_are_found(spark, docs, empty):
    texts = _texts()
    items = spark.createDataFrame([(1, texts[14]), (2, None), (3, ""), (4, "never written anywhere in these texts at all")], "item_id long, text string")
    crowd = spark.createDataFrame([(1000 + i, " ".join(random.Random(i).choices("klmnopqrst", k=300)), None, None, 0, 0) for i in range(5)], SCHEMA)
    padding = spark.range(2000, 2400).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *[F.md5(F.concat("id", F.lit(f"-{k}"))) for k in range(40)]).alias("text"))
    found = decontamination.find_benchmark_items(docs.union(crowd).select("doc_id", "text").union(padding), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(28, 1), (31, 1), (43, 1)}
    assert decontamination.find_benchmark_items(empty, items).count() == 0


def _edited(text: str) -> str:
    """Made-up edit: every fifth word is another one, so no five words in a row are left."""
    return " ".join(f"edit{k}" if k % 5 == 4 else w for k, w in enumerate(text.split()))


def _found_items(spark, texts: list[str], items: list[str]) -> set[tuple[int, int]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"]) for r in decontamination.find_benchmark_items(docs, benchmark).collect()}


def test_widespread_items_and_items_of_short_words_are_found(spark):
    draw = random.Random(11)
    prose = lambda n: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))
    spread, short = prose(30), "is it so or is it not as we do"
    texts = [f"{prose(60)} {_edited(spread) if i % 2 else spread} {prose(60)}" for i in range(100)]
    texts += [f"{prose(40)} {short} {prose(40)}", *(prose(150) for _ in range(200))]
    assert _found_items(spark, texts, [spread, short]) == {*((i, 0) for i in range(100)), (100, 1)}


def test_edited_copies_of_long_items_are_found(spark):
    draw = random.Random(12)
    prose = lambda n: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))
    item = prose(600)
    texts = [f"{prose(50)} {_edited(item)} {prose(50)}", *(prose(300) for _ in range(100))]
    assert _found_items(spark, texts, [item]) == {(0, 0)}


@pytest.mark.parametrize("tile", [100_000, 40])
def test_embedding_links(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_links, "TILE_VECTORS", tile)
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((20, 16))
    vectors = [(centres[i % 20] + draw.standard_normal(16) * 0.25).astype(np.float32).tolist() for i in range(100)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, vectors[0]]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, vectors[0], None)]
    got = {r["vec_id"]: r for r in embedding_links.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([*vectors, vectors[0]], dtype=np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids, labels = np.array([*range(100), 105]), np.array([i % 2 for i in range(100)] + [0])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(101, dtype=bool)
    assert near.sum() > 50
    assert [got[i]["n_links"] for i in ids.tolist()] == near.sum(axis=1).tolist()
    component = ids.copy()
    for _ in range(100):
        component = np.minimum(component, np.where(near, component, 999).min(axis=1))
    assert [got[i]["component_id"] for i in ids.tolist()] == component.tolist()
    assert all((got[i]["n_links"], got[i]["component_id"]) == (0, i) for i in (100, 101, 102, 103, 104, 200))


def test_links_take_a_row_per_vector_not_per_pair(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "TILE_VECTORS", 25)
    draw = np.random.default_rng(3)
    rows = [(i, 0, 1, bytearray((1 + draw.standard_normal(8) * 0.01).astype(np.float32).tobytes())) for i in range(60)]
    found = embedding_links.tiled_links(spark.createDataFrame(rows, "vec_id long, label int, copies long, vector binary")).collect()
    assert len(found) <= 60 * 3
    assert sum(r["links"] for r in found) == 60 * 59
