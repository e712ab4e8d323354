"""Fill-in-the-middle texts, vector codes and near-duplicate vectors, against brute force."""

import hashlib
import os

import numpy as np
import pytest

from quarterdeck.llm import frames, near_vectors, quantizer
from quarterdeck.llm.storage import read_table

DOCS = "doc_id long, text string"
VECTORS = "vec_id long, embedding array<float>, label int"


def rearranged_by_hand(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if h4 % 100 < 20:
        return "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("frame_bytes", [5, 1 << 16])
def test_rearranged_texts(spark, frame_bytes):
    texts = [None, "", "a", "<", "é日本🎉 mixed widths", "ends in <", "holds <M> itself", "<S", "aaaa" * 50, "🎉" * 40, "x<P>" * 3] * 30
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    filled = frames.fill_in_middle(frames.store_frames(docs, frame_bytes))
    text = {r.doc_id: r.text for r in frames.read_frames(filled).collect()}
    digests = {r.doc_id: r for r in frames.frame_digests(filled).collect()}
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for r in filled.collect():
        expected = rearranged_by_hand(r.doc_id, texts[r.doc_id])
        assert (r.form, r.prefix_chars, r.middle_chars, text[r.doc_id]) == expected
        assert r.n == len(texts[r.doc_id] or "")
        assert (digests[r.doc_id].output_sha256, digests[r.doc_id].restored_sha256) == (sha(expected[3]), sha(texts[r.doc_id] or ""))
    assert {r.form for r in digests.values()} == {"plain", "psm", "spm"}


def test_a_very_long_text_moves_as_frames(spark):
    long = "naïve text 🎉 " * 400_000
    stored = frames.store_frames(spark.createDataFrame([(3, long)], DOCS))
    assert len(stored.first().frames) > 50
    found = frames.frame_digests(frames.fill_in_middle(stored)).first()
    assert found.n == len(long) and found.form != "plain"
    assert found.output_sha256 == hashlib.sha256(rearranged_by_hand(3, long)[3].encode()).hexdigest()
    assert found.restored_sha256 == hashlib.sha256(long.encode()).hexdigest()


def codes_by_brute_force(vectors, size, rounds=4):
    whole = np.floor(np.float64(vectors) * 1024).astype(np.int64).reshape(len(vectors), 4, -1)
    codes, error, books = [], 0, []
    for i in range(4):
        parts, book = whole[:, i], whole[:size, i].copy()
        for step in range(rounds + 1):
            squares = ((parts[:, None] - book) ** 2).sum(-1)
            own = squares.argmin(1)
            if step < rounds:
                for entry in set(own.tolist()):
                    book[entry] = parts[own == entry].sum(0) // (own == entry).sum()
        codes.append(own)
        error = error + squares.min(1)
        books.append(book)
    checksum = hashlib.sha256(",".join(str(x) for x in np.array(books).ravel()).encode()).hexdigest()
    return ["".join(f"{c:02x}" for c in row) for row in np.array(codes).T], error.tolist(), checksum


@pytest.mark.parametrize("size,closest", [(256, 16), (40, 40), (30, 2), (1, 1)])
def test_vector_codes_match_plain_k_means(spark, size, closest):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 12)).astype(np.float32)
    vectors[300:600] = np.round(vectors[300:600])  # ties
    vectors[700:] = vectors[:200]
    odd = [(2000, None, 1), (2001, [None] * 12, 1), (2002, [float("nan")] * 12, 2), (2003, [float("inf")] * 12, None), (2004, [1.0, 2.0], 1), (2005, [], 1)]
    rows = [(i, v.tolist(), None if i % 5 == 0 else i % 3) for i, v in enumerate(vectors)]
    found = quantizer.vector_codes(spark.createDataFrame(rows + odd, VECTORS).repartition(7), size=size, closest=closest).orderBy("vec_id").collect()
    codes, errors, checksum = codes_by_brute_force(vectors, size)
    assert [(r.vec_id, r.code, r.error) for r in found] == list(zip(range(900), codes, errors))
    assert {r.codebooks_sha256 for r in found} == {checksum}
    of_label = {}
    for (_, _, label), error in zip(rows, errors):
        of_label[label] = of_label.get(label, 0) + error
    assert [r.label_error for r in found] == [of_label[label] for _, _, label in rows]


def test_bounds_spare_most_distances():
    rng = np.random.default_rng(5)
    parts, book = rng.integers(-300, 300, (2000, 16)), rng.integers(-300, 300, (256, 16))
    near = book + rng.integers(-2, 3, book.shape)
    entries, lower, outer = quantizer.scan(parts, book, 16)
    moved = np.sqrt(((near - book) ** 2).sum(1).astype(float))
    found, _, _, checked = quantizer.reassign(parts, near, moved, entries, lower, outer)
    assert (found[:, 0] == ((parts[:, None] - near) ** 2).sum(-1).argmin(1)).all()
    assert checked.mean() < 10


def groups_by_brute_force(rows, cosine=0.98):
    usable = [(i, np.array(v, float), (label, len(v))) for i, v, label in rows if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links, component = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}
    for key in {k for _, _, k in usable}:
        ids = np.array([i for i, _, k in usable if k == key])
        vectors = np.array([v for _, v, k in usable if k == key])
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        linked = vectors @ vectors.T >= cosine
        for i, n in zip(ids.tolist(), linked.sum(1).tolist()):
            links[i] = n - 1
        for _ in ids:
            before = dict(component)
            for i, row in zip(ids.tolist(), linked):
                component[i] = min(component[int(j)] for j in ids[row])
            if before == component:
                break
    return {i: (links[i], component[i], component[i] == i) for i in links}


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    for name, value in {"ROWS_PER_LIST": 40, "BLOCK": 50, "QUERIES_AT_ONCE": 16, "CODES": 32}.items():
        monkeypatch.setattr(near_vectors, name, value)
    rng = np.random.default_rng(6)
    base = rng.normal(size=(500, 10))
    near = np.repeat(base[:60], 8, axis=0) + rng.normal(size=(480, 10)) * 0.12
    crowd = base[70] + rng.normal(size=(200, 10)) * 0.1
    vectors = np.concatenate([base, near, crowd, base[:40] * 3, base[100:101].repeat(60, axis=0)]).astype(np.float32)
    order = rng.permutation(len(vectors))
    rows = [(int(order[i]), v.tolist(), int(i % 2) if i < 400 else 1) for i, v in enumerate(vectors)]
    rows += [(5000, None, 1), (5001, [0.0] * 10, 1), (5002, [float("nan")] * 10, 1), (5003, base[0].tolist(), None), (5004, [None, 1.0], 1), (5005, [1.0, 2.0], 1), (5006, [2.0, 4.0], 1), (5007, [], 1), (5008, [1e-30] * 10, 0), (5009, [1e30] * 10, 0)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, VECTORS), sample=600).collect()
    rounded = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == groups_by_brute_force(rounded)


def test_near_vectors_of_the_tables(spark, data_dir):
    rows = read_table(spark, os.path.join(data_dir, "sf0.1"), "embeddings")
    found = near_vectors.near_vectors(rows).collect()
    expected = groups_by_brute_force([tuple(r) for r in rows.select("vec_id", "embedding", "label").collect()])
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == expected


def test_odd_and_missing_vectors(spark, odd_documents):
    odd = spark.createDataFrame([(None, [1.0, 0.0, 0.0, 1.0], 1, "x"), (1, [1.0, 0.0, 0.0, 1.0], 1, "x"), (1, [1.0, 0.0, 0.0, 1.0], 1, "x"), (2, None, None, None)], f"{VECTORS}, code string")
    found = near_vectors.near_vectors(odd.withColumnRenamed("code", "component")).collect()
    assert sorted(map(str, (r.component_id for r in found))) == ["1", "1", "2", "None"]
    assert quantizer.vector_codes(odd).count() == 3
    for run in (near_vectors.near_vectors, quantizer.vector_codes):
        assert run(odd.where("false")).count() == 0
    filled = frames.frame_digests(frames.fill_in_middle(frames.store_frames(odd_documents)))
    assert filled.count() == odd_documents.count()
    assert frames.frame_digests(frames.fill_in_middle(frames.store_frames(odd_documents.where("false")))).count() == 0
