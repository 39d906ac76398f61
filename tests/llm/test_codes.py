"""Vector codes against a plain version of the same rounds, on vectors made up for the test."""

import hashlib

import numpy as np
import pytest

from starmart.llm import codes

SCHEMA = "vec_id long, embedding array<float>, label int, values string"


def made_up_vectors():
    r = np.random.default_rng(8)
    near = r.normal(size=(6, 8)) * 0.3
    rows = [(i, (near[i % 6] + r.normal(size=8) * 0.02).astype(np.float32).tolist(), i % 3) for i in range(60)]
    rows += [(100 + i, rows[0][1], None) for i in range(40)]  # many copies
    rows += [(200, None, 1), (201, [None] * 8, 1), (202, [float("nan")] * 8, 1), (203, [float("inf")] + [0.0] * 7, 1), (204, [90.0] * 8, 1)]
    return [(*row, "extra") for row in rows]


def plain_codes(rows, parts, entries, rounds):
    kept = sorted((i, [int(np.floor(float(x) * 1024)) for x in v]) for i, v, *_ in rows if v and None not in v and np.isfinite(v).all())
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, v: min(range(len(books[p])), key=lambda e: (far(books[p][e], v), e))
    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for i in cut:
                members.setdefault(nearest(p, cut[i][p]), []).append(cut[i][p])
            books[p] = [[sum(c) // len(members[e]) for c in zip(*members[e])] if e in members else b for e, b in enumerate(books[p])]
    out = {}
    for i, v in cut.items():
        entry = [nearest(p, v[p]) for p in range(parts)]
        out[i] = ("".join(f"{e:02x}" for e in entry), sum(far(books[p][e], v[p]) for p, e in enumerate(entry)))
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return out, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("entries", [7, 256])
def test_codes_match_plain_rounds(spark, entries):
    rows = made_up_vectors()
    numbered = codes.numbered_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    books = codes.learn_codebooks(numbered, entries=entries)
    want, digest = plain_codes(rows, 4, entries, 4)
    assert {r.vec_id: (r.code, r.error) for r in codes.encoded_vectors(numbered, books).collect()} == want
    assert codes.codebook_digest(books) == digest


def test_query_sums_errors_by_label(spark, tmp_path):
    rows = made_up_vectors()
    spark.createDataFrame(rows, SCHEMA).drop("values").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = codes.compressed_embeddings(spark, str(tmp_path)).collect()
    want, digest = plain_codes(rows, 4, 256, 4)
    labels = {row[0]: row[2] for row in rows}
    sums = {}
    for i, (_, error) in want.items():
        sums[labels[i]] = sums.get(labels[i], 0) + error
    assert {tuple(r) for r in got} == {(i, c, e, sums[labels[i]], digest) for i, (c, e) in want.items()}


def test_empty_and_uneven_vectors(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert codes.compressed_embeddings(spark, str(tmp_path)).collect() == []
    rows = [(1, [], 1), (2, [1.0], 1), (3, [1.0, 0.0, 0.0, 2.0, 5.0], None)]
    numbered = codes.numbered_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r.vec_id: r["values"] for r in numbered.collect()}[2] == [1024] + [0] * 7
    assert codes.encoded_vectors(numbered, codes.learn_codebooks(numbered)).agg({"error": "sum"}).first()[0] == 0


def test_large_components_stay_exact():
    parts = np.array([[-codes.LARGEST, 5], [3, 5], [codes.LARGEST, 5]], np.int64)
    entry, error = codes.nearest_entries(parts, np.array([[codes.LARGEST, 5], [0, 5], [0, 5]], np.int64))
    assert entry.tolist() == [1, 1, 0] and error.tolist() == [codes.LARGEST**2, 9, 0]
