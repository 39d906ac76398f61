"""Corpus operators against brute-force versions, exact round trips and held-out labels, on rows made up for the test."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import mixing, near, neighbours, packing, quality, repeats, spots, toxicity, urls, warc

# The last columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, size long, doc string, _key long, _starts long, _copy long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Random prose with a shared passage, exact and near copies, and odd texts."""
    r = random.Random(3)
    words = ["".join(r.choices("abcdeé", k=r.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(r.choices(words, k=r.choice([2, 40, 300]))) for _ in range(40)]
    passage = " ".join(r.choices(words, k=60))
    texts += [f"{t}\n{passage}\t{t[::-1]}" for t in texts[:6]]
    long = " ".join(r.choices(words, k=400))
    texts += [long, long, long + " end", "Start " + long, long.upper()]
    return [*texts, None, "", "  \n", "word", "word", "a b c", "x" * 5000, "a " * 500]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 0, 1, 2, "x", 3, 4, 5) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_repeated_passages_are_cut(docs, none):
    words = {k: WORD.findall(t) for k, t in texts_of(docs).items()}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    got = {r.doc.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for k, w in words.items():
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert WORD.findall(got[k].doc.text or "") == [x for i, x in enumerate(w) if i not in gone]
        assert (got[k].n_words, got[k].n_removed) == (len(w), len(gone)) and tuple(got[k].doc)[4:] == (0, 1, 2, "x", 3, 4, 5)
    assert repeats.remove_repeats(none).count() == 0


def test_near_duplicates_match_all_pairs(docs, none):
    sets = {}
    for k, t in texts_of(docs).items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {k: k for k in sets}
    for a in sorted(sets):
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = {r.doc_id: (r.n, r.component) for r in near.near_duplicates(docs).collect()}
    assert got == {k: (len(s), root[k]) for k, s in sets.items()}
    one = near.keep_one_of_each(docs)
    assert one.columns == docs.columns
    kept = {r.doc_id for r in one.collect()}
    assert kept == {k for k in sets if root[k] == k}
    assert near.near_duplicates(none).count() == 0


def test_near_duplicates_are_found_across_tiles(spark, docs, monkeypatch):
    whole = {tuple(r) for r in near.near_duplicates(docs).select("doc_id", "n", "component").collect()}
    monkeypatch.setattr(near, "TILE", 500)  # about one long text
    assert {tuple(r) for r in near.near_duplicates(docs).select("doc_id", "n", "component").collect()} == whole


def test_signature_tree_finds_every_link():
    r = np.random.default_rng(4)
    base = [np.unique(r.integers(0, 1 << 62, 60, dtype=np.uint64)) for _ in range(40)]
    sets = [np.unique(np.append(b[r.random(len(b)) > 0.08], r.integers(0, 1 << 62, 3, dtype=np.uint64))) for b in base for _ in range(6)]
    got = near.link_sets(sets, 80)
    root = np.arange(len(sets))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(np.intersect1d(a, sets[j]))
            if 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                root[root == max(root[i], root[j])] = min(root[i], root[j])
    assert len(set(zip(got.tolist(), root.tolist()))) == len(set(got.tolist())) == len(set(root.tolist()))


def test_packing_keeps_every_token(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = ["<|endoftext|>x Az. AZ, <|ENDOFTEXT|>", "don't áb' it's.", "ẞ ΑΣ. \x1c\xa0q", *texts_of(docs).values()]
    ids, bounds = packing.WordEncoder(tokenizer.to_str()).encode(pa.array(odd))
    for t, a, b in zip(odd, bounds, bounds[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(t, add_special_tokens=False).ids
    rows = packing.pack_documents(docs, path, capacity=512).collect()
    size, filled = defaultdict(int), defaultdict(list)
    for r in rows:
        size[r.doc_id] += r.length
        filled[r.sequence_id].append((r.offset, r.length))
    assert size == {k: 1 + len(tokenizer.encode(t, add_special_tokens=False).ids) for k, t in texts_of(docs).items()}
    for places in filled.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [0, *ends[:-1]] == [o for o, _ in sorted(places)] and ends[-1] <= 512
    assert len(filled) <= -(-sum(size.values()) // 512) + 1
    assert packing.pack_documents(none, path).count() == 0


def test_mixing_meets_targets(spark, docs, none):
    sizes = [("a", 100), ("b", 400), ("c", 500), (None, 1000)]
    got = mixing.source_targets(spark.createDataFrame(sizes, "source string, size long"))
    # 3000 words by weights 5, 2, 1, 5: "a" is full at 200 and "b" at 800, null at 2000, so nothing is left for "c"
    want = {"a": 200.0, None: 2000.0}
    targets = {r.source: r.target for r in got.collect()}
    assert targets["a"] == 200 and sum(targets.values()) == pytest.approx(3000)
    assert all(targets[s] <= 2 * n + 1e-6 for s, n in sizes) and targets[None] <= want[None]
    assert targets["b"] == pytest.approx(min(800, 2 * targets["c"]))
    rows = mixing.copies_of_documents(docs).collect()
    assert all(r.copies <= 2 and r["size"] == len(WORD.findall(r.doc.text or "")) for r in rows)
    assert Counter(map(tuple, mixing.mix_documents(docs).collect())) == Counter({tuple(r.doc): r.copies for r in rows if r.copies})
    assert mixing.mix_documents(none).count() == 0


def test_nearest_vectors(spark):
    r = np.random.default_rng(1)
    x = r.normal(size=(300, 16))
    x[40:80] = x[0]  # copies: ties go to smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (320, [0.0] * 16), (340, [float("nan")] * 16), (360, [])]
    got = defaultdict(list)
    for row in neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=20, most=5).collect():
        got[row.query_id].append((row["rank"], row.vec_id, row.score))
    hits = 0
    for q in range(0, 300, 20):
        score = (x * x[q]).sum(1)
        score[q] = -np.inf
        best = np.lexsort([np.arange(300), -score])[:5]
        found = sorted(got.pop(q))
        assert all(s == pytest.approx(score[i]) for _, i, s in found)
        hits += len({i for _, i, _ in found} & set(best.tolist()))
    assert not got and hits >= 0.9 * 75


def neighbours_found(spark, x: np.ndarray, **how) -> tuple[float, list[int]]:
    """The share of the true 20 nearest that is found, and how many rows each query gets."""
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = defaultdict(set)
    for row in neighbours.nearest_vectors(rows, **how).collect():
        got[row.query_id].add(row.vec_id)
    hits, asked = 0, range(0, len(x), 20)
    for q in asked:
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(got[q] & set(np.argsort(-score)[:20].tolist()))
    return hits / (len(asked) * min(20, len(x) - 1)), [len(got[q]) for q in asked]


def test_one_very_long_vector_hides_no_neighbours(spark):
    x = np.random.default_rng(2).normal(size=(3000, 32))
    x /= np.sqrt((x * x).sum(1))[:, None]
    x[7] *= 100
    share, rows = neighbours_found(spark, x)
    assert share >= 0.95 and set(rows) == {20}


def test_large_bins_are_compared_in_blocks(spark, monkeypatch):
    x = np.random.default_rng(3).normal(size=(2000, 16))
    x[:1500] = x[0] + 1e-3 * x[:1500]  # close but not equal: one bin
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 100 * 8 * 16)
    held = neighbours._Blocks()
    held.add(16, 0, np.array([[1500, 0, 100]]))
    assert held.of[16][0][1].tolist() == [[15, 0, 1]] and held.total == 16
    share, rows = neighbours_found(spark, x, few=0)
    assert share >= 0.9 and set(rows) == {20}


def test_few_vectors_are_all_found(spark):
    x = np.random.default_rng(4).normal(size=(15, 16))
    assert neighbours_found(spark, x, few=0) == (1, [14])


def test_url_rules(spark):
    pages = [(1, "http://a.com"), (2, "HTTPS://WWW.Example.com/en/x?y"), (3, "http://example.com/en/"), (4, "x://q.net/es/#"), (5, None), (6, "no scheme"), (7, "http://xnet/es/")]
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    got = {r.page_id: (r._host, r._path, r._rule, r._verdict) for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules).collect()}
    assert got == {
        1: ("a.com", "", None, "allow"),
        2: ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        3: ("example.com", "/en/", "example.com/en/", "block"),
        4: ("q.net", "/es/", "net/es/", "block"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("xnet", "/es/", None, "allow"),
    }


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "x\r\n\r\nWARC/1.1\r\n" * 9000)]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    index = warc.normalise_archives(files, str(tmp_path))
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(index).collect()}
    assert got == {1: (9, "revisit", 2), 2: (9, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None), 5: (len(pages[4][2]), "response", None)}


def test_spot_signatures(docs, none):
    a, b, c = spots.spot_sets(pa.array(["The quick fox and the lazy dog sleeps", "Cats", None]))
    assert len(a) == 3 and len(b) == 1 and not len(c)
    assert spots.likeness(a, a) == 1 and spots.likeness(a, b) == 0 and (spots.decode_set(spots.encode_set(a)) == a).all()
    assert spots.fingerprint_documents(docs).count() == docs.count() and spots.fingerprint_documents(none).count() == 0


def test_classifiers_on_held_out_labels(spark, sf_mid):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    for scores, label in ((quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")):
        rows = [r for r in scores(spark, sf_mid).collect() if r.held_out and r.doc_id in labels]
        right = sum(r.predicted == labels[r.doc_id][label] for r in rows)
        assert right >= 0.9 * len(rows)
        for kind in (0, 1):  # each kind alone, so that no constant answer passes
            own = [r.predicted == kind for r in rows if labels[r.doc_id][label] == kind]
            assert sum(own) >= 0.75 * len(own)


def test_toxic_words_that_other_texts_use_too(spark):
    # Made-up words: "grumox" with changing endings marks toxic texts, but a tenth of the others has it once.
    r = random.Random(5)
    words = ["".join(r.choices("abcdeilnorst", k=r.randint(2, 7))) for _ in range(300)]
    rows = []
    for i in range(600):
        text, toxic = r.choices(words, k=60), i % 6 == 0
        for at in r.sample(range(60), 6 if toxic else i % 10 == 1):
            text[at] = "grumox" + r.choice(words) + "."
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, score = toxicity.toxicity_of(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    got = {x.doc_id: x.toxic for x in docs.select("doc.doc_id", (score >= toxicity.TOXIC).cast("int").alias("toxic")).collect()}
    assert got == {i: toxic for i, _, toxic in rows}


def test_clause_grammar():
    # Made-up insults, to test negated and reported clauses.
    hits, insult = map(re.compile, toxicity._pattern(["clown", "idiot", "moron", "trash"]))
    counts, asserted = toxicity.clause_kinds("you are an idiot. he is not a moron. she said the clown left. i will hurt you! trash everywhere", hits, insult)
    assert dict(zip(toxicity.KINDS, counts)) == {"insult": 1, "aimed insult": 1, "aimed threat": 1, "denied": 1, "told": 1}
    assert asserted == 3


def test_denied_and_told_speech_never_scores_above_the_same_clause_asserted(spark):
    # Made-up words: "grumox" marks toxic texts, next to a made-up threat in some of them.
    r = random.Random(7)
    words = ["".join(r.choices("abcdeilnorst", k=r.randint(2, 7))) for _ in range(300)]
    prose = lambda: " ".join(r.choices(words, k=30))
    rows = [(i, f"{prose()}. {r.choice(words)} grumox{r.choice(words)}. you {r.choice(words)} grumox. i will hurt you. {prose()}" if i % 5 == 0 else prose(), int(i % 5 == 0)) for i in range(600)]
    said = [("you are a grumox", "you are not a grumox", "she said you are a grumox"), ("i will hurt you", "i will not hurt you", "he told them i will hurt you")]
    filler = prose()
    asked = [(1000 + 3 * i + j, f"{t}. {filler}", 0) for i, three in enumerate(said) for j, t in enumerate(three)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs = table.unionByName(spark.createDataFrame(asked, table.schema)).select("doc_id", "text")
    found, score = toxicity.toxicity_of(docs, table.select("doc_id", "toxic"))
    got = {x.doc_id: x.score for x in found.where("doc.doc_id >= 1000").select("doc.doc_id", score.alias("score")).collect()}
    for i in (1000, 1003):
        assert got[i] > got[i + 1] and got[i] > got[i + 2]


def test_insults_come_from_labels_alone():
    # Made-up insult and threat: without labels only the threat is known.
    hits, insult = map(re.compile, toxicity._pattern([]))
    counts, _ = toxicity.clause_kinds("you clown. i will hurt you", hits, insult)
    assert dict(zip(toxicity.KINDS, counts)) == {"insult": 0, "aimed insult": 0, "aimed threat": 1, "denied": 0, "told": 0}


def test_lasso_fit_is_the_least_penalised_loss():
    draw = np.random.default_rng(3)
    x = draw.integers(0, 2, (60, 6)).astype(float)
    x[:, 4] = x[:, 0]  # the same rule twice
    x[:, 5] = 1.0  # a rule that always holds
    y = (x[:, 0] + draw.random(60) > 0.8).astype(float)
    counts = draw.integers(1, 9, 60)
    penalty = 0.02

    def loss(intercept, weights):
        odds = intercept + x @ weights
        return counts @ (np.logaddexp(0, odds) - y * odds) / counts.sum() + penalty * np.abs(weights) @ spread

    spread = np.sqrt(np.average((x - np.average(x, axis=0, weights=counts)) ** 2, axis=0, weights=counts))
    intercept, weights = quality.lasso_fit(x, y, counts, penalty)
    assert weights[5] == 0 and (weights == 0).sum() >= 2 and weights[0] > 0
    best = loss(intercept, weights)
    for _ in range(2000):
        near = draw.normal(0, 10.0 ** draw.integers(-4, 1), 7)
        assert loss(intercept + near[0], weights + near[1:] * (spread > 0)) >= best - 1e-9
