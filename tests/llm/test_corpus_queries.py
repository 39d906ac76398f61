"""Whole queries and the pipeline over small tables made up for the test, against plain versions."""

import base64
import hashlib
import re
from urllib.parse import urlsplit

import pytest

import corpus_pipeline
from starmart.llm import mixing, neighbours, packing, quality, repeats, toxicity, urls, warc
from starmart.llm.near import near_duplicate_components
from tests.llm.test_corpus_operators import WORD, made_up_texts

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def write(spark, folder, texts):
    docs = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i, _ in enumerate(texts)], LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_mix_takes_about_each_sources_target(spark, tmp_path):
    texts = [f"{'word ' * (i % 9 + 1)}{i}" for i in range(900)]
    rows = mixing.mixed_documents(spark, write(spark, tmp_path, texts)).collect()
    taken, targets = {}, {}
    for r in rows:
        source = None if r.doc_id % 7 == 0 else r.doc_id % 3
        taken[source] = taken.get(source, 0) + r.taken
        targets[source] = r.target
        assert r["size"] == len(WORD.findall(texts[r.doc_id])) and r.taken <= 2 * r["size"]
    assert len(rows) == len(texts) and all(abs(taken[s] - targets[s]) <= 0.02 * targets[s] for s in targets)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))


def plain_verdict(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest, maxsplit=1)[0]
        path = re.split(r"[?#]", rest[len(host) :], maxsplit=1)[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for h, p, v in urls.RULES if (host == h or host.endswith(f".{h}")) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_url_verdicts_on_the_given_pages(spark, sf_mid):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{sf_mid}/pages.parquet").collect()}
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.url_verdicts(spark, sf_mid).collect()}
    assert got == {k: plain_verdict(u) for k, u in pages.items()}
    assert any(urlsplit(u or "").netloc for u in pages.values())


def test_archived_pages_digest_their_whole_payload(spark, sf_small):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{sf_small}/pages.parquet").collect()}
    newest = {html: k for k, html in sorted(pages.items())}
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.archived_pages(spark, sf_small).collect()}
    for k, html in pages.items():
        first = newest[html] == k
        digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
        assert got.pop(k) == (len(html), digest, "response" if first else "revisit", None if first else newest[html])
    assert not got


@pytest.mark.parametrize("texts", [[], ["one text", "quite another one", "and a third text here"], made_up_texts()])
def test_pipeline_ends_with_whole_pieces(spark, tmp_path, texts):
    base = write(spark, tmp_path, texts)
    pieces = corpus_pipeline.run(spark, base).collect()
    assert {r.doc_id for r in pieces} <= set(range(len(texts))) and bool(pieces) == bool(texts)
    filled = {}
    for r in pieces:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    texts = ["one text", "quite another one", None, "and a third text here"]
    base = write(spark, tmp_path, texts)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, base)
        assert kept.schema.simpleString() == docs.schema.simpleString(), name
        assert sorted(map(str, kept.collect())) == sorted(map(str, docs.collect())), name


def test_queries_over_empty_and_unlinked_tables(spark, tmp_path):
    for n, texts in enumerate([[], ["one text", "quite another one", "and a third text here"]]):
        base = write(spark, tmp_path / str(n), texts)
        spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{base}/pages.parquet")
        spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{base}/embeddings.parquet")
        for query in (near_duplicate_components, repeats.repeated_passages, quality.quality_scores, toxicity.toxicity_scores, mixing.mixed_documents):
            assert len(query(spark, base).collect()) == len(texts), query.__name__
        assert {r.component_id for r in near_duplicate_components(spark, base).collect()} == set(range(len(texts)))
        assert {r.doc_id for r in packing.packed_documents(spark, base).collect()} == set(range(len(texts)))
        for query in (urls.url_verdicts, warc.archived_pages, neighbours.nearest_embeddings):
            assert query(spark, base).collect() == [], query.__name__
