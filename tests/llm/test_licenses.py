"""Licence notices against plain searches over each text's words, on texts made up for the test."""

import random
import re

import pytest

from starmart.llm import licenses
from starmart.llm.licenses import NOTICES, PHRASES


def made_up_texts():
    r = random.Random(6)
    noise = lambda n: " ".join(r.choices("und the mit license version of 2 cc by nc étage under apache".split(), k=n))
    notice = next(n for n in NOTICES if n.startswith("permission"))
    cut = notice.split()
    edited = " ".join([*cut[:12], "some", "words", "more", *cut[12:30], *cut[33:]])
    texts = [noise(k) for k in (0, 1, 2, 3, 50, 400, 3000)]
    texts += [f"{noise(20)}. Released UNDER-the MIT\tlicense! {noise(9)}", "CC BY-NC 4.0, cc by nc", "under the éMIT license"]
    texts += [f"{noise(5)} {notice.upper()} {noise(5)}", f"{noise(5)} {edited}", " ".join(cut[:20]), "a GNU General Public License, version 3"]
    return [*texts, None, "", "...", "cc by nc " * 700, texts[7]]


def plain_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + phrase.count(" ") + 1] == phrase.split()]
    return len(words), sorted(found)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("licences"))
    rows = list(enumerate(made_up_texts()))
    spark.createDataFrame([*rows, rows[7]], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return folder


def test_phrases_match_plain_search(spark, base):
    texts = made_up_texts()
    got = licenses.licensed_documents(spark, base).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        n, places = plain_places(texts[r.doc_id])
        starts = [i for i, _ in places]
        want = (n, len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == want
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_edited_notices_are_found_and_fragments_are_not(spark, base):
    texts = made_up_texts()
    found = {texts[r.doc_id]: r for r in licenses.licensed_documents(spark, base).collect()}
    whole, edited, start, name = (found[t] for t in texts[10:14])
    assert "mit" in whole.labels and whole.score == 1
    assert "mit" in edited.labels and 0.8 < edited.score
    assert start.labels == "" and start.score < 0.8
    assert name.labels == "gpl" and name.base_labels == ""


def test_columns_of_any_name_are_kept_and_empty_tables_stay_empty(spark):
    schema = "doc_id long, text string, key string, places string, notices string"
    rows = [(1, "cc by nc", "k", "p", "n"), (None, None, None, None, None)]
    got = licenses.license_notices(spark.createDataFrame(rows, schema)).collect()
    assert {tuple(r.doc) for r in got} == set(rows)
    assert licenses.license_notices(spark.createDataFrame([], schema)).collect() == []
