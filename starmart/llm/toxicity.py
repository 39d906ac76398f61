"""Toxic language: a grammar of small finite-state transducers over the clauses of a text.

Words become symbols: insult, threat, target, negation, report. One transducer turns what follows a
negation into its denied form, the next turns what is told in reported speech, the last joins
insults and threats with the person they aim at. Each matched clause so gets one kind, and a
logistic model learns from labelled documents what the kinds weigh. Insults themselves are
learned too, as beginnings of words that toxic texts use in many different places.
Other texts may use them now and then: the model also weighs their share of all words.

Only what a clause asserts can raise the score. Insults and threats that are denied or told count for
nothing, and so do threats without a target.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.labels import held_out, logistic_column, training_documents
from starmart.llm.tables import documents, stored

THREATS = "kill hurt destroy beat burn hang shoot stab punch crush".split()
TARGETS = "you your yours he him she her they them their people everyone".split()
NEGATIONS = "not no never nobody isn't aren't wasn't don't doesn't without nicht kein nie pas jamais nunca".split()
REPORTS = "said says say called calls wrote writes claimed claims quoted told reported".split()

REACH = 3  # words that a negation covers
SHORTEST, LONGEST = 3, 8  # letters of a learned beginning
PLACES = 8  # different places in toxic texts that a learned beginning needs
PURITY = 4  # times as many as in other texts
SHARED = 0.9  # of the places of a beginning that a longer one must keep to replace it
TOXIC = 0.5

_WORD = re.compile(r"[\w']+")
_CLAUSE = re.compile(r"[.!?;\n]")
_SYMBOLS = {w: s for s, listed in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for w in listed}
KINDS = ("insult", "aimed insult", "aimed threat", "denied", "told")


def negated(symbols: Iterable[str]) -> Iterator[str]:
    """After a negation the next few insults and threats are denied."""
    left = 0
    for s in symbols:
        yield "denied" if left and s in ("insult", "threat") else s
        left = REACH if s == "negation" else max(0, left - 1)


def reported(symbols: Iterable[str]) -> Iterator[str]:
    """After a reporting verb insults and threats are told, not made."""
    told = False
    for s in symbols:
        yield "told" if told and s in ("insult", "threat") else s
        told |= s == "report"


def aimed(symbols: Iterable[str]) -> str | None:
    """The strongest kind that a clause's symbols add up to."""
    seen = set(symbols)
    if "insult" in seen:
        return "aimed insult" if "target" in seen else "insult"
    if {"threat", "target"} <= seen:
        return "aimed threat"
    return next((s for s in ("told", "denied") if s in seen), None)


def _clauses(text: str, hits: re.Pattern) -> Iterator[str]:
    """The clauses with a possible insult or threat; all others can't match."""
    end = 0
    while hit := hits.search(text, end):
        start = max(text.rfind(mark, end, hit.start()) for mark in ".!?;\n") + 1 or end
        stop = _CLAUSE.search(text, hit.end())
        end = stop.end() if stop else len(text)
        yield text[start:end]


def clause_kinds(text: str, hits: re.Pattern, insult: re.Pattern) -> tuple[list[int], int]:
    """How many clauses of ``text`` (in lower case) are of each of ``KINDS``, and the insults and threats they assert."""
    counts, asserted = dict.fromkeys(KINDS, 0), 0
    for clause in _clauses(text, hits):
        words = ("insult" if insult.match(w) else _SYMBOLS.get(w, "other") for w in _WORD.findall(clause))
        symbols = list(reported(negated(words)))
        if kind := aimed(symbols):
            counts[kind] += 1
            asserted += symbols.count("insult") + (symbols.count("threat") if "target" in symbols else 0)
    return list(counts.values()), asserted


def _pattern(beginnings: list[str]) -> tuple[str, str]:
    """Patterns of an insulting word and of any word worth a look."""
    insult = "|".join(map(re.escape, beginnings)) or "(?!)"
    return rf"(?<!\w)(?:{insult}|(?:{'|'.join(THREATS)})(?!\w))", f"(?:{insult})"


def _match(patterns: tuple[str, str]):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits, insult = map(re.compile, patterns)
        for batch in batches:
            doc = batch.column("doc")
            kinds, found, words = [], [], []
            for t in doc.field("text"):
                text = (t.as_py() or "").lower()
                own, asserted = clause_kinds(text, hits, insult)
                kinds.append(own)
                found.append(asserted)
                words.append(len(text.split()))
            more = [pa.array(kinds, pa.list_(pa.int32())), pa.array(found, pa.int32()), pa.array(words, pa.int32())]
            yield pa.RecordBatch.from_arrays([doc, *more], names=["doc", "clauses", "asserted", "words"])

    return match


def matched(docs: DataFrame, beginnings: list[str]) -> DataFrame:
    """``doc`` (a struct with all columns of ``docs``) and ``clauses``: how many clauses are of each of ``KINDS``.

    ``asserted`` counts the insults and aimed threats that are neither denied nor told, ``words`` all words.
    """
    whole = docs.select(F.struct("*").alias("doc"))
    schema = whole.select("doc", F.array(F.lit(0)).alias("clauses"), F.lit(0).alias("asserted"), F.lit(0).alias("words")).schema
    return whole.mapInArrow(_match(_pattern(beginnings)), schema)


def learned_beginnings(training: DataFrame) -> list[str]:
    """Beginnings of words that occur in many places of toxic texts and in far fewer of others.

    A place is a word with the word before it, so copies of one text don't add up.
    """
    word = F.split(F.translate("text", ascii_uppercase, ascii_lowercase), r"[^\p{L}\p{M}\p{N}']+")
    pairs = F.explode(F.arrays_zip(F.slice(word, 1, F.greatest(F.size(word) - 1, F.lit(0))).alias("before"), F.slice(word, 2, F.greatest(F.size(word) - 1, F.lit(0))).alias("word")))
    places = training.select("label", pairs.alias("p")).select("label", "p.before", "p.word").distinct()
    counts = places.groupBy("word").agg(F.sum("label").alias("toxic"), F.count_if(F.col("label") == 0).alias("other"))
    sizes = F.explode(F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST)))).alias("size")
    begun = counts.where(F.length("word") >= SHORTEST).select(sizes, "word", "toxic", "other")
    sums = begun.groupBy(F.expr("substring(word, 1, size)").alias("start")).agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    pure = sums.where((F.col("toxic") >= PLACES) & (F.col("toxic") >= PURITY * F.col("other")))
    toxic = {r["start"]: r["toxic"] for r in pure.collect()}
    found: dict[str, float] = {}
    for start in sorted(toxic, key=lambda s: (len(s), s)):
        if len(start) > SHORTEST and start[:-1] in found and toxic[start] >= SHARED * found[start[:-1]]:
            del found[start[:-1]]  # nearly all words that begin so go on alike: keep the longer beginning
        if not any(start.startswith(f) for f in found):
            found[start] = toxic[start]
    return sorted(found)


def toxicity_of(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, Column]:
    """The rows of ``matched``, and the probability of toxicity as an expression of them.

    Learned from ``labels.toxic``. Null and empty texts have no clauses and score lowest. Rows that are
    equal score alike, and a clause never scores lower than the same clause denied or told.
    """
    training = stored(training_documents(docs, labels, "toxic"))
    beginnings = learned_beginnings(training)
    kinds = [F.log1p(F.col("clauses")[KINDS.index(kind)]) for kind in ("aimed insult", "aimed threat")]
    share = F.col("asserted") / F.greatest("words", F.lit(1))
    seen = matched(training, beginnings).select("doc.label", "clauses", "asserted", "words")
    score = logistic_column(stored(seen), [F.col("asserted") > 0, share, F.log1p("asserted"), *kinds])
    return matched(docs, beginnings), score


def without_toxic(docs: DataFrame, labels: DataFrame, most: float = TOXIC) -> DataFrame:
    """``docs`` without the rows whose probability of toxicity reaches ``most``; all columns stay, whatever their names."""
    found, score = toxicity_of(docs, labels)
    return found.where(score < most).select("doc.*")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the probability that it is toxic, and the verdict."""
    found, score = toxicity_of(documents(spark, base_dir).select("doc_id", "text"), spark.read.parquet(f"{base_dir}/labels.parquet"))
    scored = found.select("doc.doc_id", score.alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
