"""Accuracy of the trained operators on texts that they have not seen, all made up here."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import language, packing, pseudo_likelihood, quality, toxicity

SYLLABLES = {"x1": ["ka", "ro", "mi", "tun"], "x2": ["sch", "ei", "ung", "ber"], "x3": ["é", "oi", "aux", "le"]}


def prose(rng, syllables, words):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    rows = []
    for i in range(900):
        lang = rng.choice(sorted(SYLLABLES))
        text = prose(rng, SYLLABLES[lang], rng.randint(10, 300))
        toxic = int(rng.random() < 0.3)
        bad = int(rng.random() < 0.3)
        if toxic:  # an invented insult stands for real ones
            text = text.replace(" ", " grzlpf ", 1)
        if bad:
            text += " " + " ".join(w.upper() + "!!" for w in text.split()[:60])
        rows.append((i, text, lang if i % 5 else None, "s", toxic, 1 - bad))
    odd = [(900, None, "x1", "s", 0, 1), (901, "", "x1", "s", None, None), (902, "12 ?", None, "s", 1, 1), (1, "ka ro", "x1", "s", 0, 1)]
    columns = "doc_id long, text string, lang string, source string, toxic int, quality int"
    return spark.createDataFrame(rows + odd, columns).cache()


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    docs.drop("toxic", "quality").write.parquet(f"{path}/documents.parquet")
    docs.select("doc_id", "toxic", "quality").dropDuplicates(["doc_id"]).write.parquet(f"{path}/labels.parquet")
    return path


def held_out(found, docs, column):
    truth = {r.doc_id: r[column] for r in docs.where("doc_id BETWEEN 2 AND 899").collect()}
    return [(r, truth[r.doc_id]) for r in found if r.held_out and truth.get(r.doc_id) is not None]


def test_language(spark, docs, folder):
    found = language.document_languages(spark, folder).collect()
    assert len(found) == docs.count()
    tried = held_out(found, docs, "lang")
    assert np.mean([r.lang_pred == lang for r, lang in tried]) > 0.97
    by = {r.doc_id: (r.lang_pred, r.score) for r in found}
    assert by[900] == by[901] == by[902] == ("und", 0.0)
    kept = language.keep_identified(spark, docs, folder)
    assert kept.columns == docs.columns
    assert kept.where("lang IS NULL").count() == 0
    assert kept.count() == docs.count() - 3


def test_toxicity(spark, docs, folder):
    found = toxicity.document_toxicity(spark, folder).collect()
    assert len(found) == docs.count()
    assert np.mean([r.predicted == toxic for r, toxic in held_out(found, docs, "toxic")]) > 0.97


def test_quality(spark, docs, folder):
    found = quality.document_quality_scores(spark, folder).collect()
    assert len(found) == docs.count()
    assert np.mean([r.predicted == good for r, good in held_out(found, docs, "quality")]) > 0.97


def token_bytes(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    return [np.array(tokenizer.encode(t, add_special_tokens=False).ids, dtype="<u2").tobytes() for t in texts]


def test_likelihood_prefers_the_language_of_the_corpus(spark, docs, folder):
    tokens = pseudo_likelihood.tokenized(docs)
    net = pseudo_likelihood.fit(tokens)
    rows = pseudo_likelihood.score_likelihood(tokens, net).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == docs.count()
    assert found[900].n_tokens == 0 and found[900].log_likelihood == 0 and found[900].mean_log_likelihood is None
    text = docs.where("doc_id = 5").first().text
    shuffled = list(text)
    random.Random(1).shuffle(shuffled)
    encoded = token_bytes([text, "".join(shuffled)])
    assert found[5].n_tokens == len(encoded[0]) // 2
    own, other = net.score(encoded)["log_likelihood"]
    assert own == pytest.approx(found[5].log_likelihood) and own > other


def test_every_token_of_the_corpus_trains_the_network(spark, docs):
    rare = spark.createDataFrame([(2000, "".join(map(chr, range(0x4E00, 0x4F00))))], "doc_id long, text string")
    tokens = pseudo_likelihood.tokenized(docs.select("doc_id", "text").union(rare))
    before = pseudo_likelihood.TokenNetwork.start(pseudo_likelihood.count_tokens(tokens))
    after = pseudo_likelihood.fit(tokens)
    assert (after.parts()[0] != before.parts()[0]).any(axis=1)[: after.size - 1].all()


def test_likelihood_falls_when_words_are_shuffled(spark):
    rng = random.Random(3)
    kinds = [["the", "a", "this"], ["small", "red", "old"], ["dog", "house", "tree"], ["sees", "finds"], ["今天", "明天"], ["我们", "他们"]]
    texts = [" ".join(rng.choice(kind) for _ in range(12) for kind in kinds) for _ in range(400)]
    tokens = pseudo_likelihood.tokenized(spark.createDataFrame([*enumerate(texts[:300])], "doc_id long, text string"))
    net = pseudo_likelihood.fit(tokens)
    mixed = [" ".join(rng.sample(t.split(), len(t.split()))) for t in texts[300:]]
    fluent, other = (net.score(token_bytes(t))["log_likelihood"] for t in (texts[300:], mixed))
    assert (other < 1.5 * fluent).all()


def test_probabilities_use_both_sides_of_a_token():
    rng = random.Random(2)
    sides = [(rng.randint(0, 1), rng.randint(0, 1)) for _ in range(20_000)]
    texts = [np.array([1 + a, 10 + 2 * a + b, 3 + b], dtype="<u2").tobytes() for a, b in sides]
    tokens = pseudo_likelihood.joined([*texts, np.arange(100, 600, dtype="<u2").tobytes()])
    net = pseudo_likelihood.TokenNetwork.start(np.bincount(tokens, minlength=1 << 16)[:-1])
    net.learn(tokens, np.zeros(len(net.table), dtype=np.float32))

    def chance(middle):
        text = np.array([1, middle, 4], dtype="<u2").tobytes()
        return np.exp(net.log_probability(pseudo_likelihood.joined([text]))[1])

    assert chance(11) > 0.9
    everything = [*np.unique(tokens)[:-1], 5000]  # the last stands for all tokens that the corpus lacks
    assert sum(map(chance, everything)) == pytest.approx(1, abs=1e-3)


def test_without_labels(spark, docs):
    none = docs.select("doc_id", "toxic", "quality").limit(0)
    for fit, score in ((toxicity.fit, toxicity.with_toxicity), (quality.fit, quality.with_quality)):
        assert {r[-1] for r in score(docs.select("doc_id", "text"), fit(docs, none)).collect()} == {0.5}
    assert language.fit(docs.limit(0)) is None


def test_texts_without_any_language_label_are_kept(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language.keep_identified(spark, unlabelled, "").collect()
    assert len(kept) == docs.count() - 3
    assert {r.lang for r in kept} == {"und"}
