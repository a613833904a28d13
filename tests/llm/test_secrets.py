"""All credentials below are made up for these tests."""

import hashlib
import random
import re

from tidemark.llm import secrets as S


def slow_spans(text, rules):
    found = []
    for k, r in enumerate(rules):
        for m in re.finditer(r.pattern, text or "", r.flags):
            if len(m[r.group]) >= r.least:
                found.append((m.start(), k, m.end()))
    return sorted(found)


def made_up_texts(n=300):
    rng = random.Random(4)
    pieces = ["é", " ", "\n", "token", "API_KEY", "apikey", "PassWord", "=", ": ", '"', "'", "abcd1234", "a1b2c3d4" * 5,
              "AKIA", "AKIA" + "Z9" * 8, "ghp_" + "q" * 36, "-----BEGIN RSA PRIVATE KEY-----", "word", "ſecret=", "sk_live_" + "8" * 20,
              "xoxb-" + "1" * 12, "eyJ" + "a" * 9 + ".eyJ" + "b" * 9 + "." + "c" * 9]
    return ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(n)]


def test_index_loses_no_match():
    texts = made_up_texts()
    assert S.find_spans([t.encode() for t in texts]) == [slow_spans(t, S.RULES) for t in texts]


def test_trigram_queries():
    asked = {r.kind: S.trigram_query(r.pattern) for r in S.RULES}
    assert asked["hex"] == frozenset()
    assert asked["access"] == {frozenset({frozenset({b"aki", b"kia"})})}
    (options,) = asked["assign"]
    assert all(option & {b"pas", b"sec", b"tok", b"api"} for option in options)
    assert all(q for kind, q in asked.items() if kind != "hex")


def test_documents(spark, tmp_path):
    rows = [(0, None), (1, ""), (2, 'x token = "abcdefgh1" é ' + "0f" * 20), (2, "password=short"), (None, "AKIA" + "A" * 12)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(S.document_secrets(spark, str(tmp_path)).collect(), key=str)
    listed = {r.spans for r in found}
    assert listed == {"", "assign:2:20,hex:24:64", "access:0:16"}
    for r in found:
        assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()
        assert r.n_assign + r.n_access + r.n_hex == len([s for s in r.spans.split(",") if s])


def test_masking(spark):
    text = "a passwd: zzzzzzzz9, " + "AKIA" + "A" * 14 + " end"
    docs = spark.createDataFrame([(1, text, None), (2, "clean", 5), (3, None, None)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in S.mask_secrets(spark, docs, "").collect()}
    assert got == {1: ("a [secret], [secret] end", 24), 2: ("clean", 5), 3: (None, None)}


def test_masking_removes_the_body_of_private_keys(spark):
    line, last = "MIIEmadeUp+/" * 5 + "abcd", "Zm9v+w=="
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body = f"{line}\n{line}\n{last}"
    info = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B2C\n\n"
    texts = {
        f"a {begin}\n{body}\n{end} b": "a [secret] b",
        f"a {begin}\r\n{info}{body}\n{end}\nb": "a [secret]\nb",
        f"a {begin}\n{body}\nand more words": "a [secret]\nand more words",
        f"a {begin}\n{info}{body}": "a [secret]",
        f'{{"k": "{begin}\n{body}\n{end}\n"}}'.replace("\n", "\\n"): '{"k": "[secret]\\n"}',
        f'{{"k": "{begin}\n{body}"}}'.replace("\n", "\\n"): '{"k": "[secret]"}',
        f"{begin}\n{body}\n\n{begin}\n{body}\n{end}": "[secret]\n\n[secret]",
        f"the line {begin} starts a key": "the line [secret] starts a key",
    }
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r.text for r in S.mask_secrets(spark, docs, "").collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())
