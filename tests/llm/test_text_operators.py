"""BPE codec, token counts, quality rules and licence scan against libraries and plain-Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken

from pyspark.sql import functions as F

from driftwood.llm import byte_bpe, license_scan, quality_rules, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made up for the tests: odd spacing, contractions, several scripts, control characters.
ODD = ["", " ", "\n\n", "'s", " 's", "we'll they're 'tis  it's's", "a\u3000b\x85 c", "1２ ½x", "日本語 テスト 𠀀", "<s> </s>", "\x00a\t"]


def odd_texts(n: int) -> list[str]:
    rnd = random.Random(7)
    letters = "  \n\t'''strevlmdaB1é２!·▁　𠀀—<>/"
    return ODD + ["".join(rnd.choice(letters) for _ in range(rnd.randint(0, 40))) for _ in range(n)] + ["word " * 20_000]


def documents(spark, texts):
    rows = [(i, text, f"src{i % 3}") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, token_ids string")


def test_codec_equals_library_and_round_trips(spark):
    texts = [None, *odd_texts(3000)]
    ranks = byte_bpe.codec(byte_bpe.read_ranks(RANKS)).ids.ranks
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(documents(spark, texts), RANKS)
    rows = {r.doc_id: r for r in byte_bpe.decode_documents(encoded, RANKS).collect()}
    digests = {r.doc_id: r for r in byte_bpe.encoding_digests(documents(spark, texts), RANKS).collect()}
    for i, text in enumerate(texts):
        want = library.encode_ordinary(text or "")
        assert np.frombuffer(rows[i].token_ids, "<u4").tolist() == want
        assert bytes(rows[i].decoded).decode() == (text or "")
        assert digests[i].n_tokens == len(want)
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_counts_equal_library(spark):
    texts = [None, *odd_texts(3000)]
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for row in token_counts.count_tokens(documents(spark, texts), PIECES, limit=10).collect():
        want = len(library.encode(texts[row.doc_id] or ""))
        assert (row.n_tokens, row.over_limit, row.n_bytes) == (want, want > 10, len((texts[row.doc_id] or "").encode()))


def plain_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_text_counts(spark):
    rnd = random.Random(2)
    texts = [None, *ODD, "a b c a b c a b", "x\nx\n\n x\nx"]
    texts += [" ".join(rnd.choice("abcd#") for _ in range(rnd.randint(0, 40))) for _ in range(300)]
    got = documents(spark, texts).select("doc_id", quality_rules.text_counts(F.col("text")).alias("c"))
    for row in got.collect():
        assert tuple(row.c)[:5] == plain_counts(texts[row.doc_id] or "")


def labelled(spark, n: int):
    """Made-up documents; every fourth is shouted and labelled bad, as are its later likes."""
    rnd = random.Random(5)
    texts = [" ".join(f"w{rnd.randint(0, 10**6)}" for _ in range(80)) for _ in range(n)]
    texts = [t.upper().replace(" ", "!! ") if i % 4 == 0 else t for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(n // 2)], "doc_id bigint, quality int")
    return documents(spark, texts), labels


def test_rules_hold_on_documents_without_labels(spark):
    docs, labels = labelled(spark, 600)
    judged = quality_rules.document_quality(docs, labels).collect()
    assert len(judged) == 600
    assert all(row.kept == (row.doc_id % 4 != 0) for row in judged)
    assert quality_rules.keep_good_documents(docs, labels).columns == docs.columns


@pytest.mark.parametrize("empty", ["documents", "labels"])
def test_rules_without_examples(spark, empty):
    docs, labels = labelled(spark, 40)
    docs, labels = (docs.limit(0), labels) if empty == "documents" else (docs, labels.limit(0))
    assert quality_rules.learn_rules(docs, labels) == []
    assert quality_rules.keep_good_documents(docs, labels).count() == docs.count()


def test_licenses_are_found_and_inherited(spark):
    files = [
        ("/a/LICENSE", "Released under the MIT License."),
        ("/a/b/c/one.py", "print(1)"),
        ("/a/b/two.py", "x\nLicensed under the Apache License, Version 2.0.\ny"),
        ("/a/b/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
        ("/d/three.py", None),
        ("/ab/four.py", ""),
        (None, "text"),
    ]
    found = license_scan.scan_licenses(spark.createDataFrame(files, "path string, text string"))
    got = {r.path: (r.license, r.license_from, r.licensed_folder) for r in found.collect()}
    assert got["/a/b/c/one.py"] == ("GPL-3.0", "folder", "/a/b")
    assert got["/a/b/two.py"] == ("Apache-2.0", "file", None)
    assert got["/a/LICENSE"] == ("MIT", "file", None)
    assert got["/d/three.py"] == got["/ab/four.py"] == got[None] == (None, None, None)


def test_licenses_within_longer_lines(spark):
    # The files and their owner are made up for the test.
    files = [
        ("/a/one.py", "Copyright 2021 Acme. Licensed under the MIT license."),
        ("/a/two.py", "# tool.py helper Licensed under the MIT license."),
        ("/a/three.py", "the work of the house is to be seen in this and that"),
        *[(f"/b/{i}.py", f"the plain text number {i} of this work") for i in range(40)],
    ]
    found = license_scan.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: r.license for r in found if r.license} == {"/a/one.py": "MIT", "/a/two.py": "MIT"}


def test_related_licenses_are_told_apart(spark):
    gnu = (
        "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n"
        "# the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version.\n\nimport os"
    )
    texts = {
        "GPL-2.0": [gnu.format("General Public License", 2), "Licensed under the GNU General Public License v2.0"],
        "GPL-3.0": [gnu.format("General Public License", 3)],
        "LGPL-2.1": [gnu.format("Lesser General Public License", 2.1), "This work is licensed under the GNU Lesser General Public License, version 2.1."],
        "AGPL-3.0": [gnu.format("Affero General Public License", 3)],
        "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
        "BSD-3-Clause": ["x = 1 # Licensed under the BSD 3-Clause License."],
        "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "Licensed under CC BY-SA 4.0."],
        "Apache-1.1": ["Licensed under the Apache Software License, Version 1.1"],
        None: ["This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "Licensed under the MPL, version 1.1"],
    }
    files = [(f"/{name}/{i}.py", text) for name, own in texts.items() for i, text in enumerate(own)]
    files += [(f"/plain/{i}.py", f"the plain text number {i} of this work") for i in range(40)]
    found = license_scan.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    want = {f"/{name}/{i}.py": name for name, own in texts.items() for i, _ in enumerate(own)}
    assert {r.path: r.license for r in found if r.path in want} == want
    assert not any(r.license for r in found if r.path not in want)


def test_license_similarity_equals_plain_tf_idf(spark):
    rnd = random.Random(17)
    notices = {"one": ["alpha beta gamma delta"], "two": ["gamma delta epsilon zeta eta"]}
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    texts = [" ".join(rnd.choices(words, k=rnd.randint(0, 4))) for _ in range(150)]
    files = spark.createDataFrame([(f"/{i}", t) for i, t in enumerate(texts)], "path string, text string")
    frequency = Counter(word for text in texts for word in set(text.split()))
    idf = {word: 1 + np.log((1 + len(texts)) / (1 + frequency[word])) for word in words}
    vector = lambda text: np.array([text.split().count(word) * idf[word] for word in words])
    got = {r.path: r.similarity for r in license_scan.detect_licenses(files, notices).collect()}
    for i, text in enumerate(texts):
        a = vector(text)
        cosines = [a @ vector(n) / np.linalg.norm(a) / np.linalg.norm(vector(n)) for own in notices.values() for n in own] if text else [0.0]
        assert np.isclose(got[f"/{i}"], max(cosines) if max(cosines) >= license_scan.MIN_COSINE else 0.0)
