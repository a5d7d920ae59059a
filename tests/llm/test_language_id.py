"""Language identification: held-out accuracy, and sequences against a plain version."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from driftwood.llm.language_id import fit_filters, predict_languages, sequences

# Made-up languages: words are strung together from these syllables.
SYLLABLES = {
    "aa": "ka to mi ru se no ha".split(),
    "bb": "sch ung der ein ver ich to".split(),
    "cc": "ção que ent ia os mi ado".split(),
    **{f"x{i}": [chr(0x4E00 + 7 * i + j) for j in range(7)] for i in range(8)},
}


def sentence(rnd: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 3))) for _ in range(words))


def test_held_out_texts(spark):
    rnd = random.Random(3)
    rows = [(i, lang, sentence(rnd, lang, rnd.randint(5, 80)), "x") for i, lang in enumerate(sorted(SYLLABLES) * 60)]
    filters = fit_filters(spark.createDataFrame([*rows, (None, None, "xyz", ""), (None, "aa", None, "")], "id int, lang string, text string, score string"))
    assert filters.languages == sorted(SYLLABLES)
    new = [(i, lang, sentence(rnd, lang, 12).upper() + " 123!", "x") for i, lang in enumerate(sorted(SYLLABLES) * 20)]
    found = predict_languages(spark.createDataFrame(new, "id int, lang string, text string, score string"), filters)
    assert found.columns == ["id", "lang", "text", "lang_pred", "score"]
    judged = found.collect()
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.97 * len(judged)
    assert all(0 <= r.score <= 1 for r in judged)


def test_texts_without_letters(spark):
    texts = [None, "", " \n", "12 34 !?", "ka", "É", "k" * 3_000_000, "ka to mi"]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    filters = fit_filters(spark.createDataFrame([("aa", "ka to mi ka to mi"), ("bb", "der ein der ein")], "lang string, text string"))
    got = {r.id: (r.lang_pred, r.score) for r in predict_languages(frame, filters).collect()}
    assert [got[i] for i in range(4)] == [("und", 0.0)] * 4
    assert got[4][0] == got[7][0] == "aa" and got[7][1] > 0.9 and got[5][0] in ("aa", "bb")
    nothing = fit_filters(frame.where("false").selectExpr("text AS lang", "text"))
    assert {r.lang_pred for r in predict_languages(frame, nothing).collect()} == {"und"}


def test_sequences_stay_within_words():
    rnd = random.Random(4)
    texts = [None, "", "Ab,cd  x1yé", *("".join(rnd.choices("abC ,é", k=rnd.randint(0, 30))) for _ in range(50))]
    want, got = [], Counter()
    for i, text in enumerate(texts):
        words = "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()
        want += [(i, f" {w} "[a : a + n]) for w in words for n in (2, 3, 4, 5) for a in range(len(w) + 3 - n)]
    hashes, owners = (np.concatenate(x).tolist() for x in zip(*sequences(texts)))
    assert sorted(Counter(owners).items()) == sorted(Counter(i for i, _ in want).items())
    got, expected = Counter(Counter(zip(owners, hashes)).values()), Counter(Counter(want).values())
    assert got == expected and len(set(hashes)) == len({g for _, g in want})
