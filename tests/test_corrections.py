"""Spelling corrections against a comparison of every searched word with every term."""

from __future__ import annotations

import random

from lodgeline.operators.corrections import corrections, searched_words


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        last, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return row[-1]


def test_corrections_match_brute_force(spark):
    # Words made up for the test, from few letters so that many are close; some hold letters beyond ASCII.
    draw = random.Random(3)
    terms = {"".join(draw.choices("abcé😀", k=draw.randint(1, 9))) for _ in range(150)}
    postings = sorted({(draw.randint(1, 30), field, term) for term in terms for field in ("name", "city", "name")})
    searched = {"".join(draw.choices("abcdé😀", k=draw.randint(1, 10))): n for n in range(1, 250)}
    docs = {term: len({doc for doc, _, other in postings if other == term}) for term in terms}
    expected = []
    for word, sessions in searched.items():
        if word not in terms:
            allowed = 0 if len(word) < 3 else 1 if len(word) <= 5 else 2
            close = min(((d, -docs[t], t) for t in terms if (d := edit_distance(word, t)) <= allowed), default=None)
            expected.append((word, sessions, *((close[2], close[0], -close[1]) if close else (None, None, None))))
    words = spark.createDataFrame(list(searched.items()), "word string, sessions long")
    index = spark.createDataFrame(postings, "doc_id long, field string, term string")
    found = corrections(words, index)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert sum(row[2] is not None for row in expected) >= 40
    assert corrections(words.filter("false"), index).isEmpty()
    assert all(row.correction is None for row in corrections(words, index.filter("false")).collect())


def test_a_session_counts_once_for_each_of_its_words(spark):
    finals = spark.createDataFrame([("Beach beach hotel",), ("BEACH",), (None,), ("",)], "final_query string")
    assert sorted(map(tuple, searched_words(finals).collect())) == [("beach", 2), ("hotel", 1)]
