"""The licence scan against a plain search, on texts made up for these tests."""

from __future__ import annotations

import random
import re

from martlake.llm import licenses

MIT = ('Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
       'documentation files (the "Software"), to deal in the Software without restriction')


def test_names_are_found_in_every_place(spark):
    rng = random.Random(5)
    words = ["mit", "MIT", "license", "License", "apache", "general", "public", "gnu", "é", "x1", "licenses"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "-", "\n", "", ", "]) for _ in range(rng.randrange(60)))
             for _ in range(300)]
    texts += [None, "", "mit", "license", "mit license", "word " * 300_000 + "MIT License", "MIT License"]
    found = {r.doc_id: r for r in licenses.license_marks(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        listed = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hits = [(k, label) for label, name in licenses.NAMES for k in range(len(listed))
                if listed[k:k + len(name.split())] == name.split()]
        places = [k for k, _ in hits]
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(listed), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in hits})))
        assert 0 <= r.score <= 1 and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))


def test_notices_need_their_key_phrase_in_place(spark):
    texts = ["Intro. " + MIT, MIT.split(" documentation")[0], MIT.replace("free of charge", "for a fee"), MIT.replace("associated", "its"),
             "This text is licensed under CC BY-NC 4.0.", "granted person software copy files"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] * 2, "doc_id long, text string, n_words int")
    scanned = licenses.scan_licenses(docs)
    assert scanned.columns == ["doc_id", "n_words", "matches"]
    found = {r.doc_id: [(m.label, m.start, round(m.score, 2)) for m in r.matches] for r in scanned.collect()}
    assert found == {0: [("mit", 1, 1.0)], 1: [("mit", 0, round(18 / 29, 2))], 2: [], 3: [("mit", 0, 0.97)],
                     4: [("cc-by-nc", 3, 1.0)], 5: []}
    assert scanned.count() == 12 and licenses.scan_licenses(docs.limit(0)).count() == 0
