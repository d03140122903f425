import random
import re
from collections import Counter

import pytest

from matchfold.llm import spelling
from matchfold.llm.spelling import spelling_variants


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def brute(texts):
    """Every word against every other."""
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    forms, rows = {}, []
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_apart(word, other))
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        forms[word] = form
        rows.append((word, form, n, len(near), counts.get(form)))
    def root(word):
        return root(forms[word]) if forms[word] else word
    return sorted(((word, form, root(word), n, near, form_n) for word, form, n, near, form_n in rows), key=repr)


def made_up(seed, words):
    """Texts built for the test: random words with slips of slips, from few letters so that many are near each other."""
    pick = random.Random(seed)
    letters, found = "abÀé", []
    for _ in range(words):
        word = "".join(pick.choice(letters) for _ in range(pick.choice([6, 6, 7, 8, 9, 13])))
        times = pick.choice([700, 60, 6])
        for _ in range(3):
            found += [word] * times
            at, times = pick.randrange(len(word)), max(times // 7, 4)
            word = word[:at] + pick.choice(["", pick.choice(letters), word[at] + pick.choice(letters)]) + word[at + 1:]
    pick.shuffle(found)
    return [pick.choice([" ", "1", "·", "ā"]).join(found[i:i + 90]) for i in range(0, len(found), 90)]


@pytest.mark.parametrize("block, cells", [(4096, 1 << 18), (20, 3)])
def test_against_every_pair(spark, monkeypatch, block, cells):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    monkeypatch.setattr(spelling, "CELLS", cells)
    monkeypatch.setattr(spelling, "COUNTED_TOGETHER", 50)
    long = "x" * 3000
    texts = made_up(3, 150) + [None, "", " 12 "] + [f"{long} {long}y ABCDEF"] * 5 + [f"{long} Abcdef"] * 30 + ["abcdeg"] * 7
    frame = spark.createDataFrame([(t, "w") for t in texts], "text string, word string").repartition(3)
    got = sorted((tuple(r) for r in spelling_variants(frame).collect()), key=repr)
    want = brute(texts)
    assert sum(form is not None for _, form, *_ in want) > 20
    assert got == want


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert spelling_variants(spark.createDataFrame([(None,)], "text string")).count() == 0
