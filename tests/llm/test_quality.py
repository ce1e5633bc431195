import re
from collections import Counter

import numpy as np

from logtide.llm.quality_rules import judge_quality


def measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_equal_brute_force(spark, odd_docs, no_docs):
    random = np.random.default_rng(3)
    pieces = ["a", "b", "c", " ", " ", "\n", "\t", "\x0b", "\r\n", " ", "é", "#", "|", "\U0001f600", "<p>", "  "]
    texts = ["".join(random.choice(pieces, random.integers(0, 60))) for _ in range(600)]
    rows = [(i, t) for i, t in enumerate([*texts, "x y z " * 3000, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'h' source", "1 row", "2 line", "3 words")
    found = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        assert tuple(found[i])[1:6] == measures(text), repr(text)
        words, *_, repeated = measures(text)
        assert found[i].base_failed == (words < 50 or 100 * repeated > 50 * words)
    assert judge_quality(odd_docs).count() == 8 and judge_quality(no_docs).count() == 0


def test_documents_of_shared_lines_are_rejected(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    menu = " ".join(f"menu{k}" for k in range(70))
    rows = [(i, "a", f"{own(i)}\n{menu.upper()}  ") for i in range(6)]
    rows += [(10, "a", f"{menu}\n{own(10)}\n{own(11)}"), (11, "b", f"{own(12)}\n{menu}"), (12, None, menu), (13, "a", f"{menu}\n{menu}\n{own(13)}\n{own(14)}")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = {r.doc_id: r for r in judge_quality(docs, max_documents=7).collect()}
    # eight documents of host a hold the menu: it goes, and what is left decides
    assert {i for i, r in found.items() if r.kept} == {10, 11, 12}
    assert found[0].n_boilerplate_words == 70 and found[13].n_boilerplate_words == 140 and found[11].n_boilerplate_words == 0
    assert all(r.kept for r in judge_quality(docs.where("doc_id <> 13"), max_documents=7).collect())
