import re
import time

import numpy as np

from logtide.llm.secret_scan import CONTEXT_CHARS, find_candidates, fit_secret_model, scan_secrets, with_features
from logtide.llm.url_filter import judge_urls, rule_table


def test_longest_rule_decides(spark):
    rules = rule_table(spark, [("block", "net/"), ("allow", "a.net/en/"), ("block", "b.org/x"), ("allow", "B.org/x"), (None, "c/")])
    urls = {
        "http://A.net/en/1?q": "a.net/en/", "http://a.net/e": "net/", "s://w.a.net/en/#": "a.net/en/", "http://net": None,
        "http://xnet/": None, "http://b.org/xyz": "b.org/x", "http://b.org/y/x": None, "no": None, None: None, "": None,
        "://b.org/x": "b.org/x", "http://" + "a." * 300 + "net/" + "b/" * 300: "net/",
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    found = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert [(found[i].rule or "").lower() for i in range(len(urls))] == [r or "" for r in urls.values()]
    assert found[5].verdict == "block" and found[0].verdict == "allow" and found[3].verdict == "allow"
    assert (found[0].host, found[0].path, found[7].host) == ("a.net", "/en/1", "")
    assert judge_urls(pages.where("false"), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.where("false")).collect()} == {"allow"}


def test_verdicts_equal_brute_force(spark):
    random = np.random.default_rng(3)
    pick = lambda parts, most: [str(random.choice(parts)) for _ in range(random.integers(0, most))]
    urls = ["x://" + ".".join(pick(["a", "B", "c"], 4)) + "/".join(["", *pick(["d", "e", ""], 5)]) + str(random.choice(["", "?a/d", "#"])) for _ in range(500)]
    rules = [(str(random.choice(["allow", "block"])), ".".join(pick(["a", "b", "c"], 3) + ["a"]) + "/" + "/".join(pick(["d", "e"], 3))) for _ in range(25)]
    rules = list({rule: (verdict, rule) for verdict, rule in rules}.values())
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rule_table(spark, rules)).collect()}
    for i, url in enumerate(urls):
        host, path = re.match(r"x://([^/?#]*)([^?#]*)", url).groups()
        fits = [(len(r), r, v) for v, r in rules if f".{host.lower()}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
        longest = {(r, v) for size, r, v in fits if size == max(fits)[0]} or {(None, "allow")}
        assert found[i] in longest, url


def test_deep_urls_cost_little_more(spark):
    pages = spark.createDataFrame([(1, "http://" + "a." * 50_000 + "net/" + "b/" * 100_000)], "page_id int, url string")
    started = time.time()
    assert judge_urls(pages, rule_table(spark, [("block", "net/b/")])).first().verdict == "block"
    assert time.time() - started < 10


def test_nothing_to_learn_gives_no_secrets(spark, no_docs, odd_docs):
    labelled = no_docs.selectExpr("text candidate", "text before", "text after", "true is_secret")
    assert scan_secrets(odd_docs, fit_secret_model(labelled)).count() == 0


def test_forest_tells_secrets_from_digests(spark, odd_docs):
    # made-up findings: no string here was ever a credential
    rows = [(f"{i * 7919 % 10**9:09d}ab{i:07d}", cue, " ", cue != "commit ") for i in range(60) for cue in ("password=", "token: ", "commit ")]
    model = fit_secret_model(spark.createDataFrame(rows, "candidate string, before string, after string, is_secret boolean"), trees=10)
    text = "commit 123456789ab1234567 and password=987654321ab7654321, password=987654321ab7654321"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "short1")], "doc_id long, text string")
    assert [(r.doc_id, r.secret) for r in scan_secrets(docs, model).collect()] == [(1, "987654321ab7654321")] * 2
    assert scan_secrets(odd_docs, model).count() == 0


def test_any_value_after_a_secret_cue_is_a_candidate(spark):
    # made-up passwords and keys
    texts = {
        "set password=hunter2, then go": "hunter2", "password=correcthorsebattery": "correcthorsebattery", "PASSWD: P@ssw0rd!2024": "P@ssw0rd!2024",
        '{"api_key": "AbCdEfGhIjKlMnOp"}': "AbCdEfGhIjKlMnOp", "secret = 'two words'": "two words", "token=987654321ab7654321.": "987654321ab7654321",
        "the password is lost": None, "colour: red": None,
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.candidate) for r in find_candidates(docs).collect()}
    assert found == {(i, value) for i, value in enumerate(texts.values()) if value}


def test_candidates_and_their_measures_equal_a_plain_scan(spark):
    random = np.random.default_rng(14)
    pieces = ["abcdef", "Q", "7", "41", "/", "-", "_", " ", ". ", "\n", "\u00e9", "XyZ", "+", "x" * 30]
    texts = ["".join(random.choice(pieces, random.integers(0, 40))) for _ in range(400)]
    wanted = []
    for i, text in enumerate(texts):
        runs = [m for m in re.finditer(r"[A-Za-z0-9+/_-]+", text) if len(m[0]) >= 12 and any(c.isdigit() for c in m[0][:64])]
        edges = [0, *(e for m in runs for e in m.span()), len(text)]
        for k, m in enumerate(runs):
            before, after = text[edges[2 * k] : m.start()][-CONTEXT_CHARS:], text[m.end() : edges[2 * k + 3]][:CONTEXT_CHARS]
            kinds = ["a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "" for c in m[0]]
            changes = sum(a != b and a != "" for a, b in zip(kinds, kinds[1:]))
            measures = (len(m[0]), changes / len(m[0]), kinds.count("0") / len(m[0]), kinds.count("A") / len(m[0]), m[0].count("/"))
            wanted.append((i, m[0], before, after, *(round(float(v), 9) for v in measures)))
    found = with_features(find_candidates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))).collect()
    names = ("f_length", "f_transitions", "f_digits", "f_capitals", "f_slashes")
    assert len(wanted) > 200
    assert sorted((r.doc_id, r.candidate, r.before, r.after, *(round(r[n], 9) for n in names)) for r in found) == sorted(wanted)
