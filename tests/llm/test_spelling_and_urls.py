"""Spelling variants and address lists against brute force. All words and addresses are made up."""

import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import spelling, url_filter


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_variants_equal_all_pairs_of_words(spark):
    rng = random.Random(6)
    said = []
    for _ in range(12):
        word, n = "".join(rng.choices("abñé", k=rng.randint(7, 13))), 300
        while n >= 2:  # each spelling is about a tenth as common as the one before
            said += [word] * n
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "c" + word[at + 1 :]])
            n //= rng.choice([2, 10, 11])
    said += ["aaaaaaa", "aaaaaaaa"] * 2 + ["x" * 5000, "x" * 5001] * 2 + ["oncelonely", "shorts"]
    rng.shuffle(said)
    texts = [" ".join(said[i : i + 50]).title() + "1" for i in range(0, len(said), 50)]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None), (-2, "")], "doc_id long, text string")

    runs = re.findall("[A-Za-z\u00c0-\u00ff]+", " ".join(t + " " for t in texts))
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in runs]
    words = {w: n for w, n in Counter(lower).items() if len(w) >= 7 and n >= 2}
    expected = {}
    for w, n in words.items():
        near = sorted((-words[x], x) for x in words if one_edit(w, x))
        form = near[0][1] if near and -near[0][0] >= 10 * n else None
        expected[w] = form, n, len(near), words[form] if form else None
    got = {r["word"]: r for r in spelling.spelling_variants(spelling.long_words(docs)).collect()}
    assert {w: (r["form"], r["n"], r["n_near"], r["form_n"]) for w, r in got.items()} == expected
    for w, r in got.items():
        root = w
        while expected[root][0]:
            root = expected[root][0]
        assert r["root"] == root
    assert any(r["form"] and r["root"] != r["form"] for r in got.values())


def test_no_words(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.long_words(none)).count() == 0


RULES = [("allow", "org/"), ("block", "Example.org/es/"), ("block", "example.org/en/1"), ("allow", "a.example.org/"), ("block", "com"),
         ("allow", "com/fr/x/"), ("block", "com/fr/x"), ("allow", "net/"), ("block", "net/"), ("allow", "net/")]


def decided(host, path):
    fitting = []
    for verdict, rule in RULES:
        rule_host, slash, rest = rule.partition("/")
        rule_host = rule_host.lower()
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rest):
            fitting.append((rule_host.count("."), len(slash + rest), verdict == "block", rule, verdict))
    return max(fitting)[3:] if fitting else (None, "allow")


@pytest.mark.parametrize("url, host, path", [
    (None, "", ""), ("", "", ""), ("example.org/es/", "", ""), ("http://", "", ""),
    ("http://WWW.Example.ORG/es/a?b=/#c", "www.example.org", "/es/a"), ("x://example.org?a/b", "example.org", ""),
    ("http://a.org/b://c", "a.org", "/b://c"), ("http://a.org#/?x", "a.org", ""),
])
def test_addresses_are_split(url, host, path):
    assert url_filter.parts(url) == (host, path)


def test_the_longest_entry_decides(spark):
    hosts = ["org", "example.org", "a.example.org", "b.a.example.org", "myexample.org", "com", "x.com", "net", "n.net", "else", "", "org."]
    paths = ["", "/", "/es", "/es/", "/es/1", "/en/1", "/en/12/3", "/en/2", "/fr/x", "/fr/x/", "/fr/xy", "//", "/" + "a/" * 2000]
    pages = [(i, f"http://{host}{path}", "kept") for i, (host, path) in enumerate((h, p) for h in hosts for p in paths)]
    frame = spark.createDataFrame([*pages, (-1, None, "kept")], "page_id long, url string, verdict string")
    judged = frame.select("page_id", url_filter.judge_url(spark, frame["url"], RULES).alias("j")).collect()
    expected = {i: decided(*url_filter.parts(url)) for i, url, _ in [*pages, (-1, None, "")]}
    assert {r["page_id"]: (r["j"]["rule"], r["j"]["verdict"]) for r in judged} == expected
    kept = url_filter.allowed_pages(frame, RULES)
    assert kept.columns == frame.columns
    assert {r["page_id"] for r in kept.collect()} == {i for i, (_, verdict) in expected.items() if verdict == "allow"}
