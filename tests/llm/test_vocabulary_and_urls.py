"""Source divergence, spelling variants and URL rules against brute force, on made-up rows and the given tables."""

import re
from collections import Counter, defaultdict
from zlib import crc32

import duckdb
import pytest
from pyspark.sql import functions as F

from flightledger.llm import source_divergence, spelling_variants
from flightledger.llm.source_divergence import vocabulary_divergence
from flightledger.llm.spelling_variants import spelling_groups, word_counts
from flightledger.llm.url_filters import PAGE_RULES, RuleList, host_and_path, page_urls

DOCS = "doc_id long, text string, lang string, source string, value string, number long, word string"


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def divergence(rows):
    """All pair and term rows of (text, lang, source) rows, term by term."""
    rows = [tuple(x or "" for x in r) for r in rows]
    documents, groups, langs = Counter(), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))
        groups[lang, source].update(terms)
        langs[lang].update(terms)
        documents.update({(lang, t) for t in terms})
    out = []
    for lang, total in langs.items():
        kept = [t for t in total if documents[lang, t] >= 10]

        def shares(counts):
            words = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (words + 2 * len(kept)) for t in kept}

        p, q = {s: shares(c) for (of, s), c in groups.items() if of == lang}, shares(total)
        apart = lambda a, b: (a - b) ** 2 // (a + b)
        for s in p:
            pairs = sorted((-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in p if o != s)
            terms = sorted((-apart(p[s][t], q[t]), t.encode(), t) for t in kept if groups[lang, s][t] and p[s][t] > q[t])
            for part, ranked in (("pair", pairs), ("term", terms[:10])):
                out += [(lang, s, part, item, -value, i) for i, (value, _, item) in enumerate(ranked, 1)]
    return sorted(out)


def spellings(rows, garble):
    """The expected result for (doc_id, text) rows, from all deletions of all words."""
    counts = Counter()
    for doc_id, text in rows:
        for word in map(lower_ascii, re.findall("[A-Za-z\u00C0-\u00FF]+", text or "")):
            check = crc32(f"{doc_id}:{word}".encode())
            if garble and check % 97 == 0:
                word = word[: check % len(word)] + word[check % len(word) + 1 :]
            counts[word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    alike, near = defaultdict(set), defaultdict(set)
    for w in words:
        for i in range(len(w)):
            alike[w[:i] + "*" + w[i + 1 :]].add(w)
            less = w[:i] + w[i + 1 :]
            if less in words:
                near[w].add(less)
                near[less].add(w)
    for group in alike.values():
        for w in group:
            near[w] |= group - {w}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 2 * n else None
    out = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_given_tables_match_brute_force(spark, folder, request):
    root = request.getfixturevalue(folder)
    rows = duckdb.sql(f"SELECT text, lang, source, doc_id FROM '{root}/documents.parquet'").fetchall()
    assert sorted(map(tuple, source_divergence.source_divergence(spark, root).collect())) == divergence([r[:3] for r in rows])
    assert sorted(map(tuple, spelling_variants.spelling_variants(spark, root).collect())) == spellings([(r[3], r[0]) for r in rows], True)


def odd_documents():
    """Made-up rows: nulls, repeats, a source without terms, ties, a language without kept terms, a very long text."""
    rows = [(i, f"Wort{'abc'[i % 3]} \u00C4hre ähre xx{i}", "de", f"s{i % 4}") for i in range(44)]
    rows += [(50, "12 34", "de", "empty"), (50, "12 34", "de", "empty"), (51, None, "de", None), (52, "lonely words here", None, "s1"), (53, "", None, "s2")]
    rows += [(60, "colour " * 40_000 + "Color " * 3 + "colours " * 9, "en", "s0")]
    return [(*r, "x", 1, "y") for r in rows]


def test_divergence_of_odd_rows(spark, monkeypatch):
    docs, want = spark.createDataFrame(odd_documents(), DOCS), divergence([r[1:4] for r in odd_documents()])
    assert sorted(map(tuple, vocabulary_divergence(docs).collect())) == want
    monkeypatch.setattr(source_divergence, "TILE", 2)
    assert sorted(map(tuple, vocabulary_divergence(docs).collect())) == want
    assert vocabulary_divergence(docs.limit(0)).collect() == []


def test_spellings_of_odd_rows(spark):
    docs, rows = spark.createDataFrame(odd_documents(), DOCS), [r[:2] for r in odd_documents()]
    got = sorted(map(tuple, spelling_groups(docs).collect()))
    assert got == spellings(rows, False)
    assert ("color", "colour", "colour", 3, 1, 40_000) in got
    assert spelling_groups(docs.limit(0)).collect() == []
    assert word_counts(docs.where("text is null")).collect() == []


def test_many_small_boxes_find_the_same_words(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(spelling_variants, "BOX_WORDS", 400)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, spelling_groups(docs).collect())) == spellings(rows, False)


def judged(url, rules):
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups() if url and "://" in url else ("", "")
    host, fits = lower_ascii(host), []
    for rule, verdict in rules:
        rule_host, slash, rest = rule.partition("/")
        if host and f".{host}".endswith("." + rule_host) and path.startswith(slash + rest):
            fits.append((len(rule), len(rule_host), rule, verdict))
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_page_urls_match_brute_force(spark, odd_dir):
    urls = duckdb.sql(f"SELECT page_id, url FROM '{odd_dir}/pages.parquet'").fetchall()
    want = [(i, *judged(u, PAGE_RULES)) for i, u in urls]
    assert sorted(map(tuple, page_urls(spark, odd_dir).collect())) == sorted(want)


def test_url_rules_of_every_shape(spark, scratch, monkeypatch):
    monkeypatch.setattr("flightledger.llm.url_filters.FILE_RULES", 3)
    rules = [("com", "block"), ("b.com/x", "allow"), ("a.b.com/", "block"), ("a.b.com", "allow"), ("b.com/xyz", "allow"), ("org/\u00E4", "block"), ("c.com/q", "allow")]
    urls = [
        "http://com", "http://A.B.Com/xyz", "x://a.b.com?x", "http://b.com/xy#z://d", "http://bb.com/x", "https://x.org/\u00E4b", "http://x.org/a", "http:///x",
        "no address", "", None, "http://b.com/xyz", "http://b.com/xyz", "http://" + "a." * 30_000 + "c.com/q" + "r" * 100_000, "http://a\nb.com/x\ny", "http://.com.",
    ]
    host, path = host_and_path(F.col("url"))
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, rule string").select("*", host.alias("host"), path.alias("path"))
    made = RuleList(spark.createDataFrame([*rules, (None, "block"), ("com", "allow")], "rule string, verdict string"), f"{scratch}/rules")
    assert len(made.files) == 3
    got = made.judge(pages).select("host", "path", "rule", "verdict").collect()
    assert [tuple(r) for r in got] == [judged(u, rules) for u in urls]
    nothing = RuleList(spark.createDataFrame([], "rule string, verdict string"), f"{scratch}/none").judge(pages, "block")
    assert {(r.rule, r.verdict) for r in nothing.collect()} == {(None, "block")}
