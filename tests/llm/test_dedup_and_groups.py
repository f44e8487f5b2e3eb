"""Exact and near duplicates against DuckDB, brute force and hand-made rows."""

import re

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightledger.llm.components import components
from flightledger.llm.exact_dedup import EXACT_DUPLICATES_SQL, DigestIndex, exact_dedup, exact_duplicates
from flightledger.llm.jaccard_join import near_duplicate_groups, similar_groups
from flightledger.session import Scratch

DOCS = "doc_id long, text string, digest string"


def brute_force_groups(rows, k=5, similarity=75):
    """Set size and smallest reachable id per document, by comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        runs = [tuple(words[i : i + k]) for i in range(len(words) - k + 1)] or ([tuple(words)] if words else [])
        sets[doc_id] = set(runs)
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {d: (len(sets[d]), root(d)) for d in sets}


def test_exact_duplicates_match_sql(spark, sf_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf_dir}/documents.parquet'")
    assert sorted(map(tuple, exact_duplicates(spark, sf_dir).collect())) == sorted(con.sql(EXACT_DUPLICATES_SQL).fetchall())


def test_exact_dedup_of_odd_rows(spark, scratch):
    rows = [(4, "a \t b", "x"), (2, "a b", None), (3, None, "y"), (5, "", "y"), (6, " ", "y"), (7, "z" * 300_000, "y"), (2, "a b", None)]
    found = exact_dedup(spark.createDataFrame(rows, DOCS), DigestIndex(spark, f"{scratch}/index", 4)).collect()
    got = sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found)
    assert got == [(2, 2, 3, True), (2, 2, 3, True), (3, 3, 2, True), (4, 2, 3, False), (5, 3, 2, False), (6, 6, 1, True), (7, 7, 1, True)]


def test_index_remembers_earlier_loads(spark, scratch):
    first = spark.createDataFrame([(10, "old", ""), (11, "both", "")], DOCS)
    second = spark.createDataFrame([(1, "both", ""), (2, "new", "")], DOCS)
    exact_dedup(first, DigestIndex(spark, f"{scratch}/index", 3)).collect()
    again = DigestIndex(spark, f"{scratch}/index")
    assert again.buckets == 3
    for _ in range(2):  # a repeated run after a failure changes nothing
        got = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup(second, again).collect()}
        assert got == {1: (11, False), 2: (2, True)}
    assert again.read().count() == 3


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], DOCS)
    assert exact_dedup(none, DigestIndex(spark, f"{scratch}/index", 2)).count() == 0
    assert similar_groups(none).count() == 0


def near_copies():
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base)]
    for i in range(0, 60, 6):  # one word differs: five shingles of 56 on either side
        texts.append(" ".join(base[:i] + [f"x{i}"] + base[i + 1 :]))
    for i in range(0, 50, 10):  # two words differ: near the limit
        texts.append(" ".join(base[:i] + [f"y{i}"] + base[i + 1 : i + 7] + [f"z{i}"] + base[i + 8 :]))
    texts += [" ".join(base).upper(), None, "", "  ", "two words", "Two  words", "q " * 50, "q q q q q", " ".join(base[:45])]
    return list(enumerate(texts, start=5))


def test_groups_match_brute_force(spark):
    rows = near_copies()
    found = similar_groups(spark.createDataFrame([(d, t, "clash") for d, t in rows], "doc_id long, text string, n long".replace("n long", "n string")))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force_groups(rows)


def test_groups_of_documents_match_brute_force(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").where("n_chars < 3000").limit(400)
    rows = [(r.doc_id, r.text) for r in docs.dropDuplicates(["doc_id"]).select("doc_id", "text").collect()]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force_groups(rows)


def test_all_documents_are_returned(spark, sf_dir):
    assert near_duplicate_groups(spark, sf_dir).select("doc_id").distinct().count() == spark.read.parquet(f"{sf_dir}/documents.parquet").count()


@pytest.mark.parametrize("direct", [0, 50])
def test_pivot_rounds_and_direct_comparison_agree(spark, monkeypatch, direct):
    monkeypatch.setattr("flightledger.llm.jaccard_join.DIRECT_COMPARISONS", direct)
    rows = near_copies()[:12]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force_groups(rows)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=40))
def test_components_match_a_search(spark, links):
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    want = {}
    for start in sorted(near):
        todo = [start] if start not in want else []
        while todo:
            node = todo.pop()
            if node not in want:
                want[node] = start
                todo += near[node]
    found = components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test"))
    assert {r.node: r.component for r in found.collect()} == want
