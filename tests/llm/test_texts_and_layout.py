"""Packing, sharding, fingerprints and page texts: exact laws, round trips and hand-made rows."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightledger.llm import fingerprints, packing, sharding
from flightledger.llm.arrays import BLANK_SEPARATED, Words
from flightledger.llm.html_text import extract_text, html_to_text

ODD = [(3, None), (1, ""), (8, "same text here"), (2, "same text here"), (9, "wörter und 12 <|endoftext|>"), (7, "long words " * 3000)]


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return packing.default_tokenizer()


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(d, t, 0, "x") for d, t in ODD], "doc_id long, text string, piece int, part string")


def test_pieces_hold_the_tokenizers_ids(spark, odd_docs, tokenizer):
    reference = Tokenizer.from_file(tokenizer)
    marked = [(20, "<|endoftext|>"), (21, "one  <|endoftext|>  two<|endoftext|><|endoftext|>\n\n<|endoftext"), (22, "a <|ENDOFTEXT|> \n <|endoftext|>b ")]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(marked, "doc_id long, text string"))
    rows = packing.token_pieces(docs, tokenizer, keep_ids=True).orderBy("doc_id", "piece").collect()
    for doc_id, text in ODD + marked:
        want = reference.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        mine = [r for r in rows if r.doc_id == doc_id]
        assert [i for r in mine for i in r.ids] == want
        assert [r.start for r in mine] == list(np.cumsum([0] + [r.length for r in mine])[:-1])
        assert all(r.length == packing.SEQUENCE_TOKENS for r in mine[1:])
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in mine)


def test_documents_are_packed_tightly(spark, sf_dir, tokenizer):
    found = packing.packed_sequences(spark, sf_dir, tokenizer).toPandas().sort_values(["sequence_id", "offset"])
    ends = found.offset + found.length
    assert (ends.groupby(found.sequence_id).shift(fill_value=0) == found.offset).all() and ends.max() <= 1024
    assert found.doc_id.nunique() == spark.read.parquet(f"{sf_dir}/documents.parquet").count()
    assert found.sequence_id.nunique() <= 1.01 * found.length.sum() / 1024 + 1


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=200))
def test_packing_law(lengths):
    sequence, offset = packing.pack(np.array(lengths, int), 64)
    taken = sorted((s, o, o + n) for s, o, n in zip(sequence, offset, lengths))
    for (s, _, end), (t, start, _) in zip(taken, taken[1:]):
        assert start == (end if s == t else 0)
    assert all(end <= 64 for _, _, end in taken)
    assert len(set(sequence)) <= 2 * sum(lengths) / 64 + 1


def test_groups_of_pieces_never_share_sequences(spark):
    pieces = spark.range(500).selectExpr("id doc_id", "0 piece", "id % 50 + 1 length", "'kept' note")
    found = packing.pack_pieces(pieces, size=64, group_pieces=60).toPandas()
    assert (found.groupby("sequence_id").length.sum() <= 64).all() and set(found.note) == {"kept"}
    assert packing.pack_pieces(pieces.limit(0)).count() == 0


@pytest.mark.parametrize("copies", [3, 400])
def test_shards_are_even_and_keep_copies_together(spark, copies):
    nodes = spark.range(1000).selectExpr("id * 7 doc_id", f"if(id < {copies}, 'hot', if(id < 700, string(id div 3), null)) link_key", "'x' note")
    found = sharding.balanced_shards(nodes, shards=7).toPandas()
    counts = found.groupby("shard").size()
    assert len(found) == 1000 and len(counts) == 7 and counts.max() - counts.min() <= 1
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard").slot)
    small = found[found.link_key.notna() & (found.link_key != "hot")].groupby("link_key").shard.nunique()
    assert (small > 1).mean() < 0.1
    hot = found[found.link_key == "hot"].groupby("shard").size()
    if copies <= 142:
        assert len(hot) == 1
    else:  # too many for one shard: they gather where there is room
        assert hot.max() > 1.3 * copies / 7


def test_shards_of_documents(spark, sf_dir, odd_docs):
    found = sharding.document_shards(spark, sf_dir).toPandas()
    counts = found.groupby("shard").size()
    assert len(counts) == 24 and counts.max() - counts.min() <= 1
    nodes = odd_docs.selectExpr("doc_id", "text link_key")
    assert sharding.balanced_shards(nodes).count() == len(ODD)
    assert sharding.balanced_shards(nodes.limit(0)).count() == 0


def check_edits(found, rows):
    rows = sorted(((d, t or "") for d, t in rows), reverse=True)
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows)
    for i, (doc_id, text) in enumerate(rows):
        third = len(text) // 3
        edited = text[: len(text) - third] + rows[(i + 1) % len(rows)][1][:third]
        assert by_id[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert by_id[doc_id].n_chars == len(text)
        assert 0 <= by_id[doc_id].near_edited <= 1 and 0 <= by_id[doc_id].near_next <= 1
        if edited == text:
            assert by_id[doc_id].near_edited == 1
    return by_id


def test_fingerprints_of_odd_rows(spark, odd_docs):
    by_id = check_edits(fingerprints.edited_fingerprints(odd_docs).collect(), ODD)
    assert by_id[8].fingerprint == by_id[2].fingerprint != by_id[9].fingerprint
    assert by_id[1].fingerprint == by_id[3].fingerprint
    assert fingerprints.edited_fingerprints(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("listed", [10_000, 3])
def test_fingerprints_hash_the_terms_in_the_band(spark, sf_dir, monkeypatch, listed):
    """As when every term of both versions is looked up, whatever ids look like and however common terms are told."""
    monkeypatch.setattr(fingerprints.Lexicon, "MOST_LISTED", listed)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).orderBy(F.desc("doc_id")).collect()
    texts = [r["text"] for r in docs]
    edited = [t[: len(t) - len(t) // 3] + n[: len(t) // 3] for t, n in zip(texts, texts[1:] + texts[:1])]
    large = [(1 << 62) - k if k % 2 else -(1 << 62) - k for k in range(len(texts))]
    order = sorted(range(len(texts)), key=lambda k: -large[k])
    ids = dict(zip(range(len(texts)), (large[k] for k in order)))
    own = spark.createDataFrame([(ids[k], t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(own).collect()}

    versions = spark.createDataFrame([(k, v, t) for v, all_texts in enumerate((texts, edited)) for k, t in enumerate(all_texts)], "k int, v int, text string")
    versions = versions.withColumn("terms", fingerprints.distinct_terms(F.col("text"))).drop("text").cache()
    held = versions.select("k", "v", F.explode("terms").alias("term"))
    band = held.where("v = 0").groupBy("term").count().where(F.col("count").between(2, 0.05 * len(texts)))
    telling = held.join(band, "term").groupBy("k", "v").agg(F.collect_list("term").alias("telling"))
    plain = versions.join(telling, ["k", "v"], "left").withColumn("terms", F.coalesce("telling", "terms"))
    for r in fingerprints._with_items(plain, "terms", "items").select("k", "v", fingerprints.as_text(F.col("items")).alias("print")).collect():
        assert found[ids[r["k"]]]["edited_fingerprint" if r["v"] else "fingerprint"] == r["print"]


def test_every_telling_term_of_a_long_text_counts(spark):
    terms = [[int(h) for h in np.random.default_rng(5).integers(-(1 << 62), 1 << 62, 4096)] for _ in range(3)]
    terms[1][7] += 1  # one term of 4,096 differs
    terms[2][:2048] = [t + 1 for t in terms[2][:2048]]
    versions = spark.createDataFrame(list(enumerate(terms)), "key long, terms array<long>")
    same, one_off, half_off = (set(r["items"]) for r in fingerprints._with_items(versions, "terms", "items").orderBy("key").collect())
    assert same != one_off and len(same & one_off) > 0.99 * len(same)
    assert 0.1 * len(same) < len(same & half_off) < 0.6 * len(same)


def test_fingerprints_stand_edits(spark, sf_dir):
    found = fingerprints.document_fingerprints(spark, sf_dir).collect()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()
    check_edits(found, [tuple(r) for r in docs])
    edited, following = (np.array([r[c] for r in found]) for c in ("near_edited", "near_next"))
    assert (edited[:, None] > following).mean() + (edited[:, None] == following).mean() / 2 > 0.95


def test_words_match_a_split():
    texts = ["One two  two", "", "two\n", " ünï one "]
    data = [t.encode() for t in texts]
    words = Words(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0] + [len(d) for d in data]), BLANK_SEPARATED)
    names = [w.lower() for t in texts for w in t.split()]
    assert words.doc.tolist() == [0, 0, 0, 2, 3, 3]
    assert len(set(words.hash.tolist())) == len(set(names))
    assert all((words.hash[i] == words.hash[j]) == (names[i] == names[j]) for i in range(6) for j in range(6))


PAGES = {
    "<p>One<p>Two <b>bo</b>ld<br>line": "One\n\nTwo bold\nline",
    "<ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul>end": "- a\n- b\n  3. x\n  4. y\n\nend",
    "<table><tr><th>Name<th>Qty<tr><td>Figs and pears<td>3</table>": "Name            Qty\nFigs and pears  3",
    "a<div hidden>no</div><span style='display:none'>no</span><script>if (a<b) '</p>'</script>b": "ab",
    "<div aria-hidden=true>shown</div><!-- no --><p hidden>no<p>yes": "shown\n\nyes",
    "<pre>a  b\n  c</pre>": "a  b\n  c",
    "1 &lt; 2 &amp;&nbsp;x": "1 < 2 &\xa0x",
    "<head><title>no</title></head><h1>Head</h1>text": "Head\n\ntext",
    "</p></div>stray<td>cell": "straycell",
    "": "",
    "a<svg><title>no</title><defs><text>no</text></defs><text>Axis <tspan>x</tspan></text><text>42</text></svg>b": "a\nAxis x\n42\nb",
    "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></math>": "x=2",
    "<object data=x>instead</object>": "instead",
    "<table><tr><td><p>one<p>two<ul><li>x<li>y</ul><td>side</table>": "one  side\ntwo\n- x\n- y",
    "<table><tr><td><p>one<p>two</table>": "one\n\ntwo",
    "<table><tr><td colspan=2>wide<td>c<tr><td>a<td>b<td>d</table>": "wide  c\na  b  d",
    "<table><tr><td rowspan=2>down<td>b<tr><td>c<tr><td>d<td>e</table>": "down  b\n      c\nd     e",
    "<table><tr><td><pre>if a:\n    b</pre><td>code</table>": "if a:  code\n    b",
    "<div style='visibility:hidden'>no<b style='visibility: visible'>yes<i>too</i></b>no</div>": "yestoo",
    "<table><tr><td>a<td colspan=900000000>b<td rowspan=0>c<tr><td>d</table>": "a  b  c\nd",
}


@pytest.mark.parametrize("html", PAGES)
def test_page_layout(html):
    assert html_to_text(html) == PAGES[html]


def test_deep_and_broken_pages(spark):
    assert html_to_text("<div>" * 50_000 + "deep") == "deep"
    pages = spark.createDataFrame([(1, "u", None, "x"), (2, None, "<p", "x"), (3, "u", "<b>z", "x"), (3, "u", "<b>z", "x")], "page_id long, url string, html string, text string")
    assert [(r.page_id, r.text) for r in extract_text(pages).orderBy("page_id").collect()] == [(1, ""), (2, ""), (3, "z"), (3, "z")]
    assert extract_text(pages.limit(0)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["<p>", "</p>", "<table>", "</table>", "<tr>", "<td>", "<td colspan=2>", "<td rowspan=3>", "</td>", "<ul>", "</ul>", "<li>", "<pre>", "</pre>", "<b hidden>", "</b>", "<dd>", "<br>", "w"]), max_size=30))
def test_any_order_of_tags_is_rendered(tags):
    text = html_to_text("".join(tags))
    assert text.count("w") <= tags.count("w")
    if "<b hidden>" not in tags:
        assert text.count("w") == tags.count("w")
