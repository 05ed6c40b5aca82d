"""The corpus operators on small made-up rows, compared with plain statements of their rules."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.llm import domain_scoring, embedding_links, language_id, license_scan, ngram_join, packing, quality_rules, queries, segment_sampling, url_filter
from tidewater.llm.textblocks import TextBlock, mix64

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "sa", "po") for b in ("ran", "tes", "vik", "dol", "num", "bar", "sil")]


def prose(seed: int, n: int) -> str:
    """Invented words, for the test only."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 120).split()
    near = [*base[:60], "changed", *base[61:]]
    rows = [
        (1, " ".join(base), "a"), (2, " ".join(near), "a"), (3, " ".join(base), None), (3, " ".join(base), None),
        (4, prose(2, 120), "b"), (5, None, "b"), (6, "", "b"), (7, "  \n\t", "b"), (8, "two words", "b"), (9, "Two WORDS", "b"), (None, prose(3, 80), "b"),
        (10, "\n".join([prose(4, 12)] * 4), "c"), (11, prose(5, 20000), "c"),
    ]
    return spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, key int")


def test_near_duplicates_equal_all_pairs(docs):
    got = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(docs).collect()}
    rows = [(r["doc_id"], re.findall("[^\x20\x09-\x0d]+", (r["text"] or "").lower())) for r in docs.collect()]
    sets = [(i, {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()) for i, w in rows]
    expected = set()
    for i, own in sets:
        linked = [j for j, other in sets if own and 100 * len(own & other) >= 75 * len(own | other) and j is not None]
        expected.add((i, len(own), min(linked, default=i)))
    assert got == expected


def test_near_duplicates_among_thousands_of_short_texts(spark):
    rows = [(i, f"title {i // 2}") for i in range(5000)]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == {(i, 1, i - i % 2) for i in range(5000)}


def test_one_document_of_each_group_stays(docs):
    kept = ngram_join.keep_first_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 10, 11]


def test_quality_ledger_and_ablations(docs):
    entries = quality_rules.ledger(docs)
    by_id = {r["doc_id"]: r for r in entries.collect()}
    assert (by_id[5]["n_words"], by_id[5]["failures"]) == (0, 1)
    assert (by_id[10]["n_dup_lines"], by_id[10]["n_repeat_words"]) == (3, 48)
    assert by_id[4]["failures"] == 0 and by_id[11]["n_words"] == 20000
    alone = {r["rule"]: (r["failed"], r["failed_alone"]) for r in quality_rules.ablations(entries).collect()}
    assert alone["few_words"][0] == 6
    assert quality_rules.keep_passing(docs).columns == docs.columns


def test_packing_keeps_every_byte_and_every_constraint(docs):
    pieces = packing.pack(docs, capacity=2000, per_source=2).toPandas()
    sizes = docs.select(F.sum(F.octet_length("text"))).first()[0]
    assert pieces["length"].sum() == sizes and pieces.groupby("window")["length"].sum().max() <= 2000
    copies = pieces[pieces["doc_id"].isin([1, 3])]
    assert not copies["window"].duplicated().any()
    assert pieces[pieces["doc_id"].isin([5, 6])]["window"].isna().all()


def test_packing_reads_each_text_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def loaded(text):
        read.add(1)
        return text

    rows = spark.createDataFrame([(i, "x" * i, "a") for i in range(6)], "doc_id long, text string, source string")
    assert packing.pack(rows.withColumn("text", loaded("text"))).count() == 6
    assert read.value == 6


def test_near_copies_never_share_a_window(spark, tmp_path):
    words = prose(17, 100).split()
    rows = [(i, " ".join([*words[:50], f"changed{i}", *words[51:]]), f"source {i}") for i in range(6)]
    rows += [(i, prose(i, 100), "other") for i in range(6, 9)] + [(9, None, "other"), (10, " ", "other"), (11, " ", "other")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    window = {r["doc_id"]: r["window"] for r in queries.packed_documents(spark, str(tmp_path)).collect()}
    assert len(window) == 12 and len({window[i] for i in range(6)}) == 6
    assert window[9] is None and window[10] != window[11]


def test_block_decisions_follow_declared_aliases(spark):
    rules = [url_filter.UrlRule("net", "/", "block"), url_filter.UrlRule("good.net", "/en/", "allow")]
    canonical = '<link rel="canonical" href="{}">'
    rows = [
        (1, "http://A.net/x", ""), (2, "http://b.org/1", canonical.format("http://a.net/x")), (3, "http://c.org/?q#f", '<meta http-equiv="refresh" content="0; url=http://b.org/1">'),
        (4, "http://www.good.net/en/1", ""), (5, "http://d.org", canonical.format("//www.good.net/en/1")), (6, None, None), (7, "no scheme", canonical.format("http://a.net/x")), (8, "http://a.net", ""),
    ]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in got} == {
        1: ("net/", "block"), 2: (None, "block"), 3: (None, "block"), 4: ("good.net/en/", "allow"),
        5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"),
    }


def test_license_notices(spark):
    rows = [(1, f"{prose(1, 30)}\nReleased under the MIT License."), (2, "licensed under the\nApache License, version 2.0"), (3, prose(2, 40)), (4, None), (5, "")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"], round(r["dice"], 2)) for r in found} == {(1, "MIT", 1.0), (2, "Apache-2.0", 1.0)}


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(60, 16))
    vectors[20:40] = vectors[0] + rng.normal(size=(20, 16)) * 0.25
    vectors[40:45] = vectors[1]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(60, None), (61, [0.0] * 16), (62, [float("nan")] * 16), (63, [1.0, 2.0]), (64, [])]
    got = {r["vec_id"]: r for r in embedding_links.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block_rows=16).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    assert [got[i]["n_links"] for i in range(60)] == ((unit @ unit.T >= 0.95).sum(1) - 1).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(60, 65))


def test_languages(spark):
    rows = [(i, prose(i, 60), "xx") for i in range(20)] + [(i, prose(i, 60).translate(str.maketrans("aeiou", "uoaie")), "yy") for i in range(20, 40)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(labelled, least=2)
    found = language_id.identify(labelled.unionByName(spark.createDataFrame([(99, None, None), (98, "123", None)], labelled.schema)), model).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {**{r[0]: r[2] for r in rows}, 99: "und", 98: "und"}
    assert language_id.identify(labelled, language_id.train(labelled.where("false"))).where("lang_pred != 'und'").count() == 0


def test_domain_scores_equal_plain_counts(docs):
    target = docs.where("source = 'a' or doc_id = 3").select("doc_id", F.lit(1).alias("text"))
    got = sorted(((r["doc_id"] or 0, r["n_words"], r["target_loss"], r["background_loss"]) for r in domain_scoring.score(docs, target).collect()), key=str)
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(2)).alias("fold")
    rows = [(r["doc_id"] or 0, re.findall("[^\x20\x09-\x0d]+", (r["text"] or "").lower()), r["doc_id"] in (1, 2, 3), r["fold"]) for r in docs.select("*", fold).collect()]

    def counts(of_fold, only_target):
        chosen = [w for _, w, good, f in rows if f != of_fold and (good or not only_target)]
        alone = Counter(w for words in chosen for w in ["", *words] if words)
        return alone, Counter(p for words in chosen for p in zip(["", *words], words, strict=False)), sum(map(len, chosen))

    expected = []
    for key, words, _, own in rows:
        models = [counts(own, True), counts(own, False)]
        smaller, losses = min(m[2] for m in models), []
        for alone, pairs, size in models:
            scale = smaller / max(size, 1)
            loss = 0.0
            for before, word in zip(["", *words], words, strict=False):
                share = (alone[word] * scale + 1) / (size * scale + domain_scoring.VOCABULARY)
                loss -= math.log((pairs[before, word] * scale + 4 * share) / (alone[before] * scale + 4))
            losses.append(loss / len(words) if words else None)
        expected.append((key, len(words), *losses))
    for a, b in zip(got, sorted(expected, key=str), strict=True):
        assert [x is None for x in a] == [x is None for x in b]
        assert [x or 0 for x in a] == pytest.approx([x or 0 for x in b], rel=1e-5)
    assert domain_scoring.score(docs.where("false"), target).count() == 0


def test_domain_scores_spread_a_key_with_much_text(spark, monkeypatch):
    rows = [(None, prose(18, 50)) for _ in range(300)] + [(7, prose(i, 50)) for i in range(300)] + [(i, prose(i, 50)) for i in range(10, 60)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([(7,), (12,)], "doc_id long")
    expected = sorted(domain_scoring.score(texts, target).collect(), key=str)
    dealt, lists = [], domain_scoring._lists
    monkeypatch.setattr(domain_scoring, "_lists", lambda texts, *rest: dealt.append(texts) or lists(texts, *rest))
    monkeypatch.setattr(domain_scoring, "SHARD_BYTES", 8192)
    got = sorted(domain_scoring.score(texts, target).collect(), key=str)
    assert [r["doc_id"] for r in got] == [r["doc_id"] for r in expected]
    for name in ("target_loss", "background_loss"):
        assert sorted(r[name] for r in got) == pytest.approx(sorted(r[name] for r in expected))
    assert dealt[0].groupBy("shard").agg(F.sum(F.octet_length("text")).alias("size")).agg(F.max("size")).first()[0] < 4 * 8192


def test_sampled_segmentations_are_distinct_and_decode(docs):
    vocabulary = segment_sampling.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    block = TextBlock(pa.array([" Grüße an\nalle 漢字 ", " ", " the"]))
    found = list(segment_sampling.sample_block(vocabulary, block, mix64(np.arange(3, dtype=np.uint64)), 3))
    assert {segment_sampling.decode(vocabulary, ids) for row, _, ids, _, _ in found if row == 0} == {"Grüße an\nalle 漢字 "}
    assert len({tuple(ids) for row, _, ids, _, _ in found if row == 0}) == 3
    encoded = segment_sampling.sample_segmentations(docs, vocabulary)
    restored = segment_sampling.decode_segmentations(encoded, vocabulary).select("doc_id", "text")
    assert restored.exceptAll(docs.select("doc_id", "text").unionAll(docs.select("doc_id", "text"))).count() == 0


def test_an_address_in_the_query_of_a_relative_link_is_not_its_target(spark):
    """Made-up pages: only the second one is really moved to a blocked host."""
    rows = [(1, "http://x.com/a", '<link rel="canonical" href="/login?next=http://bad.net/x">'),
            (2, "http://y.com/a", '<link rel="canonical" href="http://bad.net/x">')]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = url_filter.judge_urls(pages, [url_filter.UrlRule("net", "/", "block")]).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "allow", 2: "block"}
