import collections

import pytest

import text_rules as ref
from helpers import data_dir
from tidewater.operators import redaction as red
from tidewater.plans import text_jobs as tj
from tidewater.plans.inputs import table
from tidewater.sources.tables import session_conf


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setup(request, spark):
    d = data_dir(request.param)
    entries = [tuple(r) for r in table(spark, d, "entity_dictionary").select("entry_id", "phrase", "label").collect()]
    notes = {}
    for r in table(spark, d, "notes").select("note_id", "person_id", "lang", "text").collect():
        notes[r.note_id] = r
    return d, ref.build(entries), notes


def test_worked_examples(spark):
    # Dictionary and sentences made up for the test.
    dictionary = spark.createDataFrame(
        [(1, "Ann Lee", "PERSON"), (2, "Bo", "PERSON"), (3, "Acme Corp", "ORG"), (4, "Canadian", "NORP"),
         (5, "New York", "GPE"), (6, "York", "GPE"), (7, "French", "LANGUAGE"), (8, "Alps", "LOC")],
        "entry_id long, phrase string, label string")
    texts = spark.createDataFrame(
        [(1, "Ann Lee joined Acme Corp."), (2, "a Canadian in New York"), (3, "Bo Ann Lee spoke French"),
         (4, "Bob saw the Alps, b@x.example"), (5, ""), (6, None)], "id int, text string")
    got = {r.id: r.r for r in red.redact(red.with_matches(texts, dictionary, "id"), "r").collect()}
    assert got == {
        1: " <Name> joined  <Orginazation>  <Orginazation> .",
        2: "a  <Nationalities> in  <Location>  <Location> ",
        3: " <Name>  <Name> spoke  <LANGUAGE> ",
        4: "Bob saw the Alps, b@x.example",
        5: "",
        6: None,
    }


def test_custom_placeholders(spark):
    dictionary = spark.createDataFrame([(1, "Acme Corp", "ORG")], "entry_id long, phrase string, label string")
    ph = dict(red.DEFAULT_PLACEHOLDERS, ORG=" <Organization> ")
    texts = spark.createDataFrame([(1, "at Acme Corp.")], "note_id int, text string")
    out = red.redact(red.with_matches(texts, dictionary), "r", placeholders=ph).first().r
    assert out == "at  <Organization>  <Organization> ."


def test_redaction_matches_rules(spark, setup):
    d, dic, notes = setup
    got = {r.note_id: r.redacted_text for r in tj.redacted_notes(
        table(spark, d, "notes"), table(spark, d, "entity_dictionary")).collect()}
    want = {k: ref.redact(v.text, dic) for k, v in notes.items()}
    assert got == want


def test_tags_rebuild_text_and_match_rules(spark, setup):
    d, dic, notes = setup
    rows = tj.tag_entities(spark, d).collect()
    by_note = collections.defaultdict(list)
    for r in rows:
        by_note[r.note_id].append((r.pos, r.text, r.ws, r.label, r.iob))
    for nid, v in notes.items():
        toks = [t[1:] for t in sorted(by_note.get(nid, []))]
        assert toks == ref.tags(v.text, dic), nid
        if v.text:
            assert "".join(t[0] + t[1] for t in toks) == v.text


def test_mention_counts_match_rules(spark, setup):
    d, dic, notes = setup
    want = collections.Counter()
    notes_with = collections.defaultdict(set)
    for nid, v in notes.items():
        for _, _, label, phrase in ref.spans(v.text, dic):
            want[(label, phrase)] += 1
            notes_with[(label, phrase)].add(nid)
    got = {(r.label, r.phrase): (r.n_mentions, r.n_notes) for r in tj.entity_mention_counts(spark, d).collect()}
    assert got == {k: (n, len(notes_with[k])) for k, n in want.items()}


def test_top_entities_are_the_largest_counts(spark, setup):
    d, dic, notes = setup
    counts = {(r.label, r.phrase): r.n_mentions for r in tj.entity_mention_counts(spark, d).collect()}
    top = tj.approx_top_entities(spark, d).collect()
    assert len(top) == min(20, len(counts))
    kth = sorted(counts.values(), reverse=True)[len(top) - 1]
    for r in top:
        assert counts[(r.label, r.phrase)] >= kth
        assert r.est_mentions == counts[(r.label, r.phrase)]


def test_profile_and_coverage_match_rules(spark, setup):
    d, dic, notes = setup
    prof = collections.defaultdict(lambda: [0] * 6)
    cov = collections.defaultdict(lambda: [0] * 7)
    classes = ["PERSON", "ORG", "NORP", "GPE", "LANGUAGE"]
    for nid, v in notes.items():
        sp = ref.spans(v.text, dic)
        toks, ms = ref.matches(v.text or "", dic)
        if v.person_id is not None:
            p = prof[v.person_id]
            p[0] += 1
            for _, _, label, _ in sp:
                if label in classes:
                    p[1 + classes.index(label)] += 1
        c = cov[v.lang]
        c[0] += 1
        c[1] += int(v.text is not None and ref.redact(v.text, dic) != v.text)
        for _, n, label, _ in ms:
            if label == "PERSON":
                c[2] += 1
            elif label in classes:
                c[2 + classes.index(label)] += n
    got = {r.person_id: list(r)[1:] for r in tj.person_entity_profile(spark, d).collect()}
    assert got == dict(prof)
    got = {r.lang: list(r)[1:] for r in tj.redaction_coverage_report(spark, d).collect()}
    assert got == dict(cov)


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_matches_do_not_depend_on_the_bitmap_or_the_join(spark, setup, monkeypatch, words):
    """A bitmap with every bit set rules nothing out, and a large dictionary is not broadcast."""
    d, dic, notes = setup
    monkeypatch.setattr(red, "MOST_WORDS", words)
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), \
            session_conf(spark, "spark.sql.adaptive.autoBroadcastJoinThreshold", "-1"):
        found = red.find_matches(table(spark, d, "notes"), table(spark, d, "entity_dictionary")).collect()
    got = {r.note_id: [tuple(m) for m in r.matches] for r in found}
    want = {k: ref.matches(v.text or "", dic)[1] for k, v in notes.items()}
    assert got == {k: m for k, m in want.items() if m}


def test_a_dictionary_without_phrases(spark):
    dictionary = spark.createDataFrame([(1, "  ", "ORG")], "entry_id long, phrase string, label string")
    texts = spark.createDataFrame([(1, "at Acme Corp."), (2, None)], "note_id int, text string")
    for entries in (dictionary, dictionary.where("false")):
        found = red.mentions(red.tag(red.redact(red.with_matches(texts, entries)))).orderBy("note_id").collect()
        assert [r.redacted_text for r in found] == ["at Acme Corp.", None]
        assert [r.mentions for r in found] == [[], []]
        assert [t.text for t in found[0].tokens] == ["at", "Acme", "Corp", "."]
