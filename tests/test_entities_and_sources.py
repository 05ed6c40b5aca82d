import collections
import csv
import io
import random

import pytest
import regex
from pyspark.sql import functions as F

import text_rules as ref
from helpers import data_dir, rows_of_spark
from tidewater.plans import text_jobs as tj
from tidewater.plans.inputs import table
from tidewater.sources.manifest import load_specs
from tidewater.sources.tables import Warehouse


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def d(request):
    return data_dir(request.param)


def _gold_redact(text, spans):
    out, current = [], None
    for tok, ws, pos in ref.tokens(text):
        hit = next((s for s in sorted(spans) if s[0] <= pos < s[0] + s[1]), None)
        if tok.isspace() or hit is None:
            out.append(tok + ws)
            current = None
        elif hit[2] == "PERSON":
            if current != hit:
                out.append(ref.PLACEHOLDER["PERSON"])
        elif hit[2] in ref.PLACEHOLDER:
            out.append(ref.PLACEHOLDER[hit[2]])
        else:
            out.append(tok + ws)
        if hit is not None and not tok.isspace():
            current = hit
    return "".join(out)


def test_gold_span_redaction(spark, d):
    spans = collections.defaultdict(list)
    for r in table(spark, d, "entity_spans").collect():
        spans[r.note_id].append((r.start, r.length, r.label))
    texts = {r.note_id: r.text for r in table(spark, d, "notes").collect()}
    want = {n: (None if texts[n] is None else _gold_redact(texts[n], s)) for n, s in spans.items() if n in texts}
    got = {r.note_id: r.redacted_text for r in tj.redact_with_gold_spans(spark, d).collect()}
    assert got == want


def test_dictionary_validation(spark, d):
    entries = [tuple(r) for r in table(spark, d, "entity_dictionary").select("entry_id", "phrase", "label").collect()]
    trim = {e: regex.sub(r"^\s+|\s+$", "", e[1]) for e in entries}
    toks = {e: tuple(t[0] for t in ref.tokens(trim[e])) for e in entries}
    want = set()
    for e in entries:
        eid, phrase, label = e
        if phrase != trim[e]:
            want.add((eid, "padded"))
        if any(o[0] < eid and trim[o] == trim[e] and o[2] == label for o in entries):
            want.add((eid, "repeated"))
        if any(trim[o] == trim[e] and o[2] != label for o in entries):
            want.add((eid, "label_conflict"))
        if any(trim[o].lower() == trim[e].lower() and trim[o] != trim[e] for o in entries):
            want.add((eid, "case_variant"))
        t = toks[e]
        for o in entries:
            u = toks[o]
            if t and len(t) < len(u) and any(u[i:i + len(t)] == t for i in range(len(u) - len(t) + 1)):
                want.add((eid, "contained"))
                break
        if label not in ("PERSON", "ORG", "NORP", "GPE", "LANGUAGE"):
            want.add((eid, "other_label"))
    got = {(r.entry_id, r.problem) for r in tj.dictionary_validation(spark, d).collect()}
    assert got == want


def test_tagger_scores(spark, d):
    dic = ref.build([tuple(r) for r in table(spark, d, "entity_dictionary").select("entry_id", "phrase", "label").collect()])
    gold = {(r.note_id, r.start, r.length, r.label) for r in table(spark, d, "entity_spans").collect()}
    labelled = {g[0] for g in gold}
    texts = {r.note_id: r.text for r in table(spark, d, "notes").collect()}
    pred = [(n, s, ln, lab) for n in labelled if n in texts for s, ln, lab, _ in ref.spans(texts[n], dic)]
    score = collections.defaultdict(lambda: [0, 0, 0])
    for p in pred:
        score[p[3]][0 if p in gold else 1] += 1
    for g in gold:
        if g not in set(pred):
            score[g[3]][2] += 1
    got = {r.label: [r.tp, r.fp, r.fn] for r in tj.tagger_evaluation(spark, d).collect()}
    assert got == dict(score)


def _files(spark, d):
    delims = {r.file_name: r.delimiter for r in load_specs(table(spark, d, "load_manifest")).collect()}
    lines = collections.defaultdict(list)
    for r in table(spark, d, "source_lines").orderBy("line_id").collect():
        lines[r.file_name].append((r.line_id, r.line))
    return delims, lines


def _fields(line, delim):
    return [f if f != "" else None for f in next(csv.reader(io.StringIO(line), delimiter=delim, quotechar='"'))]


def test_streaming_redaction_equals_batch_and_restart_adds_nothing(spark):
    d = data_dir("sf0.01")
    wh = Warehouse.scratch(spark, "stream-test")
    first = rows_of_spark(tj.streaming_note_redaction(spark, d, warehouse=wh))
    batch = rows_of_spark(tj.redacted_notes(table(spark, d, "notes"), table(spark, d, "entity_dictionary")))
    assert first == batch
    assert rows_of_spark(tj.streaming_note_redaction(spark, d, warehouse=wh)) == first
