"""Contacts in notes, the refreshed dictionary and the repaired person history."""

import collections
import datetime as dt
import random

import pytest
import regex
from pyspark.sql import functions as F

import text_rules as ref
from helpers import data_dir, rows_of_spark
from load_rules import HIGH, digest
from tidewater.operators.contacts import redact_contacts
from tidewater.operators.history import integrity_problems, repaired
from tidewater.operators.quality import digest_mismatches
from tidewater.plans import history_jobs, text_jobs
from tidewater.plans.inputs import PERSON_COLUMNS, table

ADDRESS = regex.compile(r"[\p{L}\p{M}\p{Nd}._%+-]+@[\p{L}\p{M}\p{Nd}-]+(?:\.[\p{L}\p{M}\p{Nd}-]+)+")
PHONE = regex.compile(r"\+(?: ?[0-9]){7,}")


def plain_contacts(text):
    """Tries every start in turn and takes the longer of the two kinds."""
    out, i = [], 0
    while text is not None and i < len(text):
        found = max(((m.end(), shown) for p, shown in ((ADDRESS, " <Email> "), (PHONE, " <Phone> ")) if (m := p.match(text, i))), default=None)
        if found:
            out.append(found[1])
            i = regex.compile(r"\s*").match(text, found[0]).end()
        else:
            out.append(text[i])
            i += 1
    return None if text is None else "".join(out)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def d(request):
    return data_dir(request.param)


def test_contacts_in_made_up_texts(spark):
    rng = random.Random(1)
    parts = ["a", "é", "7", "+", "@", ".", "-", "_", " ", "\n", "12345678", "x@y.example", "+1 234 567 89", "@b.co", "1"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(3000)] + [None, "", "a" * 200_000, "+1 2345678@b.co", "a@b.co_x@d.ef"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {r.id: r.r for r in rows.select("id", redact_contacts(F.col("text")).alias("r")).collect()}
    assert found == {i: plain_contacts(t) if t is None or len(t) < 1000 else t for i, t in enumerate(texts)}


def test_notes_fit_for_sharing(spark, d):
    entries = ref.build([tuple(r) for r in table(spark, d, "entity_dictionary").select("entry_id", "phrase", "label").collect()])
    texts = {r.note_id: r.text for r in table(spark, d, "notes").collect()}
    found = {r.note_id: r.redacted_text for r in text_jobs.redact_notes_and_contacts(spark, d).collect()}
    assert found == {n: ref.redact(plain_contacts(t), entries) for n, t in texts.items()}
    assert not any(t and (ADDRESS.search(t) or PHONE.search(t)) for t in found.values())


def test_repaired_person_history(spark, d):
    by_id = collections.defaultdict(dict)
    first = lambda v: [(x is not None, x or "") for x in v]
    for r in table(spark, d, "person_history").collect():
        mine, values = by_id[r.id], (r.first_name, r.email, r.gender)
        if r.start_date not in mine or (-r.end_date.toordinal(), first(values)) < mine[r.start_date][0]:
            mine[r.start_date] = ((-r.end_date.toordinal(), first(values)), values)
    want = []
    for key, starts in by_id.items():
        chain = []
        for start, (_, values) in sorted(starts.items()):
            if not chain or chain[-1][1] != values:
                chain.append((start, values))
        for (start, v), after in zip(chain, [*chain[1:], None]):
            end = after[0] - dt.timedelta(days=1) if after else HIGH
            want.append((key, v[0], v[1], digest([key]), digest(v), start.isoformat(), end.isoformat(), str(int(end == HIGH)), v[2]))
    found = history_jobs.person_history_repair(spark, d)
    assert rows_of_spark(found) == sorted(want, key=repr)
    assert integrity_problems(found, "id").count() == 0
    assert digest_mismatches(found, ["id"], PERSON_COLUMNS[1:]).count() == 0
    assert rows_of_spark(repaired(found, ["id"], PERSON_COLUMNS[1:], found.columns)) == rows_of_spark(found)
