"""Named jobs over the notes feed and shared documents: de-duplication, entity
tagging, redaction and reports on the dictionary matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parallel import shuffle_width, spread
from tidewater.functions.text import DEFAULT_PLACEHOLDERS
from tidewater.operators import redaction as red
from tidewater.operators.contacts import redact_contacts
from tidewater.operators.entities import dictionary_problems, redact_with_spans, refreshed_dictionary, score_spans
from tidewater.plans.inputs import table
from tidewater.sources.tables import Warehouse

NOTE_COLUMNS = ["note_id", "person_id", "channel", "lang", "created_at", "received_at", "text"]


def distinct_notes(notes: DataFrame) -> DataFrame:
    """One row per note_id (repeated deliveries carry identical values).

    The shuffle that brings copies together is sized for the CPU-heavy text work
    that follows (adaptive execution would otherwise merge it into a few tasks)."""
    return notes.repartition(shuffle_width(notes), "note_id").dropDuplicates(["note_id"])


def dedupe_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notes feed with repeated deliveries collapsed to one row per note."""
    return distinct_notes(table(spark, tables_dir, "notes")).select(*NOTE_COLUMNS)


def _matches(spark, tables_dir) -> DataFrame:
    """note_id and matches of the notes that hold a dictionary phrase.  Texts are
    searched where they are read; only their matches are shuffled."""
    return red.find_matches(spread(table(spark, tables_dir, "notes").select("note_id", "text")),
                            table(spark, tables_dir, "entity_dictionary"))


def redacted_notes(notes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One redacted row per distinct note."""
    found = red.with_matches(distinct_notes(notes.select("note_id", "person_id", "lang", "created_at", "text")), dictionary)
    return red.redact(found).select("note_id", "person_id", "lang", "created_at", "redacted_text")


def redact_notes(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every note with dictionary entities replaced by class placeholders, written
    to a redacted-notes table (one row per note)."""
    out = redacted_notes(table(spark, tables_dir, "notes"), table(spark, tables_dir, "entity_dictionary"))
    wh = warehouse if warehouse is not None else Warehouse.scratch(spark, "redact-notes")
    wh.save("text", "redacted_notes", out)
    return wh.read("text", "redacted_notes")


def redact_notes_and_contacts(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every note without e-mail addresses, phone numbers and dictionary entities, written
    to a table of notes fit for sharing."""
    notes = table(spark, tables_dir, "notes").withColumn("text", redact_contacts(F.col("text")))
    out = redacted_notes(notes, table(spark, tables_dir, "entity_dictionary")).select("note_id", "lang", "created_at", "redacted_text")
    wh = warehouse if warehouse is not None else Warehouse.scratch(spark, "redact-contacts")
    wh.save("text", "shareable_notes", out)
    return wh.read("text", "shareable_notes")


def dictionary_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entity dictionary rebuilt from its own entries and the labelled notes."""
    return refreshed_dictionary(table(spark, tables_dir, "entity_dictionary"), table(spark, tables_dir, "entity_spans"))


def documents_redaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shared document with dictionary entities redacted."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return red.redact(red.with_matches(docs, table(spark, tables_dir, "entity_dictionary"), "doc_id")).select("doc_id", "redacted_text")


def tag_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of every note: position, text, trailing white space,
    dictionary label and begin/inside flag."""
    notes = distinct_notes(table(spark, tables_dir, "notes").select("note_id", "text"))
    tagged = red.tag(red.with_matches(notes, table(spark, tables_dir, "entity_dictionary")))
    tags = tagged.select("note_id", F.posexplode("tokens").alias("pos", "t"))
    return tags.select("note_id", F.col("pos").cast("int").alias("pos"), "t.text", "t.ws", "t.label", "t.iob")


def entity_mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches and distinct notes per (label, trimmed phrase)."""
    found = _matches(spark, tables_dir).select("note_id", F.explode("matches").alias("m")).select("note_id", "m.label", "m.phrase")
    per_note = found.groupBy("label", "phrase", "note_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_note.groupBy("label", "phrase").agg(F.sum("_n").alias("n_mentions"), F.count(F.lit(1)).alias("n_notes"))


def approx_top_entities(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most mentioned dictionary phrases.  Counts are exact: grouping by
    phrase combines partially before the shuffle, so it costs one row per phrase
    and task however large the feed."""
    found = _matches(spark, tables_dir).select(F.explode("matches").alias("m")).select("m.label", "m.phrase")
    counts = found.groupBy("label", "phrase").agg(F.count(F.lit(1)).cast("double").alias("est_mentions"))
    return counts.orderBy(F.desc("est_mentions"), "label", "phrase").limit(k)


def _with_note_matches(spark, tables_dir, *columns) -> DataFrame:
    """One row per distinct note with the given columns and its matches (NULL if none)."""
    notes = table(spark, tables_dir, "notes").select("note_id", *columns).dropDuplicates(["note_id"])
    return notes.join(_matches(spark, tables_dir), "note_id", "left")


def person_entity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person: notes, and dictionary matches of each redacted class in them.
    Grouping by person combines partially before the shuffle, so a person with a
    large share of the notes does not overload one task."""
    classes = [("PERSON", "n_person"), ("ORG", "n_org"), ("NORP", "n_norp"), ("GPE", "n_gpe"),
               ("LANGUAGE", "n_language")]

    def n_of(label):
        return F.coalesce(F.size(F.filter("matches", lambda m: m["label"] == label)), F.lit(0))

    notes = _with_note_matches(spark, tables_dir, "person_id").where(F.col("person_id").isNotNull())
    per_note = notes.select("person_id", *[F.when(F.col("matches").isNull(), 0).otherwise(n_of(c)).alias(n) for c, n in classes])
    return per_note.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n_notes"), *[F.sum(n).cast("bigint").alias(n) for _, n in classes])


def redaction_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: notes, notes changed by redaction, placeholders per class.

    A note changes exactly if it has a match of a redacted class: the first such match
    begins with a visible character, its placeholder with a blank."""
    def placeholders(label):
        count = F.lit(1) if label == "PERSON" else None
        return F.coalesce(F.aggregate(
            F.filter("matches", lambda m: m["label"] == label), F.lit(0).cast("bigint"),
            lambda total, m: total + (count if count is not None else m["n"])), F.lit(0))

    names = {"PERSON": "n_name", "ORG": "n_org", "NORP": "n_norp", "GPE": "n_gpe", "LANGUAGE": "n_language"}
    per_note = _with_note_matches(spark, tables_dir, "lang").select("lang", *[placeholders(c).alias(n) for c, n in names.items()])
    changed = F.greatest(*names.values()) > 0
    return per_note.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_notes"), F.count(F.when(changed, 1)).alias("n_changed"),
        *[F.sum(n).cast("bigint").alias(n) for n in names.values()])


def redact_with_gold_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes redacted with the labels of the gold entity spans instead of the
    dictionary (for comparing taggers on equal terms)."""
    notes = distinct_notes(table(spark, tables_dir, "notes").select("note_id", "text"))
    spans = table(spark, tables_dir, "entity_spans")
    return redact_with_spans(notes, spans, DEFAULT_PLACEHOLDERS)


def dictionary_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry of the entity dictionary with a problem that changes or blurs
    tagging results."""
    return dictionary_problems(table(spark, tables_dir, "entity_dictionary"))


def tagger_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True positives, false positives and false negatives per label of the
    dictionary tagger against the gold spans."""
    spans = table(spark, tables_dir, "entity_spans")
    labelled = spans.select("note_id").distinct()
    notes = distinct_notes(table(spark, tables_dir, "notes").select("note_id", "text")) \
        .join(labelled, "note_id", "left_semi")
    found = red.mentions(red.with_matches(notes, table(spark, tables_dir, "entity_dictionary")))
    predicted = found.select("note_id", F.explode("mentions").alias("m")) \
        .select("note_id", "m.start", "m.length", "m.label")
    return score_spans(predicted, spans.select("note_id", "start", "length", "label"))


def streaming_note_redaction(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The notes feed redacted as a stream with repeated deliveries dropped; the
    output table after the whole stream (one row per note)."""
    from tidewater.streaming.notes import run_note_redaction

    wh = warehouse if warehouse is not None else Warehouse.scratch(spark, "note-stream")
    return run_note_redaction(spark, f"{tables_dir}/notes.parquet", table(spark, tables_dir, "entity_dictionary"), wh)
