"""Dictionary entity tagging and redaction of text columns.

Matching rules.  Text is split into tokens (see :mod:`tidewater.functions.text`).
Dictionary phrases are trimmed and tokenised the same way; a phrase matches a run
of equal tokens, case-sensitively, whatever white space lies between them.  Over
all labels, matches are chosen leftmost first, then longest, without overlap; a
phrase listed with several labels takes the label of its smallest ``entry_id``.
The tagger finds only listed phrases: it does no statistical recognition.

How it runs, for a dictionary of any size:

1. the first token of every phrase, and every whole phrase, set one bit each in a
   bitmap that is sized by the dictionary (:func:`phrase_bitmap`);
2. a token whose bit is set starts a candidate for each phrase length whose token
   sequence has its bit set as well; almost all text is ruled out here, where it is
   read;
3. the candidates join the phrases on the exact token sequence (Spark broadcasts a
   small dictionary and shuffles a large one);
4. one fold per text picks the matches from left to right.

Texts are dealt by their key once, before step 2, so the matches return to them
without moving them again.  No phrase passes through the driver, only the bitmap.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parallel import shuffle_width
from tidewater.functions.text import DEFAULT_PLACEHOLDERS, TOKEN_PATTERN

# Trimming as Java's Unicode-aware \s.
TRIM_PATTERN = r"(?U)^\s+|\s+$"
#: Bits of the bitmap for each phrase, and the most 64-bit words it may take (8 MB).
BITS_PER_PHRASE, MOST_WORDS = 64, 1 << 20
MATCH = "array<struct<pos:int,n:int,label:string,phrase:string>>"


def trimmed(col: Column) -> Column:
    return F.regexp_replace(col, TRIM_PATTERN, "")


def token_texts(col: Column) -> Column:
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 1)


def token_spaces(col: Column) -> Column:
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 2)


def _whole_tokens(col: Column) -> Column:
    """Each token with the white space after it."""
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def _computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is evaluated once per row, however often it is used
    (a projected expression would be copied to every place that uses it)."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def phrase_keys(dictionary: DataFrame) -> DataFrame:
    """One row per distinct token sequence: ``key`` (its tokens joined by blanks),
    ``first`` token, ``n`` tokens, and the ``label`` and trimmed ``phrase`` of its
    smallest ``entry_id``."""
    toks = dictionary.select("entry_id", "label", trimmed(F.col("phrase")).alias("phrase")) \
        .withColumn("tokens", token_texts(F.col("phrase"))).where(F.size("tokens") > 0)
    return (toks.groupBy(F.array_join("tokens", " ").alias("key"))
            .agg(F.min(F.struct("entry_id", "label", "phrase", "tokens")).alias("e"))
            .select("key", F.get("e.tokens", F.lit(0)).alias("first"), F.size("e.tokens").alias("n"), "e.label", "e.phrase"))


def _hash(kind: str, value: Column) -> Column:
    return F.xxhash64(F.lit(kind), value)


def phrase_bitmap(keys: DataFrame) -> Column:
    """``struct<words, lengths>``: a bitmap of the first tokens and whole token
    sequences of ``keys`` as 64-bit words, and the phrase lengths that occur.

    The value is a scalar subquery: it is computed once per query and sent to every
    task.  A larger dictionary gets a larger bitmap, up to ``MOST_WORDS``; beyond that
    more candidates reach the join, and the matches stay the same."""
    size = keys.agg(F.least(F.lit(MOST_WORDS), F.floor(F.count("*") * BITS_PER_PHRASE / 64) + 64).alias("w"),
                    F.sort_array(F.collect_set("n")).alias("lengths"))
    bits = keys.select(F.explode(F.array(_hash("first", F.col("first")), _hash("whole", F.col("key")))).alias("h"))
    bit = F.pmod("h", size.select(F.col("w") * 64).scalar())
    bits = bits.select(bit.alias("b")).select(F.shiftright("b", 6).alias("at"), F.expr("shiftleft(1L, cast(b & 63 as int))").alias("word"))
    none = size.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("w") - 1)).alias("at"), F.lit(0).cast("bigint").alias("word"))
    words = bits.unionByName(none).groupBy("at").agg(F.bit_or("word").alias("word"))
    words = words.agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]).alias("words"))
    return words.select(F.struct("words", size.select("lengths").scalar().alias("lengths")).alias("v")).scalar()


def _may_be(bitmap: Column, kind: str, value: Column) -> Column:
    bit = F.pmod(_hash(kind, value), F.size(bitmap["words"]).cast("bigint") * 64)
    return F.getbit(F.get(bitmap["words"], F.shiftright(bit, 6).cast("int")), bit.bitwiseAND(63).cast("int")) == 1


def find_matches(texts: DataFrame, dictionary: DataFrame, key: str = "note_id", text: str = "text") -> DataFrame:
    """``key`` and ``matches`` of every text that holds a dictionary phrase.

    Texts themselves are not moved.  Equal texts with one key count as one text.
    ``matches`` is ordered and free of overlaps; each has the position of its first token
    (``pos``, from 0), the number of its tokens (``n``), its ``label`` and ``phrase``."""
    keys = phrase_keys(dictionary)
    bitmap = phrase_bitmap(keys)
    words = texts.select(F.col(key).alias("_id"), token_texts(F.col(text)).alias("_w"))
    # The outer form keeps Spark from adding a filter that tokenises every text twice.
    starts = words.select("_id", "_w", F.posexplode_outer("_w").alias("pos", "first"))
    starts = starts.where(F.col("first").isNotNull() & _may_be(bitmap, "first", F.col("first")))
    found = starts.select("_id", "_w", "pos", F.explode(bitmap["lengths"]).alias("n")).where(F.col("pos") + F.col("n") <= F.size("_w"))
    found = found.select("_id", "pos", "n", F.array_join(F.slice("_w", F.col("pos") + 1, F.col("n")), " ").alias("key"))
    found = found.where(_may_be(bitmap, "whole", F.col("key")))
    found = found.join(keys.select("key", "label", "phrase"), "key")
    ordered = found.groupBy("_id").agg(F.sort_array(F.collect_list(
        F.struct("pos", (-F.col("n")).alias("longest"), "n", "label", "phrase"))).alias("c"))
    chosen = F.aggregate(
        "c",
        F.struct(F.lit(0).alias("free"), F.array().cast(MATCH).alias("taken")),
        lambda s, c: F.when(c["pos"] >= s["free"], F.struct(
            (c["pos"] + c["n"]).alias("free"),
            F.concat(s["taken"], F.array(F.struct(c["pos"], c["n"], c["label"], c["phrase"]))).alias("taken"))).otherwise(s),
    )["taken"]
    return ordered.select(F.col("_id").alias(key), chosen.alias("matches"))


def with_matches(texts: DataFrame, dictionary: DataFrame, key: str = "note_id", text: str = "text") -> DataFrame:
    """``texts`` with the column ``matches`` of :func:`find_matches` (empty where no
    phrase occurs).  ``key`` must be unique; texts with a NULL key are left out."""
    # Said for both sides of the join, so that they share one exchange of the texts.
    dealt = texts.where(F.col(key).isNotNull()).repartition(shuffle_width(texts), key)
    joined = dealt.join(find_matches(dealt, dictionary, key, text), key, "left")
    return joined.withColumn("matches", F.coalesce("matches", F.array().cast(MATCH)))


def _pieces(matches: Column, size: Column) -> Column:
    """The token ranges of a text in order: for each match the range before it
    (``gap``, ``pos``) and its own (``pos``, ``n``), and at last the range after all."""
    end = F.array(F.struct(size.alias("pos"), F.lit(0).alias("n"), F.lit(None).cast("string").alias("label"),
                           F.lit(None).cast("string").alias("phrase")))
    gaps = F.concat(F.array(F.lit(0)), F.transform(matches, lambda m: m["pos"] + m["n"]))
    return F.arrays_zip(gaps.alias("gap"), F.concat(matches, end).alias("m"))


def placeholder(label: Column, n_tokens: Column, placeholders: Mapping[str, str]) -> Column:
    """Replacement of an entity: one placeholder for a PERSON, one per token for
    other redacted classes, NULL for entities that stay."""
    out = F.when(label == "PERSON", F.lit(placeholders["PERSON"])) if "PERSON" in placeholders else F.when(F.lit(False), "")
    for other, shown in placeholders.items():
        if other != "PERSON":
            out = out.when(label == other, F.repeat(F.lit(shown), n_tokens))
    return out


def redact(matched: DataFrame, name: str = "redacted_text", text: str = "text",
           placeholders: Mapping[str, str] = DEFAULT_PLACEHOLDERS) -> DataFrame:
    """Add the redacted text: a PERSON match becomes one placeholder; ORG, NORP, GPE and
    LANGUAGE matches become one placeholder per token, dropping the tokens' white
    space; everything else is kept exactly.  NULL stays NULL."""
    tokens = _computed(matched, "_t", F.when(F.size("matches") > 0, _whole_tokens(F.col(text))))

    def shown(p: Column) -> Column:
        own = F.array_join(F.slice("_t", p["m"]["pos"] + 1, p["m"]["n"]), "")
        before = F.array_join(F.slice("_t", p["gap"] + 1, p["m"]["pos"] - p["gap"]), "")
        return F.concat(before, F.coalesce(placeholder(p["m"]["label"], p["m"]["n"], placeholders), own))

    redacted = F.array_join(F.transform(_pieces(F.col("matches"), F.size("_t")), shown), "")
    return tokens.withColumn(name, F.when(F.col("_t").isNull(), F.col(text)).otherwise(redacted)).drop("_t")


def tag(matched: DataFrame, name: str = "tokens", text: str = "text") -> DataFrame:
    """Add ``array<struct<text, ws, label, iob>>``: every token with the label of the
    match it lies in (NULL and ``O`` outside matches, ``B`` then ``I`` inside).
    Concatenating text and ws in order gives the text back."""
    pairs = F.arrays_zip(token_texts(F.col(text)).alias("text"), token_spaces(F.col(text)).alias("ws"))
    tokens = _computed(matched, "_t", pairs)

    def labelled(begin: Column, n: Column, label: Column, iob) -> Column:
        return F.transform(F.slice("_t", begin + 1, n), lambda t, i: F.struct(
            t["text"].alias("text"), t["ws"].alias("ws"), label.alias("label"), iob(i).alias("iob")))

    def both(p: Column) -> Column:
        before = labelled(p["gap"], p["m"]["pos"] - p["gap"], F.lit(None).cast("string"), lambda i: F.lit("O"))
        return F.concat(before, labelled(p["m"]["pos"], p["m"]["n"], p["m"]["label"], lambda i: F.when(i == 0, "B").otherwise("I")))

    return tokens.withColumn(name, F.flatten(F.transform(_pieces(F.col("matches"), F.size("_t")), both))).drop("_t")


def mentions(matched: DataFrame, name: str = "mentions", text: str = "text") -> DataFrame:
    """Add ``array<struct<label, phrase, start, length, n_tokens>>`` of the matches, with
    0-based character offsets; ``length`` runs from the first character of the first
    token to the last character of the last token."""
    tokens = _computed(matched, "_t", F.when(F.size("matches") > 0, _whole_tokens(F.col(text))))

    def chars(begin: Column, n: Column) -> Column:
        return F.array_join(F.slice("_t", begin + 1, n), "")

    kind = "array<struct<label:string,phrase:string,start:int,length:int,n_tokens:int>>"
    found = F.aggregate(
        "matches",
        F.struct(F.lit(0).alias("token"), F.lit(0).alias("char"), F.array().cast(kind).alias("found")),
        lambda s, m: F.transform(
            F.array(F.struct((s["char"] + F.length(chars(s["token"], m["pos"] - s["token"]))).alias("start"), chars(m["pos"], m["n"]).alias("own"))),
            lambda x: F.struct(
                (m["pos"] + m["n"]).alias("token"), (x["start"] + F.length(x["own"])).alias("char"),
                F.concat(s["found"], F.array(F.struct(
                    m["label"], m["phrase"], x["start"], F.length(F.regexp_replace(x["own"], r"(?U)\s+$", "")).alias("length"),
                    m["n"].alias("n_tokens")))).alias("found")))[0],
    )["found"]
    return tokens.withColumn(name, F.coalesce(F.when(F.size("matches") > 0, found), F.array().cast(kind))).drop("_t")
