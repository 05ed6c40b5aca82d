"""E-mail addresses and phone numbers in free text, which no dictionary can list.

An address is a run of letters, marks, digits and ``. _ % + -``, then ``@``, then two or more
groups of letters, marks, digits and hyphens joined by single dots.  A phone number is
``+`` and at least seven digits, each with at most one blank before it.  Matches are taken
leftmost, then longest, without overlap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import WORD_CLASS

_LOCAL = "[" + WORD_CLASS + "._%+-]"
_GROUP = "[" + WORD_CLASS + "-]+"
# An address starts where its run of characters does, or where the match before it ended;
# without that rule, a long run without an ``@`` would be scanned from each of its characters.
_ADDRESS = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_GROUP}(?:\.{_GROUP})+"
_PHONE = r"\+(?: ?[0-9]){7,}"
CONTACT_PATTERN = rf"(?U)(?:{_ADDRESS}|{_PHONE})\s*"

EMAIL, PHONE = " <Email> ", " <Phone> "


def redact_contacts(text: Column) -> Column:
    """The text with a placeholder for every address and phone number, which also takes
    the white space after it.  Everything else is kept; NULL stays NULL."""
    found = F.concat(F.regexp_extract_all(text, F.lit(CONTACT_PATTERN), 0), F.array(F.lit(None).cast("string")))
    parts = F.arrays_zip(F.split(text, CONTACT_PATTERN, -1).alias("before"), found.alias("contact"))
    shown = F.array_join(F.transform(parts, lambda p: F.concat(
        p["before"], F.when(p["contact"].contains("@"), EMAIL).when(p["contact"].isNotNull(), PHONE).otherwise(""))), "")
    return F.when(text.rlike(CONTACT_PATTERN), shown).otherwise(text)
