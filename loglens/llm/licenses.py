"""Licence texts and notices in documents, by canonical digest.

Texts are brought to one form: case, punctuation, titles, copyright statements
and equivalent spellings do not count.  The digests of whole documents and of
their lines are then joined with those of the known licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.license_texts import known_texts

# Spellings that mean the same in a licence; the right one is kept.
EQUIVALENT = {
    "licence": "license",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "acknowledgement": "acknowledgment",
    "copyright owner": "copyright holder",
    "organisation": "organization",
    "favour": "favor",
    "whilst": "while",
    "https": "http",
    # Editions of the GNU licences differ in these.
    "gnu library general": "gnu lesser general",
    "gnu org philosophy": "gnu org licenses",
    "if not write to the free software foundation inc": "if not see http www gnu org licenses",
    "conditions appendix how to": "conditions how to",
    "moe ghoul": "ty coon",
    "released under": "licensed under",
    "distributed under": "licensed under",
    "available under": "licensed under",
}
OPENING = "^(?:(?:this|the) (?:work|software|file|project|program|code|package|document|text|content) is )?licensed under (?:the |an? )?(?:terms of )?(?:the )?"

# Where a licence begins on the line of a copyright statement.
GRANT = (
    r"(?<!\b(?:not|never|longer|formerly|previously|be) )\b(?:licensed|released|distributed|available) under "
    r"|spdx-license-identifier|permission (?:is hereby granted|to use)|redistribution and use|this software is provided"
)
# A "(c)" may also number a clause, as it does in three of the texts.
COPYRIGHT = rf"(?m)^[^\p{{L}}\n(©]*(?:copyright\s*(?:\(c\)|©|[0-9<{{\[])|\(c\)\s(?!you must retain|under patent claims|the licenses granted|representations)|©)(?:(?!{GRANT})[^\n])*+"
# Short licences come with or without a title, such as 'BSD 3-Clause "New" or "Revised" License'.
TITLE = (
    "^(?:(?:the|mit|x11|expat|isc|zlib|libpng|bsd|0bsd|zero|[0-3]|clause|new|or|revised|modified|simplified|license) )++"
    "(?=permission |redistribution |this software is provided )"
)
# The publisher of the GNU licences has moved several times.
ADDRESS = r"\b(?:51 franklin st|59 temple pl|675 mass ave)[a-z0-9 ]{0,60}? usa\b|\bhttp fsf org\b"
# Owners put their own names into these places.
PARTIES = r"(neither the name of|software is provided by|in no event shall) [^\n]{1,200}? (nor the names? of|as is and any express|be liable for)"


def canonical(text: Column) -> Column:
    """The form in which licence texts are compared."""
    plain = F.regexp_replace(F.lower(text), COPYRIGHT, "")
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    for other, kept in EQUIVALENT.items():
        plain = F.replace(plain, F.lit(other), F.lit(kept))
    plain = F.trim(F.regexp_replace(plain, f" ?(?:all rights reserved|{ADDRESS})", ""))
    plain = F.regexp_replace(plain, PARTIES, "$1 $2")
    return F.regexp_replace(F.regexp_replace(plain, TITLE, ""), OPENING, "licensed under ")


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", known: DataFrame | None = None) -> DataFrame:
    """Rows (doc_id, digest, whole_license, licenses), one per distinct id.

    ``digest`` is that of the whole text and ``whole_license`` the licence whose
    text it is, if any.  ``licenses`` lists in order every licence whose text or
    notice is the whole document or one of its lines.  ``known`` has columns
    license and text and replaces the built-in list.  Null texts count as
    empty and match nothing.  Rows that repeat an id are reported together.
    """
    if known is None:
        known = docs.sparkSession.createDataFrame(known_texts(), "license string, text string")
    listed = known.where(F.length(canonical(F.col("text"))) > 0).groupBy(digest(F.col("text")).alias("digest")).agg(F.min("license").alias("license"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    units = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.concat(F.array(text), F.split(text, "\n"))).alias("line", "unit"))
    units = units.select("doc_id", (F.col("line") == 0).alias("whole"), digest(F.col("unit")).alias("digest"))
    return (
        units.join(listed, "digest", "left")
        .groupBy("doc_id")
        .agg(
            F.max(F.when(F.col("whole"), F.col("digest"))).alias("digest"),
            F.max(F.when(F.col("whole"), F.col("license"))).alias("whole_license"),
            F.array_sort(F.collect_set("license")).alias("licenses"),
        )
    )
