"""Licences that texts name or quote, recognised sentence by sentence.

A text is cut into sentences, which are brought to one form and mapped to the identifiers of
all known licence sentences that they hold.  Ordered rules then read the sequence of
identifiers: a rule that needs several sentences comes before those that need only some of
them, and takes its sentences out of the sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What may stand between a licence's name and its version: anything but the name of another one.
_GAP = r"\b(?:(?! (?:gnu (?:general|lesser|library|affero)|apache|mozilla|bsd|cc|creative commons)\b).)*?"
_CC = r"\bcreative commons attribution"
# Known sentences: identifier, words that each match holds, and pattern.  The text is lower case
# without punctuation.
SENTENCES = [
    ("spdx", "license", r"\bspdx license identifier \w+"),
    ("apache2", "license", r"\bapache (software )?license (version |ver |v )?v?2( 0)?\b"),
    ("apache2-limits", "license", r"\blimitations under the license\b"),
    ("agpl3", "license", rf"\bgnu affero general public license{_GAP} v?3\b(?! clause)"),
    ("lgpl3", "license", rf"\bgnu lesser general public license{_GAP} v?3\b(?! clause)"),
    ("lgpl21", "license", rf"\bgnu lesser general public license{_GAP} v?2\b(?! clause)"),
    ("lgpl20", "license", rf"\bgnu library general public license{_GAP} v?2\b(?! clause)"),
    ("gpl3", "license", rf"\bgnu general public license{_GAP} v?3\b(?! clause)"),
    ("gpl2", "license", rf"\bgnu general public license{_GAP} v?2\b(?! clause)"),
    ("gpl-any", "license", rf"\bgnu general public license\b(?!{_GAP} v?[23]\b(?! clause))"),
    ("mit-name", "license", r"\bmit license\b"),
    ("mit-grant", "permission", r"\bpermission is hereby granted free of charge to any person obtaining a copy\b"),
    ("mit-notice", "permission", r"\bthis permission notice shall be included in all copies\b"),
    ("isc-grant", "permission", r"\bpermission to use copy modify and or distribute this software\b"),
    ("bsd-name3", "bsd", r"\bbsd 3 clause\b|\b3 clause bsd\b"),
    ("bsd-name2", "bsd", r"\bbsd 2 clause\b|\b2 clause bsd\b"),
    ("bsd-grant", "redistribution", r"\bredistribution and use in source and binary forms\b"),
    ("bsd-source", "redistribution", r"\bredistributions of source code must retain\b"),
    ("bsd-binary", "redistribution", r"\bredistributions in binary form must reproduce\b"),
    ("bsd-endorse", "endorse", r"\bendorse or promote products derived from\b"),
    ("mpl2", "license", rf"\bmozilla public license{_GAP} v?2\b(?! clause)"),
    ("mpl1", "license", rf"\bmozilla public license{_GAP} v?1\b(?! clause)"),
    ("epl2", "license", rf"\beclipse public license{_GAP} v?2\b(?! clause)"),
    ("epl1", "license", rf"\beclipse public license{_GAP} v?1\b(?! clause)"),
    ("cddl1", "license", r"\bcommon development and distribution license\b"),
    ("eupl", "license", r"\beuropean union public license\b"),
    ("artistic2", "license", r"\bartistic license (version |v )?2\b"),
    ("boost", "license", r"\bboost software license\b"),
    ("zlib", "license", r"\bzlib license\b"),
    ("zlib-terms", "source distribution", r"\bthis notice may not be removed or altered from any source distribution\b"),
    ("ofl", "license", r"\bsil open font license\b"),
    ("odbl", "license", r"\bopen database license\b"),
    ("unlicense", "public domain", r"\breleased into the public domain\b"),
    ("cc0", "cc0", r"\bcc0\b"),
    ("cc0", "creative commons", r"\bcreative commons zero\b"),
    ("cc-by-nc-nd", "cc by", r"\bcc by nc nd\b"),
    ("cc-by-nc-sa", "cc by", r"\bcc by nc sa\b"),
    ("cc-by-nc", "cc by", r"\bcc by nc\b(?! (nd|sa)\b)"),
    ("cc-by-nd", "cc by", r"\bcc by nd\b"),
    ("cc-by-sa", "cc by", r"\bcc by sa\b"),
    ("cc-by", "cc by", r"\bcc by\b(?! (nc|nd|sa)\b)"),
    ("cc-by-nc-nd", "creative commons", rf"{_CC} non ?commercial no ?deriv"),
    ("cc-by-nc-sa", "creative commons", rf"{_CC} non ?commercial share ?alike\b"),
    ("cc-by-nc", "creative commons", rf"{_CC} non ?commercial\b(?! (no ?deriv|share))"),
    ("cc-by-nd", "creative commons", rf"{_CC} no ?deriv"),
    ("cc-by-sa", "creative commons", rf"{_CC} share ?alike\b"),
    ("cc-by", "creative commons", rf"{_CC}\b(?! (non ?comm|no ?deriv|share))"),
    ("no-warranty", "as is", r"\bprovided\b.*\bas is\b"),
    ("reserved", "rights reserved", r"\ball rights reserved\b"),
]
# Rules: licence and the sentences it needs, in this order, with others between them allowed.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-name", "mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache2", "apache2-limits"]),
    ("Apache-2.0", ["apache2"]),
    ("MIT", ["mit-name"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-name3"]),
    ("BSD-2-Clause", ["bsd-name2"]),
    ("AGPL-3.0", ["agpl3"]),
    ("LGPL-3.0", ["lgpl3"]),
    ("LGPL-2.1", ["lgpl21"]),
    ("LGPL-2.0", ["lgpl20"]),
    ("GPL-3.0", ["gpl3"]),
    ("GPL-2.0", ["gpl2"]),
    ("GPL", ["gpl-any"]),
    ("MPL-2.0", ["mpl2"]),
    ("MPL-1.1", ["mpl1"]),
    ("EPL-2.0", ["epl2"]),
    ("EPL-1.0", ["epl1"]),
    ("CDDL-1.0", ["cddl1"]),
    ("EUPL", ["eupl"]),
    ("Artistic-2.0", ["artistic2"]),
    ("BSL-1.0", ["boost"]),
    ("Zlib", ["zlib"]),
    ("Zlib", ["zlib-terms"]),
    ("OFL-1.1", ["ofl"]),
    ("ODbL-1.0", ["odbl"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0"]),
    ("CC-BY-NC-ND", ["cc-by-nc-nd"]),
    ("CC-BY-NC-SA", ["cc-by-nc-sa"]),
    ("CC-BY-NC", ["cc-by-nc"]),
    ("CC-BY-ND", ["cc-by-nd"]),
    ("CC-BY-SA", ["cc-by-sa"]),
    ("CC-BY", ["cc-by"]),
    ("proprietary", ["reserved"]),
]
# A machine-readable tag: one name, or several joined by operators in capital letters.
_NAME = r"[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?"
TAG = rf"(?i:spdx-license-identifier):[\s(]*({_NAME}(?:[\s)]+(?:AND|OR|WITH)[\s(]+{_NAME})*+)"
# The words of the known sentences as texts write them.  No known sentence lacks all of these, so a
# text without them needs no further look.
HINTS = "(?i)(?<![a-z0-9])(?:" + "|".join(sorted({
    words.replace("license", "licen[cs]e").replace(" ", r"[^\p{L}\p{N}]+") for _, words, _ in SENTENCES})) + ")"


def sentences(text: Column) -> Column:
    """Sentences in lower case without punctuation; a full stop, but for "v.", or an empty line ends one.

    A tag is a sentence of its own, and the names in it are left to ``_tagged``.
    """
    blocks = F.split(F.lower(F.regexp_replace(text, TAG, "\n\nspdx license identifier given\n\n")), r"(?<=\.)(?<!\b(?:v|ver|vers)\.)\s+|\n\s*\n")
    return F.transform(blocks, lambda s: F.trim(F.regexp_replace(
        F.regexp_replace(s, "licence", "license"), r"[^\p{L}\p{N}]+", " ")))


def _identifiers(sentence: Column) -> Column:
    """Identifiers of all known sentences within one, in order of place."""
    places = F.array(*(F.struct(F.regexp_instr(sentence, F.lit(pattern)).alias("at"), F.lit(name).alias("name"))
                       for name, _, pattern in SENTENCES))
    return F.array_distinct(F.transform(F.array_sort(F.filter(places, lambda p: p["at"] > 0)), lambda p: p["name"]))


def _tagged(text: Column) -> Column:
    """The names in all tags; an exception stays with its licence."""
    tags = F.regexp_extract_all(text, F.lit(TAG), F.lit(1))
    return F.flatten(F.transform(tags, lambda tag: F.transform(
        F.split(tag, r"[\s()]+(?:AND|OR)[\s()]+"), lambda name: F.regexp_replace(name, r"\s+", " "))))


def _most_specific(names: Column) -> Column:
    """``names`` without the plain GPL where a version is named, and without ``proprietary`` beside others.

    Open licences reserve all other rights too.
    """
    return F.filter(names, lambda n: F.when(n == "GPL", ~F.exists(names, lambda other: other.startswith("GPL-")))
                    .otherwise((n != "proprietary") | (F.size(names) == 1)))


def _by_rules(found: Column) -> Column:
    """The licences whose rules hold, in order of rule."""
    def pattern(names: list[str]) -> str:
        return "(?s)" + "(.*?)".join(f" {name} " for name in names)

    def kept(names: list[str]) -> str:
        return " " + " ".join(f"${i}" for i in range(1, len(names))) + " "

    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(pattern(names)).alias("pattern"),
                               F.lit(kept(names)).alias("kept")) for name, names in RULES))

    def read(state: Column, rule: Column) -> Column:
        holds = F.regexp_like(state["left"], rule["pattern"])
        return F.struct(
            F.when(holds, F.regexp_replace(state["left"], rule["pattern"], rule["kept"])).otherwise(state["left"]).alias("left"),
            F.when(holds, F.array_append(state["names"], rule["name"])).otherwise(state["names"]).alias("names"))

    line = F.concat(F.lit(" "), F.array_join(found, "  "), F.lit(" "))
    start = F.struct(line.alias("left"), F.array().cast("array<string>").alias("names"))
    return F.array_distinct(F.aggregate(rules, start, read, lambda s: s["names"]))


def licences(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, licences, sentences)`` for each row whose text holds a known licence sentence.

    ``sentences`` are the identifiers in order of the text; ``licences`` the names that the rules
    and SPDX tags give, which may be none if only general sentences are there.  Null and
    empty texts hold none; repeated rows are returned as often as they come.
    """
    return (docs.select(F.col(id), F.col(text).alias("_text")).where(F.col("_text").rlike(HINTS))
            .select(id, F.flatten(F.transform(sentences(F.col("_text")), _identifiers)).alias("sentences"),
                    _tagged(F.col("_text")).alias("_tags"))
            .where(F.size("sentences") > 0)
            .select(id, _most_specific(F.array_union("_tags", _by_rules(F.col("sentences")))).alias("licences"), "sentences"))
