"""License detection with ordered signature rules.

Each rule is a pattern over a text's words.  Rules are tried only in texts that
hold a license keyword, and only where the rule's first word stands.  A detection
inside another of the same or a higher priority is suppressed, so "licensed under
the Apache License" counts once.  All of it is column expressions in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.sources.tables import read_table

# Phrases that always count, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

_VERSION = "(?: v(?:ersion)?)?(?: v?[0-9]+)*"

# License names as patterns over lower-case words, each with its label.
NAMES = {
    "gnu general public licen[sc]e": "gpl", "gpl": "gpl", "gnu gpl": "gpl",
    "gnu lesser general public licen[sc]e": "lgpl", "gnu library general public licen[sc]e": "lgpl", "lgpl": "lgpl",
    "gnu affero general public licen[sc]e": "agpl", "agpl": "agpl",
    "gnu free documentation licen[sc]e": "gfdl", "gfdl": "gfdl",
    "apache (?:software )?licen[sc]e": "apache", "apache 2 0": "apache", "mit licen[sc]e": "mit", "expat licen[sc]e": "mit",
    "(?:[0-9] clause|simplified|modified|new|revised) bsd licen[sc]e": "bsd", "bsd licen[sc]e": "bsd",
    "bsd [0-9] clause(?: licen[sc]e)?": "bsd", "isc licen[sc]e": "isc", "zlib licen[sc]e": "zlib",
    "mozilla public licen[sc]e": "mpl", "mpl": "mpl", "eclipse public licen[sc]e": "epl",
    "eclipse distribution licen[sc]e": "edl", "common development and distribution licen[sc]e": "cddl", "cddl": "cddl",
    "common public licen[sc]e": "cpl", "european union public licen[sc]e": "eupl", "eupl": "eupl",
    "artistic licen[sc]e": "artistic", "boost software licen[sc]e": "boost", "python software foundation licen[sc]e": "psf",
    "academic free licen[sc]e": "afl", "open software licen[sc]e": "osl", "microsoft public licen[sc]e": "ms-pl",
    "sil open font licen[sc]e": "ofl", "open font licen[sc]e": "ofl", "php licen[sc]e": "php", "ruby licen[sc]e": "ruby",
    "unlicense": "unlicense", "wtfpl": "wtfpl", "open database licen[sc]e": "odbl", "odbl": "odbl",
    "creative commons zero": "cc0", "cc0": "cc0", "creative commons attribution": "cc-by", "cc by": "cc-by",
    "creative commons attribution share ?alike": "cc-by-sa", "cc by sa": "cc-by-sa",
    "creative commons attribution no ?deriv(?:ative)?s": "cc-by-nd", "cc by nd": "cc-by-nd",
    "creative commons attribution non ?commercial": "cc-by-nc", "cc by nc": "cc-by-nc",
    "server side public licen[sc]e": "sspl", "business source licen[sc]e": "busl",
}

# Names written as one word with their version, such as gplv2 and apache2.
NAMES |= {f"{name}{v}{n}": name for name, versions in {
    "gpl": "123", "lgpl": "23", "agpl": "13", "gfdl": "1", "mpl": "12", "epl": "12", "apache": "12", "eupl": "1", "cddl": "1",
}.items() for n in versions for v in ("v", "")}

# Short names that stand for a license only behind a notice or an identifier's tag.
SHORT_NAMES = {
    "mit": "mit", "expat": "mit", "x11": "mit", "isc": "isc", "zlib": "zlib", "bsd": "bsd", "0bsd": "bsd", "apache": "apache",
    "epl": "epl", "edl": "edl", "cpl": "cpl", "afl": "afl", "osl": "osl", "ofl": "ofl", "ms pl": "ms-pl", "psf": "psf",
    "bsl": "boost", "sspl": "sspl", "busl": "busl",
}

# Identifiers that are common words elsewhere.
IDENTIFIERS = {"artistic": "artistic", "python": "psf", "php": "php", "ruby": "ruby"}
IDENTIFIER_TAG = "spdx license identifier"

# Ways in which a notice grants a license, each followed by a name.
NOTICES = ("licen[sc]ed under", "licen[sc]ed under the terms of", "released under", "distributed under",
           "available under", "provided under", "subject to")

# Whole sentences that stand for a license without naming it.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "this library is free software you can redistribute it and or modify it": "lgpl",
    "this software is provided as is without any express or implied warranty": "zlib",
    "dedicated to the public domain": "public-domain", "all rights reserved": "proprietary",
}
TAG, NAME, NOTICE = 1, 2, 3
LONGEST = 20

# Texts without any of these hold nothing that a rule could match.
_GATE = ("licen[sc]e|eplv?[12]|gpl|gfdl|apache|mpl|cddl|eupl|wtfpl|odbl|cc0|bsd|permission|redistribution|public domain|reserved"
         "|provided|creative|subject|released|distributed|available|free software"
         r"|cc[\x00-\x2F\x3A-\x60\x7B-\x7F]+by")
_OTHER = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _first_words(pattern: str) -> list[str]:
    """The words that a pattern can start with."""
    if pattern.startswith("(?:["):
        return [*"0123456789", "simplified", "modified", "new", "revised"]
    word = pattern.split(" ")[0]
    return [word.replace("[sc]", x) for x in "cs"] if "[sc]" in word else [word]


def signature_rules() -> list[tuple[str, str, int, str]]:
    """First word, pattern, priority and label of all rules: names, notices with names, and whole sentences."""
    rules = [(p, NAME if " " in p else TAG, label) for p, label in NAMES.items()]
    rules += [(f"{notice} (?:the |an? )?{p}", NOTICE, label) for notice in NOTICES
              for p, label in (NAMES | SHORT_NAMES).items()]
    rules += [(f"{IDENTIFIER_TAG} {p}", NOTICE, label) for p, label in (NAMES | SHORT_NAMES | IDENTIFIERS).items()]
    rules += [(p, NOTICE, label) for p, label in SENTENCES.items()]
    return [(first, f"^{p}{_VERSION}(?= |$)", priority, label) for p, priority, label in rules for first in _first_words(p)]


def _rules_by_word() -> Column:
    by_word: dict[str, list[Column]] = {}
    for first, pattern, priority, label in signature_rules():
        by_word.setdefault(first, []).append(F.struct(
            F.lit(pattern).alias("pattern"), F.lit(priority).alias("priority"), F.lit(label).alias("label")))
    return F.create_map(*[x for word, rules in by_word.items() for x in (F.lit(word), F.array(*rules))])


def _unsuppressed(detections: Column) -> Column:
    """Labels and highest priority of the detections that no other of at least their priority contains.

    Sorted by start, then longest first, a detection is contained if an earlier one reaches as far.
    """
    ordered = F.array_sort(F.transform(detections, lambda d: F.struct(
        d["start"].alias("start"), (-d["end"]).alias("minus_end"), (-d["priority"]).alias("minus_priority"),
        d["label"].alias("label"))))

    def step(done: Column, d: Column) -> Column:
        end, priority = -d["minus_end"], -d["minus_priority"]
        reach = F.when(priority == TAG, done["tag"]).when(priority == NAME, done["name"]).otherwise(done["notice"])
        kept = reach < end
        return F.struct(
            F.greatest(done["tag"], end).alias("tag"),
            F.when(priority >= NAME, F.greatest(done["name"], end)).otherwise(done["name"]).alias("name"),
            F.when(priority >= NOTICE, F.greatest(done["notice"], end)).otherwise(done["notice"]).alias("notice"),
            F.when(kept, F.array_union(done["labels"], F.array(d["label"]))).otherwise(done["labels"]).alias("labels"),
            F.when(kept, F.greatest(done["top"], priority)).otherwise(done["top"]).alias("top"))

    start = F.struct(*[F.lit(-1).alias(k) for k in ("tag", "name", "notice")],
                     F.array().cast("array<string>").alias("labels"), F.lit(0).alias("top"))
    return F.aggregate(ordered, start, step, lambda done: F.struct(done["labels"], done["top"]))


def detect_licenses(documents: DataFrame) -> DataFrame:
    """License phrases and labels for every row of ``documents``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z
    lower-cased.  ``n_base`` counts the places of ``PHRASES``, ``first_word`` and
    ``last_word`` are the smallest and largest of them (NULL if none), and
    ``base_labels`` their labels.  ``labels`` adds those of the rules, and
    ``score`` tells how explicit the best detection is, from 0 for none to 1 for a
    notice.  NULL and empty texts have no words and no labels.  Rows are scanned
    one by one, so repeated rows give equal results; columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    texts = documents.select("doc_id", F.translate(F.coalesce("text", F.lit("")), upper, upper.lower()).alias("lowered"))
    spaced = F.trim(F.regexp_replace("lowered", _OTHER, " "))
    gated = texts.select(
        "doc_id", F.regexp_count("lowered", F.lit(_OTHER.replace("[", "[^", 1))).cast("long").alias("n_words"),
        F.when(F.col("lowered").rlike(_GATE), F.split(spaced, " ")).otherwise(F.array().cast("array<string>")).alias("words"))

    by_word = _rules_by_word()
    starts = sorted({first for first, *_ in signature_rules()} | {p.split(" ")[0] for p in PHRASES})
    anchors = F.filter(F.transform("words", lambda w, i: F.when(w.isin(starts), i)), lambda i: i.isNotNull())
    placed = gated.withColumn("places", F.transform(anchors, lambda i: F.struct(
        i.alias("start"), F.array_join(F.slice("words", i + 1, LONGEST), " ").alias("snippet"))))

    def label_of(place: Column) -> Column:
        label = F.lit(None).cast("string")
        for phrase, name in PHRASES.items():
            label = F.when(F.concat(place["snippet"], F.lit(" ")).startswith(phrase + " "), name).otherwise(label)
        return F.struct(place["start"].alias("start"), label.alias("label"))

    def tried(place: Column) -> Column:
        rules = F.coalesce(F.element_at(by_word, F.substring_index(place["snippet"], " ", 1)),
                           F.array().cast("array<struct<pattern:string,priority:int,label:string>>"))
        found = F.transform(rules, lambda r: F.struct(
            r["priority"].alias("priority"), r["label"].alias("label"),
            F.regexp_substr(place["snippet"], r["pattern"]).alias("match")))
        return F.transform(F.filter(found, lambda f: f["match"].isNotNull()), lambda f: F.struct(
            place["start"].alias("start"), (place["start"] + F.size(F.split(f["match"], " "))).alias("end"),
            f["priority"].alias("priority"), f["label"].alias("label")))

    found = placed.select(
        "doc_id", "n_words", F.filter(F.transform("places", label_of), lambda b: b["label"].isNotNull()).alias("base"),
        _unsuppressed(F.flatten(F.transform("places", tried))).alias("best"))
    base_labels = F.array_distinct(F.transform("base", lambda b: b["label"]))
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda b: b["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform("base", lambda b: b["start"])).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, F.col("best.labels"))), ",").alias("labels"),
        (F.col("best.top") / NOTICE).alias("score"))


def run_license_detection(spark: SparkSession, base: str) -> DataFrame:
    """Licenses named in all ``documents``."""
    return detect_licenses(read_table(spark, base, "documents"))
