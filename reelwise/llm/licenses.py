"""Finds license names and notices in texts with ordered signature rules.

A rule is a regular expression with a label, a rank and a keyword. Only rules
whose keyword a text holds are tried on it. Where detections meet, one that lies
inside another goes, as "Apache License" does inside "Apache License, Version 2.0";
of two that cover the same or overlap in part, the better ranked stays. All of it
is done by Spark's own functions, row by row, without a shuffle.

Expressions are written in words: a space stands for anything between two words,
and they begin and end with a word. Upper and lower case A to Z are the same.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm import texts

_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Phrases that are always reported, whatever the other rules say.
BASE = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# What a detection is worth by the rank of its rule: machine-readable tag, name with a version, full name, abbreviation.
WORTH = (1.0, 0.95, 0.85, 0.6)

# (label, keyword, full name, abbreviation or nothing, versions); a keyword is one word, as a line may end behind it
FAMILIES = [
    ("gpl", "general", "gnu general public licen[cs]e|gnu public licen[cs]e", "gpl|gnu gpl", "1.0 2.0 3.0"),
    ("lgpl", "general", "gnu (lesser|library) general public licen[cs]e", "lgpl|gnu lgpl", "2.0 2.1 3.0"),
    ("agpl", "affero", "(gnu )?affero general public licen[cs]e", "agpl|gnu agpl", "1.0 3.0"),
    ("gfdl", "documentation", "gnu free documentation licen[cs]e", "gfdl|gnu fdl", "1.1 1.2 1.3"),
    ("apache", "apache", "apache (software )?licen[cs]e", "apache|asl", "1.0 1.1 2.0"),
    ("mpl", "mozilla", "mozilla public licen[cs]e", "mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse", "eclipse public licen[cs]e", "epl", "1.0 2.0"),
    ("edl", "eclipse", "eclipse distribution licen[cs]e", "edl", "1.0"),
    ("cddl", "distribution", "common development and distribution licen[cs]e", "cddl", "1.0 1.1"),
    ("cpl", "common", "common public licen[cs]e", "cpl", "1.0"),
    ("cpal", "attribution", "common public attribution licen[cs]e", "cpal", "1.0"),
    ("ipl", "ibm", "ibm public licen[cs]e", "", "1.0"),
    ("eupl", "european", "european union public licen[cs]e", "eupl", "1.0 1.1 1.2"),
    ("artistic", "artistic", "(perl )?artistic licen[cs]e", "", "1.0 2.0"),
    ("afl", "academic", "academic free licen[cs]e", "afl", "1.1 1.2 2.0 2.1 3.0"),
    ("osl", "software", "open software licen[cs]e", "osl", "1.0 2.0 2.1 3.0"),
    ("ofl", "font", "(sil )?open font licen[cs]e", "ofl|sil ofl", "1.0 1.1"),
    ("bsl", "boost", "boost software licen[cs]e", "", "1.0"),
    ("busl", "business", "business source licen[cs]e", "busl", "1.1"),
    ("sspl", "server", "server side public licen[cs]e", "sspl", "1.0"),
    ("elastic", "elastic", "elastic licen[cs]e", "", "1.0 2.0"),
    ("ms-pl", "microsoft", "microsoft public licen[cs]e", "ms pl", ""),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[cs]e", "ms rl", ""),
    ("apsl", "apple", "apple public source licen[cs]e", "apsl", "1.0 1.1 1.2 2.0"),
    ("npl", "netscape", "netscape public licen[cs]e", "npl", "1.0 1.1"),
    ("qpl", "public", "q public licen[cs]e", "qpl", "1.0"),
    ("spl", "sun", "sun public licen[cs]e", "", "1.0"),
    ("rpl", "reciprocal", "reciprocal public licen[cs]e", "rpl", "1.1 1.5"),
    ("lppl", "latex", "latex project public licen[cs]e", "lppl", "1.0 1.1 1.2 1.3"),
    ("php", "php", "php licen[cs]e", "", "3.0 3.01"),
    ("psf", "python", "python software foundation licen[cs]e|python licen[cs]e", "psf licen[cs]e", "2.0"),
    ("zpl", "zope", "zope public licen[cs]e", "zpl", "1.1 2.0 2.1"),
    ("w3c", "w3c", "w3c software( notice)?( and)?( document)? licen[cs]e", "", ""),
    ("upl", "permissive", "universal permissive licen[cs]e", "", "1.0"),
    ("ecl", "educational", "educational community licen[cs]e", "ecl", "1.0 2.0"),
    ("efl", "eiffel", "eiffel forum licen[cs]e", "", "1.0 2.0"),
    ("cecill", "cecill", "cecill( free software)? licen[cs]e( agreement)?", "cecill", "1.0 2.0 2.1"),
    ("mulan-psl", "mulan", "mulan permissive software licen[cs]e", "mulan psl", "1.0 2.0"),
    ("odbl", "database", "open (data commons )?(open )?database licen[cs]e", "odbl", "1.0"),
    ("odc-by", "commons", "open data commons attribution licen[cs]e", "odc by", "1.0"),
    ("pddl", "commons", "open data commons public domain dedication( and licen[cs]e)?", "pddl", "1.0"),
    ("ogl", "government", "open government licen[cs]e", "", "1.0 2.0 3.0"),
    ("openrail", "rail", "open(rail| rail| responsible ai)( m)? licen[cs]e", "openrail( m)?", ""),
    ("mit", "mit", "mit licen[cs]e|mit expat licen[cs]e", "mit", ""),
    ("x11", "x11", "x11 licen[cs]e|mit x11( licen[cs]e)?", "", ""),
    ("expat", "expat", "expat licen[cs]e", "", ""),
    ("isc", "isc", "isc licen[cs]e|internet systems consortium licen[cs]e", "isc", ""),
    ("bsd", "bsd", "bsd( style)? licen[cs]e|berkeley software distribution licen[cs]e", "bsd", ""),
    ("0bsd", "bsd", "zero clause bsd( licen[cs]e)?|bsd zero clause( licen[cs]e)?", "0bsd", ""),
    ("bsd-2-clause", "bsd", "(bsd (2|two) clause|(2|two) clause bsd|simplified bsd|freebsd)( licen[cs]e)?", "", ""),
    ("bsd-3-clause", "bsd", "(bsd (3|three) clause|(3|three) clause bsd|(new|revised|modified) bsd)( licen[cs]e)?", "", ""),
    ("bsd-4-clause", "bsd", "(bsd (4|four) clause|(4|four) clause bsd|(original|old) bsd)( licen[cs]e)?", "", ""),
    ("zlib", "zlib", "zlib( libpng)? licen[cs]e", "zlib", ""),
    ("libpng", "libpng", "libpng licen[cs]e", "libpng", "2.0"),
    ("unlicense", "unlicense", "the unlicense|unlicense", "", ""),
    ("wtfpl", "fuck", "do what the fuck you want to public licen[cs]e", "wtfpl", "2.0"),
    ("beerware", "beer", "beer ?ware licen[cs]e", "", ""),
    ("ncsa", "ncsa", "(university of illinois )?ncsa( open source)? licen[cs]e", "ncsa", ""),
    ("openssl", "openssl", "openssl licen[cs]e", "openssl", ""),
    ("postgresql", "postgresql", "postgresql licen[cs]e", "postgresql", ""),
    ("ruby", "ruby", "ruby licen[cs]e|ruby s licen[cs]e", "ruby", ""),
    ("vim", "vim", "vim licen[cs]e", "vim", ""),
    ("json", "json", "json licen[cs]e", "json", ""),
    ("curl", "curl", "curl licen[cs]e", "curl", ""),
    ("sleepycat", "sleepycat", "sleepycat( public)? licen[cs]e", "sleepycat", ""),
    ("blueoak", "oak", "blue oak model licen[cs]e", "blueoak", "1.0.0"),
    ("hippocratic", "hippocratic", "hippocratic licen[cs]e", "hippocratic", "1.0 2.1 3.0"),
    ("cc0", "cc0", "cc0( public domain( dedication)?)?|creative commons (zero|cc0)", "", "1.0"),
]

# Creative Commons licenses are put together from conditions: (label, in words, in letters).
CONDITIONS = [
    ("by", "attribution", "by"), ("by-sa", "attribution share ?alike", "by sa"), ("by-nd", "attribution no ?deriv(ative)?s?( works)?", "by nd"),
    ("by-nc", "attribution non ?commercial", "by nc"), ("by-nc-sa", "attribution non ?commercial share ?alike", "by nc sa"),
    ("by-nc-nd", "attribution non ?commercial no ?deriv(ative)?s?( works)?", "by nc nd"),
]
CC_VERSIONS = "1.0 2.0 2.5 3.0 4.0"

# Sentences by which a license is known without its name.
NOTICES = [
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", "neither the names? of [\\s\\S]{1,200}? may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display"),
    ("zlib", "warranty", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("gpl", "redistribute", "redistribute it and or modify it under the terms of the gnu general public licen[cs]e as published by the free software foundation"),
    ("unlicense", "domain", "free and unencumbered software released into the public domain"),
    ("public-domain", "domain", "(released|dedicated|placed|is) (in|into|to) the public domain"),
    ("proprietary", "reserved", "all rights reserved"),
    ("proprietary", "confidential", "proprietary and confidential|confidential and proprietary"),
]


@dataclass(frozen=True)
class Rule:
    """A signature: ``rank`` 0 is the most telling; texts without ``keyword`` can't match."""

    rank: int
    label: str
    keyword: str
    pattern: str


def in_words(phrase: str) -> str:
    """The regular expression for a phrase with a space between words."""
    # An optional space joins two words or parts them.
    body = phrase.replace(" ?", f"{_GAP}*").replace(" ", f"{_GAP}+")
    return f"(?i)(?<!{_WORD})(?:{body})(?!{_WORD})"


def rules() -> list[Rule]:
    """All signature rules, best rank first."""
    found = []

    def add(rank: int, label: str, keyword: str, phrase: str) -> None:
        found.append(Rule(rank, label, keyword, in_words(phrase)))

    families = FAMILIES + [
        (f"cc-{label}", "creative", f"creative commons {words}( licen[cs]e)?", f"cc {letters}", CC_VERSIONS)
        for label, words, letters in CONDITIONS]
    for label, keyword, name, short, versions in families:
        tag = label.replace("-", " ")
        add(0, label, "spdx", f"spdx licen[cs]e identifier {tag}")
        add(2, label, keyword, name)
        if short:
            # Many abbreviations are words of other meanings as well, so a license must be spoken of.
            add(3, label, "licen", f"(licen[cs]ed? (under|by|is)?( the)?( terms of)?( the)? ?)({short})|({short}) licen[cs]ed?")
        for version in versions.split():
            digits = version.replace(".", " ")
            digits = f"v?({digits}|{digits[:-2]}(?![.][0-9]))" if digits.endswith(" 0") else f"v?{digits}"
            add(0, f"{label}-{version}", "spdx", f"spdx licen[cs]e identifier {tag} {version.replace('.', ' ')}( only| or later)?")
            add(1, f"{label}-{version}", keyword, f"({name}) (version )?{digits}( or( any)? later)?( international| unported| generic)?")
            if short:
                add(1, f"{label}-{version}", short.split("|")[0].split()[0].split("(")[0], f"({short}) ?(version )?{digits}")
    for label, keyword, sentence in NOTICES:
        add(1 if len(sentence) > 40 else 2, label, keyword, sentence)
    return sorted(set(found), key=lambda r: (r.rank, r.label, r.pattern))


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each value joined with all before it, in as many passes as the length has binary digits."""
    turns = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))

    def reach(done: Column, turn: Column) -> Column:
        return _with(F.pow(F.lit(2), turn).cast("int"), lambda step: F.transform(
            done, lambda value, i: F.when(i < step, value).otherwise(join(value, F.get(done, i - step)))))

    return F.aggregate(turns, values, reach)


def _places(text: Column, rule: Column) -> Column:
    """Where a rule matches: structs of start, minus end, rank and label; characters count from 0."""
    def found(matches: Column) -> Column:
        steps = F.zip_with(F.split(text, rule["pattern"], -1), matches, lambda before, match: F.length(before) + F.coalesce(F.length(match), F.lit(0)))
        ends = _with(steps, lambda steps: _running(steps, lambda a, b: a + b))
        return F.zip_with(F.slice(ends, F.lit(1), F.size(matches)), matches, lambda end, match: F.struct(
            (end - F.length(match)).alias("start"), (-end).alias("minus_end"), rule["rank"].alias("rank"), rule["label"].alias("label")))

    # Most rules that are tried match nothing; their text needn't be cut then.
    return _with(F.regexp_extract_all(text, rule["pattern"], F.lit(0)), lambda matches: F.when(F.size(matches) > 0, found(matches)))


def _without_inner(found: Column) -> Column:
    """Sorted detections that don't lie inside others: they end after all before them."""
    return _with(_running(F.transform(found, lambda d: -d["minus_end"]), F.greatest), lambda furthest: F.filter(
        found, lambda d, i: (i == 0) | (-d["minus_end"] > F.get(furthest, F.greatest(i - 1, F.lit(0))))))


def _best_ranked(kept: Column) -> Column:
    """Detections that no better ranked neighbour overlaps."""
    def beaten(d: Column, other: Column) -> Column:
        return F.coalesce((other["start"] < -d["minus_end"]) & (d["start"] < -other["minus_end"]) & (other["rank"] < d["rank"]), F.lit(False))

    return F.filter(kept, lambda d, i: ~beaten(d, F.get(kept, i - 1)) & ~beaten(d, F.get(kept, i + 1)))


def detect(docs: DataFrame, signatures: list[Rule] | None = None) -> DataFrame:
    """``docs`` with the column ``licenses``: an array of (start, end, rank, label) in the order of the text.

    Places count characters of ``text``; a null text has none. A column named
    ``licenses`` is replaced.
    """
    signatures = rules() if signatures is None else signatures
    text = F.coalesce("text", F.lit(""))
    by_keyword = {}
    for rule in signatures:
        by_keyword.setdefault(rule.keyword, []).append(asdict(rule))
    table = F.from_json(F.lit(json.dumps(by_keyword)), "map<string, array<struct<rank int, label string, pattern string>>>")
    words = F.array(*map(F.lit, by_keyword)) if by_keyword else F.array().cast("array<string>")
    held = _with(F.translate(text, _UPPER, _LOWER), lambda low: F.filter(words, lambda word: F.contains(low, word)))
    tried = F.flatten(F.transform(held, lambda word: table[word]))
    found = F.array_sort(F.flatten(F.filter(F.transform(tried, lambda rule: _places(text, rule)), lambda places: places.isNotNull())))
    kept = _with(_with(found, _without_inner), _best_ranked)
    return docs.withColumn("licenses", F.transform(kept, lambda d: F.struct(
        d["start"].alias("start"), (-d["minus_end"]).alias("end"), d["rank"].alias("rank"), d["label"].alias("label"))))


def _count_words(text: Column) -> Column:
    """Number of words; gaps at either end leave an empty piece there."""
    return _with(F.split(text, f"{_GAP}+", -1), lambda pieces: F.size(pieces) - (F.get(pieces, F.lit(0)) == "").cast("int") - (
        (F.size(pieces) > 1) & (F.element_at(pieces, -1) == "")).cast("int")).cast("long")


def license_labels(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) for every row.

    ``n_base`` counts the places of the phrases in ``BASE``, ``first_word`` and ``last_word`` tell
    at which words, from 0, the first and the last of them start. ``labels`` has
    what the rules find besides. ``score`` is the worth of the best detection, 0 if
    there is none.
    """
    phrases = F.lit(in_words("|".join(BASE)))
    text = F.coalesce("text", F.lit(""))
    found = detect(docs.select("doc_id", text.alias("text"))).withColumns({
        "n_words": _count_words(F.col("text")), "matches": F.regexp_extract_all("text", phrases, F.lit(0))})
    found = found.withColumn("around", F.when(F.size("matches") > 0, F.split("text", phrases, -1)))
    base = F.array_distinct(F.transform("matches", lambda m: F.create_map(*(F.lit(x) for pair in BASE.items() for x in pair))[
        F.lower(F.regexp_replace(m, f"{_GAP}+", " "))]))
    worth = F.array(*map(F.lit, WORTH))
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("matches").cast("long").alias("n_base"), _count_words(F.get("around", F.lit(0))).alias("first_word"),
        (F.col("n_words") - _count_words(F.element_at("around", -1)) - _count_words(F.get("matches", F.size("matches") - 1))).alias("last_word"),
        F.array_join(F.sort_array("base"), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union("base", F.transform("licenses", lambda d: d["label"]))), ",").alias("labels"),
        F.greatest(F.when(F.size("base") > 0, F.lit(WORTH[2])).otherwise(0.0), F.coalesce(
            F.array_max(F.transform("licenses", lambda d: F.get(worth, d["rank"]))), F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of all documents."""
    return license_labels(texts.read(spark, data_dir, "documents"))
