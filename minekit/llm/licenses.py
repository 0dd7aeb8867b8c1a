"""Licence notices in texts, found by ordered signature rules.

A text becomes lower-case words (ASCII letters and digits, and all characters beyond
ASCII) joined by one space. Every licence name is combined with every notice form,
which gives a few hundred regular expressions. A rule runs only on texts that
hold its keyword. Where detections overlap, one that lies within another gives way,
unless its form ranks higher.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from minekit.llm.words import slices, text_bytes
from minekit.runtime import read_table

#: Phrases whose every occurrence counts, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Licence label, the keyword that its names share, and its names as a pattern over words.
NAMES = [
    ("0bsd", "0bsd", "0bsd"),
    ("afl-3", "academic", "academic free licen[cs]e(?: v| version)?(?: 3(?: 0)?)?"),
    ("agpl-3", "gpl", "agpl(?: v)?(?: ?3(?: 0)?)?|agplv3"),
    ("agpl-3", "affero", "(?:gnu )?affero general public licen[cs]e"),
    ("apache-1.1", "apache", "apache(?: software)?(?: licen[cs]e)?(?: version)? 1 1"),
    ("apache-2", "apache", "apache(?: software)?(?: licen[cs]e)?(?: v| version)? ?2(?: 0)?"),
    ("artistic-2", "artistic", "artistic(?: licen[cs]e)?(?: version)? 2(?: 0)?"),
    ("bsd-2-clause", "bsd", "(?:simplified bsd|bsd 2 clause|2 clause bsd)"),
    ("bsd-3-clause", "bsd", "(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)"),
    ("bsd-4-clause", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)"),
    ("bsl-1", "boost", "boost software(?: licen[cs]e)?(?: version)?(?: 1(?: 0)?)?"),
    ("cc-by", "creative", "creative commons attribution(?! (?:non|share|no))(?: [1-4] [05])?"),
    ("cc-by", "cc", "cc by(?! (?:nc|nd|sa))(?: [1-4] [05])?"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial(?! (?:share|no))(?: [1-4] [05])?"),
    ("cc-by-nc", "cc", "cc by nc(?! (?:nd|sa))(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", "cc by sa(?: [1-4] [05])?"),
    ("cc0-1", "cc0", "cc0(?: 1 0)?"),
    ("cddl-1", "cddl", "cddl(?: 1 [01])?"),
    ("cddl-1", "common", "common development and distribution licen[cs]e"),
    ("ecl-2", "educational", "educational community licen[cs]e(?: version)? 2(?: 0)?"),
    ("epl-1", "eclipse", "eclipse public licen[cs]e(?: v| version)? ?1(?: 0)?"),
    ("epl-2", "eclipse", "eclipse public licen[cs]e(?: v| version)? ?2(?: 0)?"),
    ("eupl-1.2", "eupl", "eupl(?: v)?(?: 1 2)?"),
    ("gfdl", "documentation", "(?:gnu )?free documentation licen[cs]e"),
    ("gpl-2", "gpl", "(?:gnu )?gpl(?: v| version)? ?2(?: 0)?"),
    ("gpl-2", "general", "(?:gnu )?general public licen[cs]e(?: v| version)? ?2"),
    ("gpl-3", "gpl", "(?:gnu )?gpl(?: v| version)? ?3(?: 0)?"),
    ("gpl-3", "general", "(?:gnu )?general public licen[cs]e(?: v| version)? ?3"),
    ("isc", "isc", "isc"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl(?: v| version)? ?2(?: 1)?"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl(?: v| version)? ?3(?: 0)?"),
    ("lgpl-3", "lesser", "(?:gnu )?lesser general public licen[cs]e"),
    ("mit", "mit", "(?:the )?mit(?: x11)?"),
    ("mpl-1.1", "mozilla", "mozilla public(?: licen[cs]e)?(?: version)? 1 1"),
    ("mpl-2", "mozilla", "mozilla public(?: licen[cs]e)?(?: v| version)? ?2(?: 0)?"),
    ("mpl-2", "mpl", "mpl(?: v)? ?2(?: 0)?"),
    ("ms-pl", "microsoft", "microsoft public"),
    ("odbl-1", "database", "open database licen[cs]e"),
    ("ofl-1.1", "font", "(?:sil )?open font licen[cs]e(?: version)?(?: 1 1)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
]

#: Forms of a notice, strongest first, with the word each one needs and its score.
FORMS = [
    ("identifier", "spdx license identifier (?:{name})(?: only| or later)?", 1.0),
    ("under", "(?:licen[cs]ed|released|distributed|published|available|provided|redistributed) under (?:the )?(?:terms of )?(?:the )?(?:{name})(?: licen[cs]e)?", 0.95),
    ("under", "under (?:the )?(?:terms of )?(?:the )?(?:{name}) licen[cs]e", 0.9),
    ("licen", "licen[cs]e (?:is |type )?(?:{name})", 0.8),
    ("licen", "(?:{name}) licen[cs]e", 0.7),
]
_PHRASE_SCORE = 0.9

_SEPARATE = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def _whole(pattern: str) -> re.Pattern[bytes]:
    return re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode())


_BASE = [(p.encode(), _whole(p), label) for p, label in PHRASES.items()]
RULES = [(rank, needs.encode(), keyword.encode(), _whole(form.format(name=name)), label, score)
         for rank, (needs, form, score) in enumerate(FORMS) for label, keyword, name in NAMES]


#: Every rule and phrase needs one of these.
_ANY = sorted({needs for _, needs, *_ in RULES} | {phrase for phrase, *_ in _BASE})


def detections(joined: bytes) -> list[tuple[int, int, str, float]]:
    """Notices in a text of joined words as (start, end, label, score), after suppression."""
    found = [(m.start(), m.end(), rank, label, score) for rank, needs, keyword, rule, label, score in RULES
             if keyword in joined and needs in joined for m in rule.finditer(joined)]
    found.sort(key=lambda d: (d[0], -d[1], d[2]))
    kept: list[tuple[int, int, int, str, float]] = []
    for one in found:
        around = kept[-1] if kept else None  # of those before, the one that reaches farthest
        if around and one[1] <= around[1] and one[2] >= around[2]:
            continue
        kept.append(one)
        if around and around[1] > one[1]:
            kept[-2:] = [one, around]
    return [(start, end, label, score) for start, end, _, label, score in kept]


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        raw, offsets = text_bytes(part["text"])
        rows = [_scan(raw[a:b].translate(_SEPARATE)) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        kinds = [pa.int64()] * 4 + [pa.list_(pa.string())] * 2 + [pa.float64()]
        columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([part["id"], *columns], names=["id", *_FOUND_NAMES])


_FOUND = "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, all_labels array<string>, score double"
_FOUND_NAMES = [x.split()[0] for x in _FOUND.split(", ")]


def _scan(text: bytes) -> tuple:
    words = text.split()
    joined = b" ".join(words)  # phrases may stand in the text with anything between their words
    if not any(x in joined for x in _ANY):
        return len(words), 0, None, None, [], [], 0.0
    places = [(m.start(), label) for phrase, rule, label in _BASE if phrase in joined for m in rule.finditer(joined)]
    notices = detections(joined)
    base = sorted({label for _, label in places})
    labels = sorted({*base, *(x[2] for x in notices)})
    score = max([_PHRASE_SCORE] * bool(places) + [x[3] for x in notices], default=0.0)
    word = lambda at: joined.count(b" ", 0, at)
    starts = [at for at, _ in places]
    return len(words), len(places), word(min(starts)) if starts else None, word(max(starts)) if starts else None, base, labels, score


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Find licence notices in whole texts; one row for each row of `docs`.

    Returns (id_column, n_words long, n_base long, first_word long, last_word long,
    base_labels array, all_labels array, score double). `n_base` counts the places of
    the fixed phrases, `first_word` and `last_word` are the lowest and highest word at
    which one starts, from 0, null without any. `all_labels` adds what the rules found.
    `score` is that of the strongest notice. Null and blank texts have no words.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[text].cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL(_FOUND)])
    return rows.mapInArrow(_scanned, schema).withColumnRenamed("id", id_column)


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, as comma-joined strings."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    joined = {"base_labels": "array_join(base_labels, ',')", "labels": "array_join(all_labels, ',')"}
    return found.selectExpr("doc_id", "n_words", "n_base", "first_word", "last_word", *[f"{sql} AS {name}" for name, sql in joined.items()], "score")
