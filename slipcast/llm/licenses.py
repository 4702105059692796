"""Licence notices in texts, found with a positional index of rare words.

Each notice is a short template of words. The index files every template under its rarest words,
by the number of documents that hold them, with their places in the template. A text is looked up
only where one of those words stands: the word's place minus its place in the template gives where
the notice would start, and its other words are compared from there. Key phrases of a template must
stand in full; the rest may differ in part, which lowers the score.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that end a word: all of ASCII but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Share of a template's words that must agree in place.
LEAST = 0.6


class Template(NamedTuple):
    label: str
    words: str
    phrase: str  # must stand in full
    base: bool = False


#: Names of licences, which are counted wherever they stand, and typical sentences of licence texts.
TEMPLATES = (
    Template("gpl", "gnu general public license", "gnu general public license", True),
    Template("apache", "apache license", "apache license", True),
    Template("cc-by", "cc by", "cc by", True),
    Template("mit", "mit license", "mit license", True),
    Template("agpl", "gnu affero general public license", "gnu affero general public license"),
    Template("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    Template("mpl", "mozilla public license", "mozilla public license"),
    Template("epl", "eclipse public license", "eclipse public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "distribute this software for any purpose"),
    Template("cc-by", "licensed under a creative commons attribution", "creative commons attribution"),
    Template("apache", "licensed under the apache license version 2 0", "apache license version 2"),
)


def spaced(text: Column) -> Column:
    """The text's words, A-Z lower-cased, each with one space before and after it; one space if there are none."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), SEPARATORS, " ")


def rare_words(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> dict[str, str]:
    """For each template its key phrase's word that the fewest documents hold; counted over all documents."""
    vocabulary = sorted({w for t in templates for w in t.phrase.split()})
    words = spaced(F.col("text"))
    counted = docs.select(words.alias("words")).agg(*[F.count_if(F.contains("words", F.lit(f" {w} "))).alias(w) for w in vocabulary]).first().asDict()
    return {t.words: min(t.phrase.split(), key=lambda w: (counted[w], w)) for t in templates}


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Licence labels of each document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places where a licence name stands), ``first_word``
    and ``last_word`` (the smallest and largest such place, in words from 0), ``base_labels``,
    ``labels`` (with those of licence sentences) and ``score``, the best share of agreeing words
    (0 without a label). One row per input row; a null text has no words. Other columns are ignored.
    """
    rare = rare_words(docs, templates)
    anchors = sorted(set(rare.values()))
    # A piece starts at each rare word, so the words before it are those of the earlier pieces.
    words = docs.select("doc_id", spaced(F.col("text")).alias("words"))
    n_spaces = "(length({0}) - length(replace({0}, ' ', '')))"
    has_anchor = F.col("words").rlike(f" ({'|'.join(anchors)}) ")
    located = words.select(
        "doc_id",
        F.expr(f"cast({n_spaces.format('words')} - 1 as long)").alias("n_words"),
        F.when(has_anchor, F.split(F.trim("words"), " ")).alias("w"),
    )
    postings = F.expr(f"filter(transform(w, (x, i) -> struct(x as word, i as at)), p -> p.word in ({', '.join(repr(a) for a in anchors)}))")
    matches = F.concat(*[_matches(t, rare[t.words]) for t in templates])
    found = located.withColumn("postings", postings).select("doc_id", "n_words", F.coalesce(matches, F.expr("cast(array() as array<struct<label:string,base:boolean,at:int,share:double>>)")).alias("found"))
    base = "filter(found, f -> f.base)"
    return found.select(
        "doc_id",
        "n_words",
        F.expr(f"cast(size({base}) as long)").alias("n_base"),
        F.expr(f"cast(array_min(transform({base}, f -> f.at)) as long)").alias("first_word"),
        F.expr(f"cast(array_max(transform({base}, f -> f.at)) as long)").alias("last_word"),
        F.expr(f"array_join(array_sort(array_distinct(transform({base}, f -> f.label))), ',')").alias("base_labels"),
        F.expr("array_join(array_sort(array_distinct(transform(found, f -> f.label))), ',')").alias("labels"),
        F.expr("coalesce(array_max(transform(found, f -> f.share)), 0D)").alias("score"),
    )


def _matches(t: Template, anchor: str) -> Column:
    """The template's places in the text ``w``, looked up under ``anchor`` in ``postings``."""
    words, phrase = t.words.split(), t.phrase.split()
    place = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
    offset = place + phrase.index(anchor)
    # Every word of the key phrase is compared at its own place; out of range is no match.
    key = " and ".join(f"get(w, p.at - {offset} + {place + i}) <=> '{x}'" for i, x in enumerate(phrase))
    share = " + ".join(f"int(get(w, p.at - {offset} + {i}) <=> '{x}')" for i, x in enumerate(words))
    start = f"greatest(0, p.at - {offset})"
    least = 1.0 if t.base else LEAST
    return F.expr(
        f"filter(transform(filter(postings, p -> p.word = '{anchor}' and {key}), p -> struct('{t.label}' as label, {str(t.base).lower()} as base, {start} as at, "
        f"double({share}) / {len(words)} as share)), f -> f.share >= {least})"
    )
