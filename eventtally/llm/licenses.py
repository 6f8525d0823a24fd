"""Find license notices in texts through an index of the rare words of known notices.

The index holds, for every notice, where its rarest words stand in it. Where a text has several of these words at the
same distances, the notice may start, and the phrases that it must have are checked there. Words between them may
differ, so notices with other names, years or versions are found too.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventtally.llm.tables import unused

#: A word is a run of ASCII letters and digits and of all other characters above ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Most words of a notice that the index holds.
INDEXED_WORDS = 8
#: How many of them a text must have at the right distances, or all if there are fewer.
AGREEING_WORDS = 2


class Notice(NamedTuple):
    """The words of a notice, in lower case and separated by spaces, and phrases in it that must be there."""

    label: str
    words: str
    phrases: tuple[str, ...] = ()


#: Short phrases that are looked for as they are.
PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)

#: Notices of common licenses in their usual wording.
NOTICES = (
    Notice("agpl-3.0", "licensed under the gnu affero general public license version 3", ("affero general public license",)),
    Notice("apache-2.0", "licensed under the apache license version 2 0", ("apache license", "version 2")),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ("source and binary forms",)),
    Notice("bsd", "released under the bsd license", ("bsd license",)),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Notice("cc-by-nc", "creative commons attribution noncommercial 4 0 international license", ("attribution noncommercial",)),
    Notice("cc-by-nd", "licensed under cc by nd 4 0", ("cc by nd",)),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Notice("cc-by-sa", "creative commons attribution sharealike 4 0 international license", ("attribution sharealike",)),
    Notice("cc0", "has waived all copyright and related or neighboring rights to this work", ("waived all copyright",)),
    Notice("epl-2.0", "made available under the terms of the eclipse public license 2 0", ("eclipse public license",)),
    Notice("gfdl", "copy distribute and or modify this document under the terms of the gnu free documentation license", ("free documentation license",)),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", ("general public license version 2",)),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", ("general public license version 3",)),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ("with or without fee",)),
    Notice("lgpl", "under the terms of the gnu lesser general public license", ("lesser general public license",)),
    Notice("mit", "released under the mit license", ("mit license",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ("granted free of charge", "obtaining a copy")),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered",)),
)


def words_of(text: Column) -> Column:
    """The words of a text in order, with A-Z in lower case; none for a null text."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def word_weights(df: DataFrame, text: str, notices: Sequence[Notice]) -> dict[str, float]:
    """Inverse document frequency of every word in ``notices``, from all texts of ``df``: ln((1 + n) / (1 + rows with it)).

    Only counts of the notices' own words reach the Spark driver."""
    known = sorted({word for notice in notices for word in notice.words.split()})
    found = df.select(F.explode(F.array_distinct(F.filter(words_of(F.col(text)), lambda w: w.isin(known)))).alias("word"))
    rows, counts = df.count(), {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}
    return {word: math.log((1 + rows) / (1 + counts.get(word, 0))) for word in known}


def _index(notices: Sequence[Notice], weights: Mapping[str, float]) -> tuple[Column, list[str]]:
    """The notices with their rarest words and these words' places, as one literal, and all words in the index."""
    entries, indexed = [], set()
    for notice in notices:
        words = notice.words.split()
        rarest = sorted(range(len(words)), key=lambda at: (-weights[words[at]], at))[: max(1, min(INDEXED_WORDS, len(words) // 2))]
        indexed |= {words[at] for at in rarest}
        entries.append(F.struct(
            F.lit(notice.label).alias("label"),
            F.array(*map(F.lit, words)).alias("words"),
            # A word that every text has still counts a little.
            F.array(*[F.lit(weights[word] + 0.01) for word in words]).alias("weights"),
            F.array(*[F.struct(F.lit(words[at]).alias("word"), F.lit(at).alias("at")) for at in rarest]).alias("postings"),
            F.array(*[F.lit(f" {phrase} ") for phrase in notice.phrases or (notice.words,)]).alias("phrases"),
        ))
    return F.array(*entries), sorted(indexed)


def _found(words: Column, places: Column, notice: Column) -> Column:
    """Where ``notice`` starts in ``words``, and the share of its words, by weight, that stand there in their places."""
    posted = F.transform(notice["postings"], lambda p: F.transform(F.filter(places, lambda i: words[i] == p["word"]), lambda i: i - p["at"]))
    enough = F.least(F.size(notice["postings"]), F.lit(AGREEING_WORDS))

    def repeated(starts: Column) -> Column:
        # In order, equal starts stand together.
        return F.array_distinct(F.filter(starts, lambda start, i: F.get(starts, i + enough - 1) == start))

    # Handed over as an element, the starts are put in order once, not once for each of them.
    agreed = F.flatten(F.transform(F.array(F.array_sort(F.flatten(posted))), repeated))

    def there(start: Column) -> Column:
        # Word by word: a slice would copy the whole text for every start.
        inside = F.transform(notice["words"], lambda word, i: F.get(words, start + i))
        passage = F.concat(F.lit(" "), F.array_join(inside, " "), F.lit(" "))
        return F.forall(notice["phrases"], lambda phrase: F.contains(passage, phrase))

    def described(start: Column) -> Column:
        standing = F.transform(notice["words"], lambda word, i: F.when(F.get(words, start + i) == word, notice["weights"][i]).otherwise(0.0))
        total = lambda weights: F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
        return F.struct(notice["label"].alias("label"), start.alias("start"), (total(standing) / total(notice["weights"])).alias("share"))

    return F.transform(F.filter(agreed, there), described)


def find_notices(df: DataFrame, text: str, notices: Sequence[Notice], weights: Mapping[str, float], name: str = "notices") -> DataFrame:
    """Add ``n_words`` and the array ``name`` with every place where one of ``notices`` stands in ``text``: its ``label``, the
    number of the word it ``start`` s at, from 0, and the ``share`` of the notice's words found in their places, by weight.

    A notice without phrases must stand there word for word. ``weights`` is from :func:`word_weights`. A null or empty
    text has no words and no notices. Columns named like the new ones are replaced, all others stay. Every row is
    handled on its own: nothing is shuffled.
    """
    index, indexed = _index(notices, weights)
    words, places = unused(df, "_words"), unused(df, "_places")
    split = df.withColumn(words, words_of(F.col(text)))
    numbers = F.transform(words, lambda word, i: F.when(word.isin(indexed), i))
    placed = split.withColumns({places: F.array_compact(numbers), "n_words": F.size(words).cast("long")})
    found = F.flatten(F.transform(index, lambda notice: _found(F.col(words), F.col(places), notice)))
    nothing = F.array().cast("array<struct<label: string, start: int, share: double>>")
    return placed.withColumn(name, F.when(F.size(places) > 0, found).otherwise(nothing)).drop(words, places)
