"""Licence scan: known licence sentences, matched in sequence.

A text is cut into sentences, and each is normalised: lower case, blanks and punctuation as one
space, without openings such as "released under the". A table maps each known sentence to its
identifier. A licence is a sequence of identifiers; rules are tried in order, and the first that
is met decides. All of it is built-in Spark expressions.

Sentences and rules are in ``licenses.json``. It covers MIT, ISC, BSD with two or three clauses,
Apache 2.0, MPL 2.0, EPL 2.0, GPL 2 and 3, LGPL 2.1 and 3, AGPL 3, Creative Commons 3.0 and 4.0, CC0, the
Unlicense, and notices that all rights are reserved.
"""

from __future__ import annotations

import json
import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.tables import documents

_KNOWN = json.loads(files("stratum.llm").joinpath("licenses.json").read_text("utf-8"))
#: Known sentences by identifier. Forms that say the same share an identifier; <...> stands for any name.
SENTENCES: dict[str, list[str]] = _KNOWN["sentences"]
#: Licence and the identifiers that must follow each other, other sentences between them aside. The one after ! must not come next.
RULES: list[tuple[str, list[str]]] = [(name, sequence) for name, sequence in _KNOWN["rules"]]
#: Each known sentence has one of these. Texts without any are not looked at further.
SIGNS = r"(?i)(?<![a-z0-9])(?:licen[sc]|permission|redistribut|all\W+rights\W+reserved|unlicense|unencumbered|(?:under|identifier)\W+(?:the\W+)?(?:mit|isc|bsd|apache|mpl)|[al]?gpl|epl\W+2|mpl\W+2|(?:mit|isc|bsd|apache|expat|mozilla|simplified|new)\W+(?:[23]\W+clause|2\W+0|bsd|public|licen[sc])|[23]\W+clause|cc0|cc\W+by|gnu\W|creative\W+commons)"
#: What a normalised sentence may have before and after the name of a licence.
OPENING = r"^(?:(?:this|the) (?:[a-z]+ ){1,3}(?:is|are) )?(?:dual )?(?:licen[sc]ed|released|distributed|published|available|provided) under (?:the )?(?:terms of (?:the )?)?(?:an? )?|^spdx license identifier |^the (?=[a-z0-9 ]{1,20}licen[sc]e$)|^licen[sc]e (?=[a-z0-9 ]{1,40}$)"
CLOSING = r"(?<=[0-9]) the license$| see (?:the )?(?:file )?(?:licen[sc]e|copying)\b.{0,60}$"
#: A short statement that may name several licences, and what stands between their names.
STATEMENT = r"(?i)^.{0,60}\b(?:licen[sc]ed|released|distributed|published|available|provided) under .{1,100}$|^\W*(?:spdx-)?licen[sc]e(?:s|-identifier)?\s*:.{1,100}$"
BETWEEN = r" (?:or|and) (?!(?:any |at your option )*(?:later|newer))(?:the )?"
#: A sentence ends at a line break, or at a full stop, ! or ? before a blank or the end of the text, but not at "v.".
SENTENCE_END = r"(?<!\bv)[.!?]+(?=\s|$)|\n"
#: In wrapped text it goes on over line breaks, but not over a colon at a line's end or before a numbered list.
WRAPPED_END = r"(?<!\bv)[.!?]+(?=\s|$)|:(?=[ \t\r]*(?:\n|$)|\s+[0-9]+\.)"
#: Lines without letters and digits part paragraphs, also between comment marks.
PARAGRAPH_END = r"\n[^\p{L}\p{N}]*\n"
#: Titles and copyright lines, which end without a full stop.
LINE_OF_ITS_OWN = r"(?im)^([^\p{L}\p{N}\n]*(?:copyright (?:\(c\)|©|[0-9])|(?:the )?(?:mit|isc) license|all rights reserved)[^\n]*)$"


def normalised(sentence: Column) -> Column:
    later = F.regexp_replace(F.lower(sentence), r"(?<=[0-9])\+", " or later")
    plain = F.btrim(F.regexp_replace(later, r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(F.regexp_replace(plain, OPENING, ""), CLOSING, "")


def _identifier(sentence: Column, sentences: dict[str, list[str]]) -> Column:
    """The identifier of a normalised sentence, else null."""
    forms = [(form, name) for name, forms in sentences.items() for form in forms]
    table = F.map_from_entries(F.array_distinct(F.array(*[F.struct(normalised(F.lit(form)), F.lit(name)) for form, name in forms if "<" not in form])))
    named = F.lit(None).cast("string")
    for form, name in forms:
        if "<" in form:
            parts = [" ".join(re.findall(r"[^\W_]+", part.lower())) for part in re.split("<.*?>", form)]
            named = F.when(sentence.rlike("^" + " ?.{1,200} ".join(parts) + "$"), F.lit(name)).otherwise(named)
    return F.coalesce(F.try_element_at(table, sentence), named)


def sentence_ids(text: Column, sentences: dict[str, list[str]] = SENTENCES) -> Column:
    """The identifiers of the known sentences of a text, in order; null for a null text.

    Each paragraph is read twice: with its lines joined, for wrapped sentences, and line by line,
    for statements that end without a full stop. What both readings find counts once.
    """

    def known(paragraph: Column) -> Column:
        wrapped = F.split(F.regexp_replace(paragraph, LINE_OF_ITS_OWN, "$1."), WRAPPED_END)
        likely = F.filter(F.array_union(wrapped, F.split(paragraph, SENTENCE_END)), lambda s: s.rlike(SIGNS))

        def readings(sentence: Column) -> Column:
            whole = normalised(sentence)
            return F.when(sentence.rlike(STATEMENT), F.array_union(F.array(whole), F.split(whole, BETWEEN))).otherwise(F.array(whole))

        # As a lambda's argument, a normalised sentence is computed once for all comparisons.
        return F.array_distinct(F.array_compact(F.transform(F.flatten(F.transform(likely, readings)), lambda s: _identifier(s, sentences))))

    paragraphs = F.filter(F.split(text, PARAGRAPH_END), lambda p: p.rlike(SIGNS))
    return F.when(text.rlike(SIGNS), F.flatten(F.transform(paragraphs, known))).when(text.isNotNull(), F.array().cast("array<string>"))


def matching_licenses(ids: Column, rules: list[tuple[str, list[str]]] = RULES) -> Column:
    """The licences whose rules the identifiers meet, in the order of the rules, each once."""
    joined = F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" "))

    def pattern(sequence: list[str]) -> str:
        following = [i for i in sequence if not i.startswith("!")]
        return " (?:.* )?".join(["", *following]) + " " + "".join(f"(?!{i[1:]} )" for i in sequence if i.startswith("!"))

    met = [F.when(joined.rlike(pattern(sequence)), F.lit(name)) for name, sequence in rules]
    return F.array_distinct(F.array_compact(F.array(*met)))


def scan(docs: DataFrame) -> DataFrame:
    """Add ``license_sentences`` and ``licenses`` to ``docs``; columns of these names are replaced.

    Both are empty for texts without a known sentence and for null texts.
    """
    ids = F.coalesce(sentence_ids(F.col("text")), F.array().cast("array<string>"))
    return docs.withColumn("license_sentences", ids).withColumn("licenses", matching_licenses(F.col("license_sentences")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states, and the first of them, which decides."""
    found = scan(documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", "license_sentences", "licenses", F.get("licenses", F.lit(0)).alias("license"))
