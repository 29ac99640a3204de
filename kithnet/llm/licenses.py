"""Detect each file's licence from its own notice, falling back to the nearest licence file up the directory tree."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    max_by,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    when,
)

from kithnet.llm.batches import make_text_udf, to_numpy
from kithnet.llm.license_templates import NO_RIGHTS_GRANTED, TEMPLATES
from kithnet.operators.skew import skew_safe_lookup
from kithnet.sources.scratch import leaves_only_its_result, materialize

LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying|copyright)([-_][-\w.]*|\.(txt|md|rst|lesser))?$"
)

# Prefilter: a passage without any of these keywords can't be a licence notice and is skipped.
LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights reserved|permission|redistribut|warrant"
    r"|public domain|creative commons|\bcc(0|.by)"
)

_TOKEN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_PARAGRAPH_BREAK = re.compile(r"\n[^\w\n]*\n")
_SENTENCE_BREAK = re.compile(r"\n|(?<=\w\w[.!?])\s|(?<=\d\.)\s")


def _count_terms(passage: str) -> Counter:
    """Count words, version numbers (without a trailing ".0") and their bigrams, ignoring comment markers."""
    tokens = [
        token.removesuffix(".0")
        for token in _TOKEN.findall(passage.lower().replace("licenc", "licens"))
    ]
    return Counter([*tokens, *pairwise(tokens)])


class TemplateMatcher:
    """An inverted index of templates as sparse unit TF-IDF vectors. Each licence's SPDX tag is added as a template.

    Terms used by more licences get lower weights. Out-of-vocabulary terms only contribute to a passage's norm.
    """

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]] = TEMPLATES,
        min_similarity: float = 0.6,
        keyword_pattern: str = LICENSE_KEYWORD_PATTERN,
    ):
        self.min_similarity = min_similarity
        self.cue = re.compile(keyword_pattern)
        license_texts = {
            name: [f"SPDX-License-Identifier: {name}", *texts]
            for name, texts in sorted(templates.items())
        }
        doc_freqs = Counter(
            term
            for texts in license_texts.values()
            for term in set().union(*map(_count_terms, texts))
        )
        self._idf = {
            term: math.log(1 + len(license_texts) / count)
            for term, count in doc_freqs.items()
        }
        self._names = [name for name, texts in license_texts.items() for _ in texts]
        self._postings = defaultdict(list)
        for template_id, text in enumerate(
            text for texts in license_texts.values() for text in texts
        ):
            for term, weight in self.vector(text).items():
                self._postings[term].append((template_id, weight))

    def vector(self, passage: str) -> dict:
        weights = {
            term: (1 + math.log(count)) * self._idf.get(term, 2.0)
            for term, count in _count_terms(passage).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def nearest(self, passage: str) -> tuple[str, float]:
        """Return the licence of the most similar template and its cosine similarity, breaking ties alphabetically."""
        scores = [0.0] * len(self._names)
        for term, weight in self.vector(passage).items():
            for template_id, template_weight in self._postings.get(term, ()):
                scores[template_id] += weight * template_weight
        best_score = max(scores)
        return self._names[scores.index(best_score)], round(best_score, 9)

    def passages(self, text: str) -> Iterator[str]:
        """Yield each sentence and paragraph containing a licence keyword, and each run of such paragraphs."""
        run: list[str] = []
        for paragraph in [*_PARAGRAPH_BREAK.split(text), ""]:
            if self.cue.search(paragraph):
                run.append(paragraph)
                yield paragraph
                yield from filter(self.cue.search, _SENTENCE_BREAK.split(paragraph))
            elif run:
                yield "\n".join(run)
                run = []

    def match(self, text: str) -> tuple[str, float] | None:
        """Return the best passage match, if any. "All rights reserved" ranks last because many licences include it."""
        candidates = map(self.nearest, dict.fromkeys(self.passages(text)))
        matches = [
            (name, score) for name, score in candidates if score >= self.min_similarity
        ]
        return max(
            matches,
            key=lambda match: (match[0] != NO_RIGHTS_GRANTED, match[1]),
            default=None,
        )

    def match_all(self, texts: pa.Array) -> pa.Array:
        matches = [None] * len(texts)
        for row in np.flatnonzero(
            to_numpy(pc.match_substring_regex(texts, self.cue.pattern))
        ):
            matches[row] = self.match(texts[row].as_py())
        return pa.array(
            matches, pa.struct({"license": pa.string(), "similarity": pa.float64()})
        )


def _nearest_license_files(scanned: DataFrame) -> DataFrame:
    """Return each `directory` covered by a licence file, with the nearest such file's match result as `above`."""
    ranked_match = struct(
        col("license").isNull(),
        (-col("similarity")).alias("rank"),
        "path",
        "license",
        "similarity",
    )
    license_files = scanned.filter("is_license_file").groupBy(
        col("directory").alias("ancestor")
    )
    directory_licenses = license_files.agg(F.min(ranked_match).alias("above"))
    directories = scanned.filter("directory IS NOT NULL").select("directory").distinct()
    depths = directories.withColumn(
        "depth", explode(sequence(lit(1), size(split("directory", "/"))))
    )
    ancestors = depths.withColumn(
        "ancestor", expr("substring_index(directory, '/', depth)")
    )
    ancestor_licenses = skew_safe_lookup(
        materialize(ancestors), materialize(directory_licenses), "ancestor"
    )
    return ancestor_licenses.groupBy("directory").agg(
        max_by("above", "depth").alias("above")
    )


@leaves_only_its_result
def scan_licenses(
    files: DataFrame, matcher: TemplateMatcher | None = None
) -> DataFrame:
    """Scan each file's `text` and return its `doc_id`, `path`, `license`, `similarity`, `origin` and `declared_in`.

    The whole text is searched for notices. `origin` is "own" if one is found, else "inherited" if a licence file,
    such as LICENSE or COPYING, exists in the file's directory or an ancestor, else "none". A licence file that matches
    no template gives "NOASSERTION" and still overrides those further up. If a directory has several, the best match is
    used, with ties broken by path. `declared_in` is the path of the file the licence came from. Texts are never
    shuffled, and ancestors are expanded per directory, not per file.

    A null or empty text has no notice, and a null path inherits nothing. Paths are split on "/", ignoring empty
    segments. Duplicate rows are preserved, and empty input returns no rows. Other columns are not read.
    """
    match_udf = make_text_udf(
        (matcher or TemplateMatcher()).match_all, "license string, similarity double"
    )
    normalized_path = regexp_replace(concat(lit("/"), "path"), "/+", "/")
    scanned = files.select(
        "doc_id",
        "path",
        regexp_replace(normalized_path, r"/[^/]*\z", "").alias("directory"),
        coalesce(
            substring_index("path", "/", -1).rlike(LICENSE_FILE_PATTERN), lit(False)
        ).alias("is_license_file"),
        match_udf(col("text")).alias("own"),
    )
    scanned = materialize(scanned.select("*", "own.*").drop("own"))
    joined = skew_safe_lookup(
        scanned, materialize(_nearest_license_files(scanned)), "directory", "left"
    )

    has_own_license = col("license").isNotNull() | col("is_license_file")
    can_inherit = col("above").isNotNull()
    fields = ("license", "similarity", "path")
    resolved = {
        name: when(has_own_license, col(name)).otherwise(col("above")[name])
        for name in fields
    }
    return joined.select(
        "doc_id",
        "path",
        coalesce(
            resolved["license"], when(has_own_license | can_inherit, "NOASSERTION")
        ).alias("license"),
        resolved["similarity"].alias("similarity"),
        when(has_own_license, "own")
        .when(can_inherit, "inherited")
        .otherwise("none")
        .alias("origin"),
        resolved["path"].alias("declared_in"),
    )
