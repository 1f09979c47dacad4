"""License detection using an exact set-similarity join (based on Xiao, Wang, Lin and Yu, 2008).

A text block matches a template if it contains enough of the template's distinct terms. Terms are
sorted by ascending corpus frequency, and three lossless filters prune the candidate pairs before
verification. With ``needed`` as the minimum number of shared terms:

* length filter: the block has at least ``needed`` terms from the template vocabulary;
* prefix filter: the block has one of the template's ``size - needed + 1`` rarest terms;
* positional filter: the block has at least ``needed`` terms from that term onwards.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shelfrank.llm.expressions import TERM_PATTERN, indices, let, terms
from shelfrank.llm.license_texts import PHRASES, TEMPLATES
from shelfrank.llm.rows import (
    pack_input_row,
    checkpoint,
    content_key,
    null_to_empty,
    unpack_input_row,
)
from shelfrank.operators.joins import skew_join

# Split at blank lines and lines that end a sentence, so a line-wrapped notice stays in one block.
BLOCK_END_PATTERN = r"[.!?\n][ \t\r]*\n"


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_containment: float = 0.8,
) -> DataFrame:
    """Label each ``text`` with the licenses detected by phrase or template matching.

    Matching ``phrases`` adds ``n_base`` (number of occurrences), ``first_word`` and ``last_word``
    (word positions of the first and last occurrence out of ``n_words``, or null if none) and
    ``base_labels``. Matching ``templates`` adds ``matches`` (``block_no``, ``label`` and
    ``containment`` of every matching block) and ``score`` (maximum containment, or 0 if none).
    ``labels`` is the sorted union of the labels from both methods.

    Null text is treated as empty and gets no labels. The containment threshold is inclusive, all
    templates that tie on a block are reported, and duplicate rows get identical results.

    The template set is fixed for the job. Only the templates are broadcast, and only their term
    counts are collected to the driver.
    """
    matches = (
        match_templates(docs, templates, min_containment)
        .groupBy("text_key")
        .agg(collect_set(struct("block_no", "label", "containment")).alias("matches"))
    )
    with_phrases = pack_input_row(
        docs, text_key=content_key(null_to_empty()), terms=terms(null_to_empty())
    ).select(
        "carried",
        "text_key",
        F.size("terms").cast("bigint").alias("n_words"),
        let(
            col("terms"), lambda text_terms: _find_phrase_positions(text_terms, phrases)
        ).alias("places"),
    )
    phrase_matches = col("places")
    template_matches = sort_array(coalesce("matches", array()))
    return unpack_input_row(
        skew_join(with_phrases, matches, "text_key", "left"),
        "n_words",
        n_base=F.size(phrase_matches).cast("bigint"),
        first_word=array_min(phrase_matches["at"]),
        last_word=array_max(phrase_matches["at"]),
        base_labels=sort_array(array_distinct(phrase_matches["label"])),
        labels=sort_array(
            array_union(phrase_matches["label"], template_matches["label"])
        ),
        score=coalesce(array_max(template_matches["containment"]), lit(0.0)),
        matches=template_matches,
    )


def match_templates(
    docs: DataFrame, templates: Mapping[str, Sequence[str]], min_containment: float
) -> DataFrame:
    """Return ``text_key``, ``block_no``, ``label`` and ``containment`` per block-template match."""
    term_sets = [
        (label, _term_set(text)) for label, texts in templates.items() for text in texts
    ]
    if (
        not 0 < min_containment <= 1
        or not term_sets
        or not all(term_set for _, term_set in term_sets)
    ):
        raise ValueError(
            "give templates that have words, and a containment above 0 and up to 1"
        )

    def min_overlap(size: int) -> int:
        return next(n for n in range(1, size + 1) if n / size >= min_containment)

    vocabulary = sorted(set().union(*(term_set for _, term_set in term_sets)))
    blocks = checkpoint(_blocks(docs, vocabulary))
    term_counts = dict(
        blocks.select(explode("terms").alias("term")).groupBy("term").count().collect()
    )
    term_order = sorted(vocabulary, key=lambda term: term_counts.get(term, 0))

    template_structs = (
        struct(
            lit(label).alias("label"),
            _term_array([term for term in term_order if term in term_set]).alias(
                "template"
            ),
            lit(min_overlap(len(term_set))).alias("needed"),
        )
        for label, term_set in term_sets
    )
    prefixes = (
        docs.sparkSession.range(1, numPartitions=1)
        .select(inline(array(*template_structs)))
        .selectExpr(
            "*", "explode(slice(template, 1, size(template) - needed + 1)) AS term"
        )
    )
    global_min_overlap = min(min_overlap(len(term_set)) for _, term_set in term_sets)
    probes = (
        blocks.filter(F.size("terms") >= global_min_overlap)
        # array_intersect preserves the order of its first argument, so terms end up rarest first.
        .withColumn(
            "terms", array_intersect(_term_array(term_order), "terms")
        ).selectExpr(
            "*",
            f"posexplode(slice(terms, 1, size(terms) - {global_min_overlap} + 1)) AS (place, term)",
        )
    )
    return (
        probes.join(broadcast(prefixes), "term")
        .filter("size(terms) >= needed AND size(terms) - place >= needed")
        .withColumn("shared", array_intersect("template", "terms"))
        # The join emits a pair once per shared prefix term; deduplicate by keeping the first.
        .filter("size(shared) >= needed AND get(shared, 0) = term")
        .selectExpr(
            "text_key",
            "block_no",
            "label",
            "size(shared) / size(template) AS containment",
        )
    )


def _term_set(text: str) -> set[str]:
    return set(re.findall(TERM_PATTERN, text.encode().lower().decode()))


def _term_array(values: Sequence[str]) -> Column:
    """Build a term array from a single literal, which is much cheaper than one literal per term."""
    return split(lit(" ".join(values)), " ")


def _blocks(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Return each block's distinct ``terms`` in ``vocabulary``; others can't affect containment."""
    blocks = docs.select(content_key(null_to_empty()).alias("text_key"), "text").select(
        "text_key",
        posexplode(split("text", BLOCK_END_PATTERN)).alias("block_no", "block"),
    )
    known_terms = F.filter(terms(col("block")), lambda term: term.isin(vocabulary))
    return blocks.select(
        "text_key", "block_no", array_distinct(known_terms).alias("terms")
    )


def _find_phrase_positions(text_terms: Column, phrases: Mapping[str, str]) -> Column:
    """Return the word position (``at``) and ``label`` of every phrase occurrence."""

    def find_occurrences(phrase: list[str], label: str) -> Column:
        starts = F.filter(
            indices(F.size(text_terms)),
            lambda pos: F.slice(text_terms, pos + 1, len(phrase))
            == _term_array(phrase),
        )
        occurrences = transform(
            starts,
            lambda pos: struct(
                pos.cast("bigint").alias("at"), lit(label).alias("label")
            ),
        )
        return when(array_contains(text_terms, phrase[-1]), occurrences).otherwise(
            array()
        )

    empty_array = array().cast("array<struct<at:bigint,label:string>>")
    return concat(
        empty_array,
        *(find_occurrences(phrase.split(), label) for phrase, label in phrases.items()),
    )
