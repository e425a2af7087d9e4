"""Licence notices, found by an exact set-similarity join, with built-in functions only.

Texts are cut into overlapping blocks of words, long enough that any template fits wholly inside
one. Blocks and templates are sets of tokens, each a pair of neighbouring words, and a block matches
if it contains a given share of a template's tokens.

Tokens are ordered from the rarest in the corpus to the commonest. A matching block must hold one of
the first few tokens of the template (prefix filter), enough tokens at all (length filter), and
enough from the shared token on (positional filter). What passes is counted exactly, so no match is
lost. Tokens of no template cannot count, and are dropped in the one pass over the texts.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from riskframe.llm.expressions import array_literal, index_range, let
from riskframe.llm.license_texts import PHRASES, TEMPLATES
from riskframe.llm.tasks import pin, text_or_empty

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MIN_STRIDE = 32

TextsByLabel = Mapping[str, Sequence[str]]


def find_licenses(
    docs: DataFrame,
    templates: TextsByLabel = TEMPLATES,
    phrases: TextsByLabel = PHRASES,
    min_containment: float = 0.8,
) -> DataFrame:
    """Per row: doc_id, n_words, ``places`` of exact phrases and ``notices`` that match templates.

    Both arguments list texts by label; they are configuration, and are broadcast. A place is
    (start, label), in words from 0. A notice is (label, containment, block_start) of the best block
    for that label, the first if several tie. Null and empty texts have neither. Repeated rows each
    get their result, other columns are ignored, and an empty table gives an empty result.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1.")
    worded = _worded(templates)
    if not worded or any(len(words) < 2 for _, words in worded):
        raise ValueError("Give at least one template, and each at least two words.")
    tokens = sorted({token for _, words in worded for token in _tokens(words)})
    number_of = {token: number for number, token in enumerate(tokens)}
    sets = [
        (label, {number_of[token] for token in _tokens(words)})
        for label, words in worded
    ]
    stride = max(_MIN_STRIDE, *(len(words) for _, words in worded))

    def summary(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            _find_phrase_positions(words, phrases).alias("places"),
            _find_token_occurrences(words, tokens).alias("occurrences"),
        )

    lowered = translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    found = inline(
        array(let(regexp_extract_all(lowered, lit(_WORD_PATTERN), 0), summary))
    )
    scanned = pin(
        docs.select("doc_id", found).withColumn("row", monotonically_increasing_id())
    )
    matches = _containment_join(
        _blocks(scanned, stride), sets, len(tokens), min_containment
    )
    best = matches.groupBy("row", "label").agg(
        F.max("containment").alias("containment"),
        (min_by("block", struct(-col("containment"), "block")) * stride).alias(
            "block_start"
        ),
    )
    listed = sort_array(collect_list(struct("label", "containment", "block_start")))
    notices = best.groupBy("row").agg(listed.alias("notices"))
    return scanned.join(notices, "row", "left").select(
        "doc_id", "n_words", "places", coalesce("notices", array()).alias("notices")
    )


def _worded(texts: TextsByLabel) -> list[tuple[str, list[str]]]:
    lowered = (
        (label, text.encode().lower().decode())
        for label in texts
        for text in texts[label]
    )
    return [(label, re.findall(_WORD_PATTERN, text)) for label, text in lowered]


def _tokens(words: list[str]) -> set[str]:
    return set(map(" ".join, pairwise(words)))


def _find_phrase_positions(words: Column, phrases: TextsByLabel) -> Column:
    """Where the words of any phrase stand one after another."""

    def of_phrase(label: str, phrase: list[str]) -> Column:
        possible = when(array_contains(words, phrase[-1]), size(words))
        starts = F.filter(
            index_range(possible),
            lambda at: (get(words, at) == phrase[0])
            & (F.slice(words, at + 1, len(phrase)) == lit(phrase)),
        )
        named = lit(label).alias("label")
        return transform(
            starts, lambda at: struct(at.cast("long").alias("start"), named)
        )

    none = array().cast("array<struct<start bigint, label string>>")
    found = (of_phrase(label, phrase) for label, phrase in _worded(phrases) if phrase)
    return sort_array(concat(none, *found))


def _find_token_occurrences(words: Column, tokens: list[str]) -> Column:
    """The position and number of every template token in a text."""

    def token_at(at: Column) -> Column:
        return concat(get(words, at), lit(" "), get(words, at + 1))

    def numbered(at: Column) -> Column:
        number = array_position(split(lit(",".join(tokens)), ","), token_at(at)) - 1
        return struct(at.alias("at"), number.cast("int").alias("token"))

    first_words = sorted({token.split(" ")[0] for token in tokens})
    positions = F.filter(
        index_range(size(words) - 1),
        lambda at: get(words, at).isin(first_words) & token_at(at).isin(tokens),
    )
    return transform(positions, numbered)


def _blocks(scanned: DataFrame, stride: int) -> DataFrame:
    """The token sets of blocks. Block b has the two strides of words from b * stride on."""
    last = floor(col("at") / stride)
    block = explode(sequence(greatest(last - 1, lit(0)), last)).alias("block")
    placed = scanned.select("row", inline("occurrences")).select("row", "token", block)
    return pin(placed.groupBy("row", "block").agg(collect_set("token").alias("tokens")))


def _containment_join(
    blocks: DataFrame,
    templates: list[tuple[str, set[int]]],
    n_tokens: int,
    threshold: float,
) -> DataFrame:
    """Every (row, block, label, containment) that reaches the threshold, once per template."""
    counts = dict(blocks.select(explode("tokens")).groupBy("col").count().collect())
    rarest_first = sorted(range(n_tokens), key=lambda token: counts.get(token, 0))
    rank_of = {token: rank for rank, token in enumerate(rarest_first)}

    prefixes = []
    for label, tokens in templates:
        ranks = sorted(rank_of[token] for token in tokens)
        needed = math.ceil(round(threshold * len(ranks), 9))
        prefix = array_literal(ranks[: len(ranks) - needed + 1], "int")
        prefixes.append(
            struct(lit(label), array_literal(ranks, "int"), lit(needed), prefix)
        )
    listed = blocks.sparkSession.range(1, numPartitions=1).select(
        inline(array(*prefixes))
    )
    index = listed.toDF("label", "template", "needed", "rank").withColumn(
        "rank", explode("rank")
    )

    all_ranks = array_literal((rank_of[token] for token in range(n_tokens)), "int")
    ordered = sort_array(transform("tokens", lambda token: get(all_ranks, token)))
    probes = blocks.select("row", "block", ordered.alias("ranks")).select(
        "*", posexplode("ranks").alias("position", "rank")
    )
    shared = array_intersect("ranks", "template")
    return (
        probes.join(broadcast(index), "rank")
        .filter(size("ranks") >= col("needed"))
        .filter(size("ranks") - col("position") >= col("needed"))
        .filter((array_min(shared) == col("rank")) & (size(shared) >= col("needed")))
        .select(
            "row",
            "block",
            "label",
            (size(shared) / size("template")).alias("containment"),
        )
    )
