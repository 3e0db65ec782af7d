"""Detect license notices with an exact set-similarity join of text blocks and templates, using only Spark built-ins.

Blocks and templates are sets of word-bigram tokens. A block matches if it contains a given fraction of the template's
tokens, which tolerates changes to line wrapping, punctuation and a few words. Candidates are pruned with the PPJoin
filters (Xiao et al., 2008), which produce no false negatives.
"""

import json
import math
import re
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyloom.llm.columns import (
    ascii_lower,
    column,
    evaluate_once,
    with_lookup_column,
    text_or_empty,
)
from tallyloom.llm.license_notices import LICENSE_PHRASES, LICENSE_TEMPLATES
from tallyloom.operators.ranking import small_table_row_number
from tallyloom.runtime import materialize, repartition_if_few_files

# Matches a word in lowercased text: a run of anything except ASCII control characters, spaces and punctuation.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class _LicenseTemplate(NamedTuple):
    label: str
    length: int
    tokens: list[str]
    needed: int


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = 0.8,
    identifier: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, `n_words`, phrase matches (`mentions`) and template matches (`notices`).

    A mention has its zero-based start offset (`word`) and its `label`. A notice has the block's start offset (`word`),
    the `label`, and the `containment`: the fraction of the template's tokens found in the block, at least `threshold`.
    Blocks are twice the length of the longest template and overlap by half, so any copy of a template is fully
    contained in one block and may be reported for two. Null and empty texts have no words. Rows are scanned
    independently, regardless of their ids.
    """
    parsed_templates = [
        _build_template(label, wording, threshold)
        for label, wordings in templates.items()
        for wording in wordings
    ]
    if not (
        parsed_templates
        and all(template.tokens for template in parsed_templates)
        and all(map(_tokenize, phrases))
        and 0 < threshold <= 1
    ):
        raise ValueError(
            "need templates of two or more words, phrases of one or more, and 0 < threshold <= 1"
        )

    def scan(words: Column) -> Column:
        phrase_matches = [
            _find_mentions(words, _tokenize(phrase), label)
            for phrase, label in phrases.items()
        ]
        mentions = sort_array(
            concat(
                array().cast("array<struct<word: int, label: string>>"), *phrase_matches
            )
        )
        fields = {
            "n_words": size(words),
            "mentions": mentions,
            "blocks": _split_into_blocks(words, parsed_templates),
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    words = regexp_extract_all(ascii_lower(text_or_empty(text)), lit(_WORD_PATTERN), 0)
    scanned = repartition_if_few_files(docs).select(
        column(identifier).alias("id"), inline(array(evaluate_once(words, scan)))
    )
    scanned = materialize(scanned.withColumn("row", monotonically_increasing_id()))
    matches = _containment_join(
        scanned.select("row", inline("blocks")), parsed_templates
    )
    notices = matches.groupBy("row").agg(
        sort_array(collect_set(struct("word", "label", "containment")))
    )
    return with_lookup_column(scanned, col("row"), notices, "notices").select(
        col("id").alias(identifier),
        col("n_words").cast("long"),
        "mentions",
        coalesce("notices", array()).alias("notices"),
    )


def _tokenize(wording: str) -> list[str]:
    return re.findall(_WORD_PATTERN, wording.encode().lower().decode())


def _build_template(label: str, wording: str, threshold: float) -> _LicenseTemplate:
    words = _tokenize(wording)
    tokens = sorted(set(map(" ".join, pairwise(words))))
    return _LicenseTemplate(
        label, len(words), tokens, math.ceil(round(threshold * len(tokens), 9))
    )


def _find_mentions(words: Column, phrase: list[str], label: str) -> Column:
    positions = sequence(lit(0), size(words))
    starts = F.filter(
        positions, lambda pos: F.slice(words, pos + 1, len(phrase)) == lit(phrase)
    )
    mentions = transform(
        starts, lambda pos: struct(pos.alias("word"), lit(label).alias("label"))
    )
    return when(
        array_contains(words, phrase[0]) & array_contains(words, phrase[-1]), mentions
    ).otherwise(array())


def _split_into_blocks(words: Column, templates: Sequence[_LicenseTemplate]) -> Column:
    """Split words into overlapping blocks, each with its start offset (`word`) and its `tokens`.

    Tokens that appear in no template cannot affect containment, so they are filtered early. This drops nearly all text.
    """
    tokens = sorted({token for template in templates for token in template.tokens})
    first_words = sorted({token.split(" ")[0] for token in tokens})
    stride = max(template.length for template in templates)
    min_overlap = min(template.needed for template in templates)

    def build_bigram(word: Column, pos: Column) -> Column:
        return when(word.isin(first_words), concat(word, lit(" "), get(words, pos + 1)))

    def build_blocks(bigrams: Column) -> Column:
        def build_block(start: Column) -> Column:
            block_tokens = F.filter(
                F.slice(bigrams, start + 1, 2 * stride - 1),
                lambda bigram: bigram.isin(tokens),
            )
            return struct(
                start.alias("word"), array_distinct(block_tokens).alias("tokens")
            )

        return transform(
            sequence(lit(0), greatest(size(bigrams) - stride - 1, lit(0)), lit(stride)),
            build_block,
        )

    return F.filter(
        evaluate_once(transform(words, build_bigram), build_blocks),
        lambda block: size(block["tokens"]) >= min_overlap,
    )


def _containment_join(
    blocks: DataFrame, templates: Sequence[_LicenseTemplate]
) -> DataFrame:
    """Return `row`, `word`, `label` and `containment` for each block and template sharing at least `needed` tokens.

    Uses prefix filtering, with tokens ordered by ascending corpus frequency. Two sets that share `needed` tokens must
    share one before the last `needed - 1` of each, so the most frequent tokens never generate candidates. The
    broadcast tables have at most one row per template token.
    """
    templates_json = json.dumps(
        [template._asdict() | {"number": i} for i, template in enumerate(templates)]
    )
    schema = "array<struct<number int, label string, needed int, tokens array<string>>>"
    templates_df = blocks.sparkSession.range(1, numPartitions=1).select(
        inline(from_json(lit(templates_json), schema))
    )

    def explode_tokens(df: DataFrame) -> DataFrame:
        return df.withColumn("token", explode("tokens")).drop("tokens")

    token_counts = (
        explode_tokens(blocks.select("tokens").union(templates_df.select("tokens")))
        .groupBy("token")
        .count()
    )
    ranks = broadcast(
        materialize(
            token_counts.select(
                "token", small_table_row_number("count", "token").alias("rank")
            )
        )
    )

    def explode_ranked_tokens(df: DataFrame) -> DataFrame:
        """Return one row per token in each set, with its `rank`, position (`place`) and the set's sorted `ranks`."""
        ranked = (
            explode_tokens(df).join(ranks, "token").groupBy(*df.drop("tokens").columns)
        )
        ranked = ranked.agg(sort_array(collect_list("rank")).alias("ranks"))
        return ranked.select("*", posexplode("ranks").alias("place", "rank"))

    num_remaining = (size("ranks") - col("place")).alias("left")
    prefixes = explode_ranked_tokens(templates_df).select(
        "rank", "label", "needed", num_remaining, col("ranks").alias("template")
    )
    prefixes = prefixes.filter(col("left") >= col("needed"))
    probes = explode_ranked_tokens(blocks)

    length_filter = size("ranks") >= col("needed")
    positional_filter = least(size("ranks") - col("place"), "left") >= col("needed")
    candidates = probes.join(broadcast(prefixes), "rank").filter(
        length_filter & positional_filter
    )
    shared_ranks = array_intersect("ranks", "template")
    # A pair can join on several tokens, so deduplicate by keeping only the match on the lowest shared rank.
    verified = candidates.filter(
        (size(shared_ranks) >= col("needed")) & (array_min(shared_ranks) == col("rank"))
    )
    return verified.select(
        "row",
        "word",
        "label",
        (size(shared_ranks) / size("template")).alias("containment"),
    )
