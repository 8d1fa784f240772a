"""Remove lines that are near-duplicates of an earlier line anywhere in the corpus, using only DataFrame operations.

This is an exact set-similarity join with the prefix, length and positional filters of PPJoin (Xiao et al. 2008).
Each line's words are sorted by ascending frequency, and two lines are compared only if their prefixes share a word.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame

from corated.functions.columns import aggregate, with_sql_columns
from corated.llm.corpus import (
    DOC_KEY,
    DocumentResults,
    deduplicate_by_key,
    select_with_doc_key,
    pack_rows,
    session_setting,
    unpack_rows,
    workspace,
)
from corated.plans.skew import enable_skew_joins, lookup_join
from corated.plans.storage import materialize, materialize_with_count

# Lines with more distinct words than this get a second 64-bit bitmap, since they would saturate a single one.
_LONG_LINE = 75

# More lines than this with the same ``family`` blocking key form a hot group of likely near-duplicates.
_CROWD = 4

# Hash aggregation uses a faster map for each task's first 2^16 groups; this setting controls that capacity.
_FAST_GROUP_BITS = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"

# Normalize whitespace other than line feeds to spaces. Checking for it before the regex is several times faster.
_OTHER_SPACES = " OR ".join(f"contains(text, chr({code}))" for code in (9, 11, 12, 13))
_SPACED = rf"if({_OTHER_SPACES}, regexp_replace(text, '[\\x09\\x0B-\\x0D]', ' '), text)"
_SUMMARY = ("size", "bitmap", "half")
_PLACE = "struct(doc_no, text_hash, line_no)"


def dedup_lines(
    documents: DataFrame, threshold: float = 0.8, rarity_bits: int = 20
) -> DataFrame:
    """Remove from ``text`` every line whose word set has Jaccard similarity >= ``threshold`` with an earlier line.

    Earlier means in a preceding document or earlier in the same one, even if that line is itself removed. Lines are
    split on line feeds; words are split on ASCII whitespace and compared verbatim. Adds ``n_lines``, ``n_removed``
    and ``removed_lines``, the zero-based indices of the removed lines.

    Blank lines are kept. A null text stays null and has no lines. Null ids sort last; rows with the same id and text
    are treated as one document and get the same result. Empty input returns no rows. Word frequencies are counted in
    2^``rarity_bits`` hash buckets: more buckets make the filters more selective but do not change the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    with workspace(documents.sparkSession) as outside_workspace:
        duplicates = _find_duplicate_lines(
            documents, Fraction(str(threshold)).limit_denominator(10_000), rarity_bits
        )
        removed = outside_workspace(
            DocumentResults.store,
            aggregate(duplicates, DOC_KEY, gone="sort_array(collect_set(line_no))"),
            "size(gone)",
        )
    rows = with_sql_columns(
        removed.onto(pack_rows(documents)),
        gone="coalesce(gone, array())",
        lines=r"split(row.text, '\n')",
    )
    deduped_text = r"array_join(transform(array_except(sequence(0, size(lines) - 1), gone), number -> lines[number]), '\n')"
    return unpack_rows(
        rows,
        text=f"if(size(gone) = 0, row.text, {deduped_text})",
        n_lines="bigint(coalesce(array_size(lines), 0))",
        n_removed="bigint(size(gone))",
        removed_lines="gone",
    )


def drop_repeated_lines(
    documents: DataFrame, length_column: str | None = None, **options
) -> DataFrame:
    """Apply ``dedup_lines``, keeping only the input columns and dropping documents that lose all their words.

    ``length_column`` is updated to the new character count where the text has changed.
    """
    deduped = dedup_lines(
        documents.selectExpr("doc_id", "text", "struct(*) AS given"), **options
    )
    retained = deduped.filter(r"n_removed = 0 OR text RLIKE '[^\\x20\\x09-\\x0D]'")
    overrides = {
        "text": "text",
        length_column: f"if(n_removed = 0, given.`{length_column}`, length(text))",
    }
    return retained.selectExpr(
        *(
            f"{overrides.get(name, f'given.`{name}`')} AS `{name}`"
            for name in documents.columns
        )
    )


def _find_duplicate_lines(
    documents: DataFrame, threshold: Fraction, rarity_bits: int
) -> DataFrame:
    """Return ``DOC_KEY`` and ``line_no`` for every line that matches an earlier one.

    One match marks a line as a duplicate, and two known duplicates need not be compared. Exact duplicates are found
    first, then lines in hot groups are checked against their group's earliest line, and only the rest are self-joined.
    Lines still unmatched are then compared with the hot-group duplicates. This keeps the cost linear in the size of
    a near-duplicate group, however large.
    """
    lines = materialize(_line_signatures(documents, threshold, rarity_bits), "lines")
    lines = _with_first_occurrence(lines, "set_hash", 1, "line_id", "bitmap")
    # Hash collisions occur among billions of lines. Colliding lines have different bitmaps and proceed to the join.
    is_duplicate = "first.line_id != line_id AND first.bitmap = bitmap"
    exact_matches = lines.filter(f"{is_duplicate} AND first.place < place")
    distinct = materialize(
        lines.filter(f"({is_duplicate}) IS NOT TRUE").drop("set_hash", "first"),
        "distinct",
    )

    def materialize_matches(pairs: DataFrame) -> tuple[DataFrame, int]:
        return materialize_with_count(
            _verified(pairs, distinct, documents, threshold), "settled"
        )

    hot_matches, n_hot_matches = materialize_matches(
        _pair_with_earliest_in_group(distinct, threshold)
    )
    remaining = lookup_join(
        distinct, hot_matches, "line_id", "left_anti", at_most=n_hot_matches
    )
    join_matches, n_join_matches = materialize_matches(
        _self_join_candidates(remaining, threshold)
    )
    matches = [exact_matches, hot_matches, join_matches]
    if n_hot_matches:
        hot_lines = lookup_join(
            distinct, hot_matches, "line_id", "left_semi", at_most=n_hot_matches
        )
        unmatched = lookup_join(
            remaining, join_matches, "line_id", "left_anti", at_most=n_join_matches
        )
        matches.append(
            _verified(
                _pair_with_hot_groups(unmatched, hot_lines, threshold),
                distinct,
                documents,
                threshold,
            )
        )
    return reduce(DataFrame.union, (df.select("place.*") for df in matches))


def _word_slot_expr(bits: int) -> str:
    return f"hash(word) & {2**bits - 1}"


def _log_frequency_subquery(documents: DataFrame, bits: int) -> Column:
    """Build a scalar subquery with the log corpus frequency of each word hash bucket, one byte per bucket.

    Hash collisions overestimate word frequencies, but the join is exact under any fixed word order.
    """
    words = documents.selectExpr(rf"explode(split({_SPACED}, '\n')) line").selectExpr(
        "explode(split(line, ' ')) word"
    )
    all_buckets = documents.sparkSession.range(2**bits).selectExpr("int(id)")
    counts = (
        words.selectExpr(f"{_word_slot_expr(bits)} AS slot")
        .union(all_buckets)
        .groupBy("slot")
        .count()
    )
    log_counts = counts.selectExpr(
        "slot div 1024 AS page", "slot * 128L + int(2 * log2(count)) AS entry"
    )
    page_expr = (
        "transform(sort_array(collect_list(entry)), entry -> tinyint(entry % 128))"
    )
    pages = aggregate(log_counts.repartition("page"), ["page"], levels=page_expr)
    concat_pages_expr = "flatten(sort_array(collect_list(struct(page, levels))).levels)"
    with session_setting(
        documents.sparkSession, _FAST_GROUP_BITS, min(max(bits, 16), 20)
    ):
        pages = materialize(pages, "rarity")
    return aggregate(pages, levels=concat_pages_expr).scalar()


def _line_signatures(
    documents: DataFrame, threshold: Fraction, rarity_bits: int
) -> DataFrame:
    """Compute the filter signature of each non-blank line; words are re-read later for the few candidate pairs.

    A token packs a word's log frequency above 56 bits of its hash, so tokens sort rarest first. ``family`` is a
    blocking key that near-duplicates tend to share: a hash of the line's approximate size and its first two tokens
    after skipping any much rarer ones.
    """
    lines = select_with_doc_key(documents, "text").selectExpr(
        *DOC_KEY, rf"posexplode(split({_SPACED}, '\n')) AS (line_no, line)"
    )
    lines = lines.filter("trim(line) != ''").withColumn(
        "levels", _log_frequency_subquery(documents, rarity_bits)
    )
    token = f"nvl(bigint(levels[{_word_slot_expr(rarity_bits)}]) << 56 | shiftrightunsigned(xxhash64(word), 8), 0)"
    tokens = f"sort_array(array_distinct(transform(array_remove(split(line, ' '), ''), word -> {token})))"
    token_sets = lines.selectExpr(f"{_PLACE} AS place", f"{tokens} AS tokens")
    min_overlap = f"(bigint(size(tokens)) * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    token_sets = with_sql_columns(
        token_sets,
        length=f"int(size(tokens) - {min_overlap} + 1)",
        usual="((tokens[length - 1] >> 56) - 1) << 56",
    )
    blocking_tokens = (
        "slice(filter(slice(tokens, 1, length + 1), token -> token >= usual), 1, 2)"
    )
    odd_bit = "shiftleft(token >> 6 & 1, int(token & 63))"
    return token_sets.selectExpr(
        "monotonically_increasing_id() AS line_id",
        "place",
        "size(tokens) AS size",
        "xxhash64(tokens) AS set_hash",
        f"xxhash64(int(8 * ln(size(tokens))), {blocking_tokens}) AS family",
        "aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft(1L, int(token & 63))) AS bitmap",
        f"if(size(tokens) > {_LONG_LINE}, aggregate(tokens, 0L, (bits, token) -> bits ^ {odd_bit}), null) AS half",
        "slice(tokens, 1, length) AS prefix",
    )


def _with_first_occurrence(
    lines: DataFrame, key: str, count_threshold: int, *columns: str
) -> DataFrame:
    """Add ``first``, the earliest line's ``place`` and ``columns``, for each ``key`` with over ``count_threshold`` lines."""
    first_lines = aggregate(
        lines, [key], first=f"min(struct(place, {', '.join(columns)}))", n="count(*)"
    )
    first_lines, n_groups = materialize_with_count(
        first_lines.filter(f"n > {count_threshold}").drop("n"), "firsts"
    )
    return lookup_join(lines, first_lines, key, "left", at_most=n_groups)


def _candidate_filter_expr(threshold: Fraction) -> str:
    """Build the bitmap, length and positional filters for a pair whose first shared word is at ``rank_a``, ``rank_b``."""
    num = threshold.numerator
    denom = threshold.denominator
    total_size = "(bigint(size_a) + size_b)"
    bitmap_xor = "bitmap_a ^ bitmap_b"
    half_xor = "half_a ^ half_b"
    # Each word in the symmetric difference flips at most one bitmap bit (Sandes, Teodoro and Melo 2020).
    hamming = f"coalesce(bit_count({half_xor}) + bit_count({half_xor} ^ {bitmap_xor}), bit_count({bitmap_xor}))"
    length_filter = f"bigint(least(size_a, size_b)) * {denom} >= bigint(greatest(size_a, size_b)) * {num}"
    position_filter = f"bigint(least(size_a - rank_a, size_b - rank_b)) * {denom + num} >= {total_size} * {num}"
    return f"{hamming} * {denom + num} <= {total_size} * {denom - num} AND {length_filter} AND {position_filter}"


def _build_prefix_postings(lines: DataFrame, side: str) -> DataFrame:
    """Explode each line's prefix into one row per ``token``."""
    postings = lines.selectExpr(
        "line_id", "place.doc_no", *_SUMMARY, "posexplode(prefix) AS (rank, token)"
    )
    aliased_columns = (
        f"{name} AS {name}_{side}" for name in ("doc_no", *_SUMMARY, "rank")
    )
    return postings.selectExpr(
        "hash(token) AS token", f"line_id AS {side}", *aliased_columns
    )


def _self_join_candidates(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs with a self-join that indexes only the *head* of each prefix.

    The shorter line of a matching pair shares at least 2t / (1 + t) of its words, so the first shared word lies in
    roughly the rarer half of its prefix. The tails, which hold the most frequent words, are therefore never joined
    to each other. Heads and tails probe separately so that Spark reuses one shuffle of the heads for all three uses.
    """
    enable_skew_joins(lines.sparkSession)
    num, denom = threshold.as_integer_ratio()

    def in_head_expr(side: str) -> str:
        return f"bigint(size_{side} - rank_{side}) * {denom + num} >= bigint(size_{side}) * {2 * num}"

    probes = _build_prefix_postings(lines, "a")
    index = _build_prefix_postings(lines, "b").filter(in_head_expr("b")).hint("merge")
    head_pairs = probes.filter(in_head_expr("a")).join(index, "token").filter("a < b")
    tail_pairs = (
        probes.filter(f"NOT {in_head_expr('a')}")
        .join(index, "token")
        .filter("a != b AND size_b < size_a")
    )
    candidates = head_pairs.union(tail_pairs).filter(_candidate_filter_expr(threshold))
    return candidates.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _pair_with_earliest_in_group(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs between each line in a hot group and the group's earliest line."""
    members = _with_first_occurrence(
        lines, "family", _CROWD, "line_id", *_SUMMARY
    ).filter("first.line_id != line_id")
    pair_columns = {
        f"{name}_{side}": f"{qualifier}{name}"
        for side, qualifier in (("a", "first."), ("b", ""))
        for name in _SUMMARY
    }
    pairs = with_sql_columns(
        members, a="first.line_id", b="line_id", rank_a="0", rank_b="0", **pair_columns
    )
    return pairs.filter(_candidate_filter_expr(threshold)).select("a", "b")


def _pair_with_hot_groups(
    lines: DataFrame, hot_lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """Generate candidate pairs between ``lines`` and the ``hot_lines`` in the same or an earlier document."""
    postings, n_postings = materialize_with_count(
        _build_prefix_postings(hot_lines, "b"), "crowds"
    )
    candidates = lookup_join(
        _build_prefix_postings(lines, "a"), postings, "token", at_most=n_postings
    )
    return (
        candidates.filter(
            f"{_candidate_filter_expr(threshold)} AND doc_no_b <= doc_no_a"
        )
        .select("a", "b")
        .distinct()
    )


def _verified(
    pairs: DataFrame, lines: DataFrame, documents: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the later line's ``line_id`` and ``place`` for each pair whose exact Jaccard similarity meets the threshold."""
    pairs, n_pairs = materialize_with_count(pairs, "pairs")
    if not n_pairs:
        return lines.select("line_id", "place").limit(0)
    line_ids = pairs.selectExpr("explode(array(a, b)) AS line_id").distinct()
    locations = lookup_join(
        lines, line_ids, "line_id", "left_semi", at_most=2 * n_pairs
    ).select("line_id", "place.*")
    lines_by_doc = DocumentResults.store(
        aggregate(locations, DOC_KEY, wanted="collect_list(struct(line_id, line_no))"),
        "size(wanted)",
    )
    texts = deduplicate_by_key(
        lines_by_doc.onto(select_with_doc_key(documents, "text"), "inner")
    )
    select_lines_expr = "transform(wanted, one -> struct(one.line_id, one.line_no, lines[one.line_no] AS line))"
    split_texts = texts.selectExpr(
        *DOC_KEY, "wanted", rf"explode(array(split({_SPACED}, '\n'))) AS lines"
    )
    words = split_texts.selectExpr(*DOC_KEY, f"inline({select_lines_expr})").selectExpr(
        "line_id",
        f"{_PLACE} AS place",
        "array_remove(array_distinct(split(line, ' ')), '') AS words",
    )
    words = materialize(words, "words")
    for side in "ab":
        pairs = lookup_join(
            pairs, words.toDF(side, f"place_{side}", f"words_{side}"), side
        )
    overlap = "bigint(size(array_intersect(words_a, words_b)))"
    total_size = "(bigint(size(words_a)) + size(words_b))"
    meets_threshold = f"{overlap} * {sum(threshold.as_integer_ratio())} >= {total_size} * {threshold.numerator}"
    matches = pairs.filter(f"place_a != place_b AND {meets_threshold}")
    duplicates = matches.selectExpr(
        "if(place_a < place_b, b, a) AS line_id", "greatest(place_a, place_b) AS place"
    )
    return duplicates.distinct()
