"""Removes lines that are exact or near duplicates of an earlier line in the corpus.

The method is a deletion-neighbourhood join (Bocek et al., "Fast Similarity Search in Large
Dictionaries", 2007). A *variant* of a line has one wildcard position (*hole*) per allowed edit;
each hole is either a deleted character or a *gap* inserted between two characters. Two lines are
within the maximum edit distance if and only if they share a variant. Because a variant encodes its
hole positions, all lines that share it are near duplicates of each other. Each line is therefore
compared only with the earliest in its group, which avoids an all-pairs comparison.

A line has twice as many variants as characters, and nearly all are unique to that line. Variants
are therefore generated from coarse to fine: first with a large block around each hole deleted (half
of the line, for one edit), then with a small block, then with only the hole. Lines that share a
variant also share its coarser forms, so refining only the shared ones causes no false negatives.

The join runs at both character and word level, since near-duplicate paragraphs mostly differ by
whole words. Neither subsumes the other: a missing space is one character edit but two word edits.

Only built-in expressions are used. Variants are shuffled as hashes; only candidate lines are
shuffled as text.
"""

from abc import ABC, abstractmethod
from itertools import accumulate, combinations_with_replacement, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    split,
    sqrt,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from casario.llm.documents import (
    WORD,
    document_key,
    explode_lines,
    restore_with_text,
    stash_input_columns,
    sanitized_text,
    remove_lines,
)
from casario.operators.hot_keys import salted_lookup_join, with_group_aggregates
from casario.operators.lookup import lookup_join
from casario.operators.parsing import with_columns_no_pushdown
from casario.sinks.scratch import materialize

# A variant is split into cells of fan_out ** level positions; cells containing a hole are deleted.
_COARSE, _MIDDLE, _EXACT = 2, 1, 0

# In shorter lines, one word edit changes the meaning too much: "the cat sat" vs. "the dog sat".
MIN_WORDS = 4

# Characters other than a space that delimit a `WORD` within a line.
_OTHER_WHITE_SPACE = "\t\v\f\r"


def find_duplicate_lines(
    documents: DataFrame,
    max_edits: int = 1,
    max_word_edits: int = 1,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, zero-based `removed_lines` and deduplicated `text`.

    A line is removed if any earlier line, kept or not, is within `max_edits` character insertions,
    deletions or substitutions. If both lines have at least `min_words` words, it is also removed
    when they are within `max_word_edits` word edits, ignoring whitespace differences.

    Lines are ordered by `doc_id` (nulls last), then by a hash of the document text, then by line
    number. Results are exact for any thresholds, but a candidate line's variant count can grow as
    characters ** `max_edits` and as words ** `max_word_edits`.

    Blank lines and null or empty texts are left unchanged. Long lines are compared in full. Rows
    with the same id and text count as one document, and each gets the same result. No row is
    dropped, even if all its lines are removed. Other columns are ignored, and empty input returns
    no rows.
    """
    keyed_df = documents.select(document_key(), "text")
    variants = _CharacterVariants(max_edits), _WordVariants(max_word_edits, min_words)
    deduplicated = _deduplicate_lines(keyed_df, documents, *variants)
    return deduplicated.select("document.doc_id", "removed_lines", "text")


def remove_duplicate_lines(
    documents: DataFrame,
    max_edits: int = 1,
    max_word_edits: int = 1,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Deduplicate `text` as in `find_duplicate_lines`, preserving all rows and other columns."""
    keyed_df = stash_input_columns(documents, document_key(), "text")
    variants = _CharacterVariants(max_edits), _WordVariants(max_word_edits, min_words)
    return restore_with_text(
        _deduplicate_lines(keyed_df, documents, *variants), documents
    )


def _deduplicate_lines(
    keyed_df: DataFrame,
    documents: DataFrame,
    char_variants: "_Variants",
    word_variants: "_Variants",
) -> DataFrame:
    first_occurrences = _find_first_occurrences(documents, char_variants, word_variants)
    candidates = _find_candidates(documents, first_occurrences)
    near_duplicates = _find_near_duplicates(
        char_variants.among(candidates, 0), char_variants
    ).union(
        _find_word_near_duplicates(
            word_variants.among(candidates, char_variants.coarse_count), word_variants
        )
    )
    kept_lines = (
        first_occurrences.join(near_duplicates, "line_id", "left_anti")
        .groupBy(col("place.document").alias("document"))
        .agg(collect_list("place.line_number").alias("kept_lines"))
    )
    lines = split(sanitized_text(), "\n")
    non_blank_indices = array_compact(
        transform(lines, lambda line, index: when(line.rlike(WORD), index))
    )
    return (
        lookup_join(keyed_df, kept_lines, ["document"], "left")
        .withColumn(
            "removed_lines",
            array_except(non_blank_indices, coalesce("kept_lines", array())),
        )
        .withColumn("text", remove_lines(col("text"), col("removed_lines")))
    )


class _Variants(ABC):
    """Builds deletion-variant expressions over `units`, `size`, `cell_n` and `gaps_n` columns.

    `units` holds a line's characters or words, and `size` is their count. `cell_n` is the cell
    containing hole n. Each hole occupies one position. `gaps_n` counts the gaps up to and including
    hole n, which is how far the text after that hole is shifted.
    """

    def __init__(self, max_edits: int):
        if max_edits < 1:
            raise ValueError("max_edits and max_word_edits must be at least 1")
        self.holes = max_edits
        self._cell_names = [f"cell_{hole}" for hole in range(max_edits)]
        self._gap_names = [f"gaps_{hole}" for hole in range(max_edits)]
        self.names = [*self._cell_names, *self._gap_names]
        self._cells = list(map(col, self._cell_names))
        self._gaps = list(map(col, self._gap_names))
        # Use one more cell than holes so that every coarse variant retains at least one cell.
        self._coarse = [
            [lit(value) for value in (*cells, *accumulate(gap_flags))]
            for cells in combinations_with_replacement(range(max_edits + 1), max_edits)
            for gap_flags in product((0, 1), repeat=max_edits)
        ]
        self.coarse_count = len(self._coarse)

    @abstractmethod
    def units(self, line: Column) -> Column:
        """Convert a line to its sequence of edit units (characters or words)."""

    @abstractmethod
    def size(self, units: Column) -> Column:
        """Return the number of units."""

    @abstractmethod
    def first(self, units: Column, count: Column) -> Column:
        """Return up to `count` leading units, or none if `count` is negative."""

    @abstractmethod
    def last(self, units: Column, count: Column) -> Column:
        """Return up to `count` trailing units, or none if `count` is negative."""

    @abstractmethod
    def are_within(self, left: Column, right: Column, max_edits: int) -> Column:
        """Check whether the edit distance between two unit sequences is at most `max_edits`."""

    def with_units(self, lines: DataFrame) -> DataFrame:
        """Add the `units` and `size` columns for each `line`."""
        units_df = lines.withColumn("units", self.units(col("line")))
        return units_df.withColumn("size", self.size(col("units")))

    def among(self, candidates: DataFrame, offset: int) -> DataFrame:
        """Select this variant type's candidates, rebasing `coarse` indices from `offset` to 0."""
        indices = transform("coarse", lambda index: index - offset)
        valid_indices = F.filter(
            indices, lambda index: index.between(0, self.coarse_count - 1)
        )
        return candidates.withColumn("coarse", valid_indices).filter(
            F.size("coarse") > 0
        )

    def coarse_keys(self) -> Column:
        """Return the hash keys of all coarse variants of a line."""
        holes = self.holes
        return array(
            *(self._key(_COARSE, spec[:holes], spec[holes:]) for spec in self._coarse)
        )

    def coarse_variant(self, index: Column) -> Column:
        """Return the variant at `index` in `coarse_keys` as a struct."""
        structs = (
            struct(
                *(
                    value.alias(name)
                    for name, value in zip(self.names, spec, strict=True)
                )
            )
            for spec in self._coarse
        )
        return array(*structs)[index]

    def refined(self, variants: DataFrame, level: int) -> DataFrame:
        """Expand variants of the next coarser level into those of `level` and add their `key`."""
        fan_out = self._fan_out(self._gaps)
        width = self._width(level, self._gaps)
        for name, cell in zip(self._cell_names, self._cells, strict=True):
            child_cells = sequence(cell * fan_out, (cell + 1) * fan_out - 1)
            variants = variants.withColumn(name, explode(child_cells))
            variants = variants.filter(cell * width < self._places(self._gaps))
        for cell, next_cell in pairwise(self._cells):
            variants = variants.filter(
                cell < next_cell if level == _EXACT else cell <= next_cell
            )
        return variants.withColumn("key", self._key(level, self._cells, self._gaps))

    def untouched_ends(self) -> Column:
        """Return the number of units before an exact variant's first hole and after its last."""
        head = self._cells[0]
        tail = self._places(self._gaps) - 1 - self._cells[-1]
        return struct(
            (head + tail).alias("both"), head.alias("head"), tail.alias("tail")
        )

    def _places(self, gaps: list[Column]) -> Column:
        return col("size") + gaps[-1]

    def _fan_out(self, gaps: list[Column]) -> Column:
        return ceil(sqrt(self._places(gaps) / (self.holes + 1))).cast("int")

    def _width(self, level: int, gaps: list[Column]) -> Column:
        fan_out = self._fan_out(gaps)
        return {_COARSE: fan_out * fan_out, _MIDDLE: fan_out, _EXACT: lit(1)}[level]

    def _key(self, level: int, cells: list[Column], gaps: list[Column]) -> Column:
        units = col("units")
        width = self._width(level, gaps)
        *suffixes, tail = [
            self.last(units, col("size") + shift - (cell + 1) * width)
            for cell, shift in zip(cells, gaps, strict=True)
        ]
        lengths = [
            (next_cell - cell - 1) * width for cell, next_cell in pairwise(cells)
        ]
        segments = map(self.first, [units, *suffixes], [cells[0] * width, *lengths])
        return xxhash64(self._places(gaps), *cells, *segments, tail)


class _CharacterVariants(_Variants):
    def units(self, line: Column) -> Column:
        return line

    def size(self, units: Column) -> Column:
        return length(units)

    def first(self, units: Column, count: Column) -> Column:
        return F.left(units, count)

    def last(self, units: Column, count: Column) -> Column:
        return F.right(units, count)

    def are_within(self, left: Column, right: Column, max_edits: int) -> Column:
        return levenshtein(left, right, max_edits) >= 0


class _WordVariants(_Variants):
    """Word-level variants, with the words stored as one string separated by single spaces.

    An array would require a regex match and an object for every word in the corpus, plus a copy
    and a hash of each word for every variant.
    """

    def __init__(self, max_edits: int, min_words: int):
        super().__init__(max_edits)
        self._min_words = min_words

    def coarse_keys(self) -> Column:
        return when(col("size") >= self._min_words, super().coarse_keys()).otherwise(
            array()
        )

    def units(self, line: Column) -> Column:
        for character in _OTHER_WHITE_SPACE:
            line = replace(line, lit(character), lit(" "))
        line = trim(line)
        return when(line.contains("  "), regexp_replace(line, "  +", " ")).otherwise(
            line
        )

    def size(self, units: Column) -> Column:
        return octet_length(units) - octet_length(replace(units, lit(" "))) + 1

    def first(self, units: Column, count: Column) -> Column:
        return call_function(
            "substring_index", units, lit(" "), greatest(count, lit(0))
        )

    def last(self, units: Column, count: Column) -> Column:
        return call_function(
            "substring_index", units, lit(" "), -greatest(count, lit(0))
        )

    def are_within(self, left: Column, right: Column, max_edits: int) -> Column:
        # An empty string splits into [""], which has the same edit distance to other words as [].
        return _arrays_within_edit_distance(
            split(left, " "), split(right, " "), max_edits
        )


def _arrays_within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the edit distance between two word arrays is at most `max_edits`.

    `levenshtein` does not support arrays, so recursively try each edit type at the first mismatch.
    """
    if max_edits == 0:
        return left == right
    are_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    first_mismatch = array_position(are_equal, False).cast("int")

    def get_suffix(words: Column, skip: int) -> Column:
        return F.slice(words, greatest(first_mismatch + skip, lit(1)), F.size(words))

    suffix_pairs = (
        struct(
            get_suffix(left, left_skip).alias("one"),
            get_suffix(right, right_skip).alias("other"),
        )
        for left_skip, right_skip in ((1, 1), (1, 0), (0, 1))
    )
    return exists(
        array(*suffix_pairs),
        lambda pair: _arrays_within_edit_distance(
            pair["one"], pair["other"], max_edits - 1
        ),
    )


def _find_first_occurrences(
    documents: DataFrame, char_variants: _Variants, word_variants: _Variants
) -> DataFrame:
    """Return each distinct line's `line_id`, first `place` and `coarse_keys`, without its text."""
    # Use two hashes, since a single 64-bit hash would have collisions at a hundred billion lines.
    first_hash = xxhash64("line")
    second_hash = xxhash64(octet_length("line"), "line")
    lines = char_variants.with_units(explode_lines(documents))
    return materialize(
        word_variants.with_units(
            lines.withColumn("character_keys", char_variants.coarse_keys())
        )
        .select(
            first_hash.alias("one"),
            second_hash.alias("other"),
            struct("document", "line_number").alias("place"),
            concat("character_keys", word_variants.coarse_keys()).alias("coarse_keys"),
        )
        .groupBy("one", "other")
        .agg(F.min("place").alias("place"), F.first("coarse_keys").alias("coarse_keys"))
        .select(monotonically_increasing_id().alias("line_id"), "place", "coarse_keys")
    )


def _filter_shared_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose `key` also occurs with a different `line_id`."""
    aggs = {"lowest": F.min("line_id"), "highest": F.max("line_id")}
    return (
        with_group_aggregates(df, ["key"], aggs)
        .filter("lowest < highest")
        .drop("key", *aggs)
    )


def _find_candidates(documents: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Return the lines that share a `coarse` variant with another line, joined with their text."""
    variant_keys = first_occurrences.select(
        "line_id", posexplode("coarse_keys").alias("number", "key")
    )
    candidates_by_doc = (
        _filter_shared_keys(variant_keys)
        .groupBy("line_id")
        .agg(collect_list("number").alias("coarse"))
        .join(first_occurrences, "line_id")
        .groupBy(col("place.document").alias("document"))
        .agg(collect_list(struct("line_id", "place", "coarse")).alias("wanted"))
    )
    texts = lookup_join(
        documents.select(document_key(), sanitized_text()),
        candidates_by_doc,
        ["document"],
    )

    def with_line(candidate: Column) -> Column:
        return candidate.withField(
            "line", col("lines")[candidate["place"]["line_number"]]
        )

    return materialize(
        with_columns_no_pushdown(texts, {"lines": split("text", "\n")})
        .select(inline(transform("wanted", with_line)))
        .dropDuplicates(["line_id"])
    )


def _find_word_near_duplicates(
    candidates: DataFrame, word_variants: _Variants
) -> DataFrame:
    """Return the `line_id` of each word-level near duplicate.

    Lines that differ only in whitespace share all variants, so only the earliest is passed to
    `_find_near_duplicates`; the rest are marked as duplicates directly.
    """
    distinct_lines = materialize(
        candidates.groupBy(word_variants.units(col("line")).alias("line"))
        .agg(min_by(struct("line_id", "place", "coarse"), "place").alias("earliest"))
        .select("line", "earliest.*")
    )
    whitespace_duplicates = candidates.select("line_id").join(
        distinct_lines, "line_id", "left_anti"
    )
    return whitespace_duplicates.union(
        _find_near_duplicates(distinct_lines, word_variants)
    )


def _find_near_duplicates(candidates: DataFrame, variants: _Variants) -> DataFrame:
    """Return the `line_id` of each candidate within the maximum edit distance of an earlier one."""
    coarse_df = variants.with_units(candidates).select(
        "*", inline(transform("coarse", variants.coarse_variant))
    )
    middle_df = materialize(
        variants.refined(coarse_df, _MIDDLE).select("key", "line_id", *variants.names)
    )
    shared_df = variants.with_units(
        _filter_shared_keys(middle_df).join(candidates, "line_id")
    )
    exact_df = materialize(
        variants.refined(shared_df, _EXACT).select(
            "key", "line_id", "place", variants.untouched_ends().alias("untouched")
        )
    )
    candidate_pairs = materialize(
        with_group_aggregates(
            exact_df, ["key"], {"earlier_id": min_by("line_id", "place")}
        )
        .filter(col("earlier_id") != col("line_id"))
        .groupBy("line_id", "earlier_id")
        .agg(F.max("untouched").alias("untouched"))
    )
    earlier_lines = candidates.select(
        col("line_id").alias("earlier_id"), col("line").alias("earlier")
    )
    pairs = salted_lookup_join(
        candidate_pairs, earlier_lines, ["earlier_id"], ["line_id"]
    )
    return (
        pairs.join(candidates, "line_id")
        .filter(_is_within_edit_distance(variants))
        .select("line_id")
    )


def _is_within_edit_distance(variants: _Variants) -> Column:
    """Verify a hash-matched candidate pair against the actual text.

    A common prefix and suffix do not affect edit distance, so it is computed on the middle only.
    """
    prefix_length = col("untouched.head")
    suffix_length = col("untouched.tail")

    def split_units(units: Column) -> Column:
        remaining = variants.size(units) - prefix_length
        return struct(
            variants.first(units, prefix_length).alias("head"),
            variants.first(
                variants.last(units, remaining), remaining - suffix_length
            ).alias("middle"),
            variants.last(units, suffix_length).alias("tail"),
        )

    def is_near_duplicate(pair: Column) -> Column:
        left, right = pair[0], pair[1]
        return (
            (left["head"] == right["head"])
            & (left["tail"] == right["tail"])
            & variants.are_within(left["middle"], right["middle"], variants.holes)
        )

    line_pair = array(variants.units(col("line")), variants.units(col("earlier")))
    # The single-element array binds the pair to a lambda variable, so each line is split only once.
    return exists(array(transform(line_pair, split_units)), is_near_duplicate)
