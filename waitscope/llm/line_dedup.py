"""Line-level deduplication: remove blocks of lines that appear in an earlier document.

Lines are compared by hash only. Each document containing a rare line is paired with the first
document containing it (its ``partner``), so there are fewer pairs than lines. Each pair is aligned
with patience diff. Common lines generate no pairs: they would skew the join towards one partner,
and are known duplicates anyway. Runs of them are removed from all but their first document.

A long document may be the partner of many short ones. Only the shared lines are shuffled to each,
so the cost of a pair is roughly proportional to its shorter document.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitscope.llm.batches import stream_groups, temp_column_name
from waitscope.llm.patience import find_common_blocks
from waitscope.operators.checkpoints import checkpoint_as_parquet
from waitscope.operators.joins import salted_lookup

# The text hash (version) distinguishes rows that share an id.
_DOCUMENT_KEY = ["doc_id", "version"]
_PARTNER_KEY = ["partner", "partner_version"]

# Partners over this many lines longer than a document are pruned to shared lines (same result).
_ABRIDGE_LINES = 1000


def remove_repeated_blocks(
    documents: DataFrame, min_block_chars: int = 20, max_rare_holders: int = 100
) -> DataFrame:
    """Remove duplicate blocks from ``text``, and add ``n_removed_lines`` and ``n_removed_chars``.

    Documents are ordered by ``doc_id``. Lines are trimmed before comparison. Blank lines are not
    compared or counted, and are kept or removed with the preceding line. A block is removed only if
    its lines total at least ``min_block_chars``, so an isolated short line is kept. A line is rare
    if it appears in at most ``max_rare_holders`` documents. The first document containing a line
    keeps it, and duplicates within a single text are ignored.

    All rows are returned; a text with every line removed becomes empty. Null texts stay null, and
    rows with a null id are excluded from matching. Rows sharing an id are not deduplicated against
    each other, and identical rows get the same result.
    """
    signatures = checkpoint_as_parquet(_line_signatures(documents))
    sources = checkpoint_as_parquet(_find_line_sources(signatures, max_rare_holders))
    candidates = sources.select(*_DOCUMENT_KEY, "common").join(
        signatures, _DOCUMENT_KEY
    )
    removal_masks = stream_groups(
        candidates.unionByName(
            _partner_signatures(sources, signatures), allowMissingColumns=True
        ),
        _DOCUMENT_KEY,
        "partner",
        partial(_mark_repeated_lines, min_block_chars),
        "doc_id long, version long, repeated array<boolean>",
    )
    return _remove_marked_lines(documents, removal_masks)


def _split_lines() -> Column:
    """Split ``text`` at each newline that is followed by a non-blank line."""
    return F.split("text", r"\n(?=[\x20\t\x0B-\r]*+[^\x20\t-\r])")


def _line_signatures(documents: DataFrame) -> DataFrame:
    """Compute the hash and length of every trimmed line for each distinct document."""
    trimmed = F.transform(
        _split_lines(), lambda line: F.btrim(line, F.lit(" \t\n\v\f\r"))
    )
    return (
        documents.filter("doc_id IS NOT NULL AND text IS NOT NULL")
        .withColumn("doc_id", F.col("doc_id").cast("long"))
        .select("doc_id", F.xxhash64("text").alias("version"), trimmed.alias("lines"))
        .select(
            *_DOCUMENT_KEY,
            F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
            F.transform("lines", lambda line: F.length(line)).alias("sizes"),
        )
        .distinct()
    )


def _find_line_sources(outlines: DataFrame, max_rare_holders: int) -> DataFrame:
    """Collect the partners and common lines of each document that repeats an earlier one's lines."""
    line_hashes = F.array_except("hashes", F.array(F.xxhash64(F.lit(""))))
    with_line_counts = outlines.withColumn("n_lines", F.size("hashes"))
    doc_lines = with_line_counts.select(
        *_DOCUMENT_KEY, "n_lines", F.explode(line_hashes).alias("line")
    )
    shared_lines = (
        doc_lines.groupBy("line")
        .agg(F.min("doc_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    is_rare = F.col("holders") <= max_rare_holders
    return (
        salted_lookup(doc_lines, shared_lines, ["line"], "doc_id")
        .filter("doc_id > first_holder")
        .groupBy(*_DOCUMENT_KEY, "n_lines")
        .agg(
            F.collect_set(F.when(is_rare, F.col("first_holder"))).alias("partners"),
            F.collect_set(F.when(~is_rare, F.col("line"))).alias("common"),
        )
    )


def _partner_signatures(sources: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return the partner's line ``hashes``, full or pruned, for each (document, partner) pair."""
    pairs = sources.select(
        *_DOCUMENT_KEY, "n_lines", F.explode("partners").alias("partner")
    )
    partners = outlines.select(*_DOCUMENT_KEY, "hashes", F.size("hashes")).toDF(
        *_PARTNER_KEY, "hashes", "partner_lines"
    )
    should_prune = F.col("partner_lines") > F.col("n_lines") + _ABRIDGE_LINES
    unpruned = pairs.join(partners, "partner").filter(~should_prune)

    long_partners = partners.filter(F.col("partner_lines") > _ABRIDGE_LINES)
    pair_key = [*_DOCUMENT_KEY, *_PARTNER_KEY, "partner_lines"]
    line_positions = long_partners.select(
        *_PARTNER_KEY, F.posexplode("hashes").alias("place", "line")
    )
    pruned = (
        pairs.join(long_partners.drop("hashes"), "partner")
        .filter(should_prune)
        .join(outlines, _DOCUMENT_KEY)
        .select(*pair_key, F.explode(F.array_distinct("hashes")).alias("line"))
        .join(line_positions, [*_PARTNER_KEY, "line"])
        .groupBy(*pair_key)
        .agg(F.sort_array(F.collect_list(F.struct("place", "line"))).alias("shared"))
        .withColumn(
            "hashes", _with_gap_markers(F.col("shared"), F.col("partner_lines"))
        )
    )
    columns = [*_DOCUMENT_KEY, "partner", "hashes"]
    return unpruned.select(columns).union(pruned.select(columns))


def _with_gap_markers(shared_lines: Column, n_lines: Column) -> Column:
    """Return the hashes of ``shared_lines`` in order, with one null per run of omitted lines."""
    gap = F.array(F.lit(None).cast("long"))

    def mark_gap(pos: Column, next_pos: Column) -> Column:
        return F.slice(gap, 1, (next_pos > pos + 1).cast("int"))

    def prepend_gap_marker(entry: Column, index: Column) -> Column:
        prev_pos = F.coalesce(F.get(shared_lines, index - 1)["place"], F.lit(-1))
        return F.array_append(mark_gap(prev_pos, entry["place"]), entry["line"])

    last_pos = F.element_at(shared_lines, -1)["place"]
    return F.concat(
        F.flatten(F.transform(shared_lines, prepend_gap_marker)),
        mark_gap(last_pos, n_lines),
    )


def _mark_repeated_lines(
    min_block_chars: int, outlines: Iterator[dict]
) -> Iterator[dict]:
    """Mark lines for removal. ``outlines`` yields the document's signature, then its partners'."""
    document = next(outlines)
    removal_mask = [False] * len(document["hashes"])
    char_offsets = [0, *accumulate(document["sizes"])]
    for block in _find_repeated_blocks(
        document["hashes"], set(document["common"]), outlines
    ):
        if char_offsets[block[-1] + 1] - char_offsets[block[0]] >= min_block_chars:
            removal_mask[block[0] : block[-1] + 1] = [True] * len(block)
    if any(removal_mask):
        yield {
            "doc_id": document["doc_id"],
            "version": document["version"],
            "repeated": removal_mask,
        }


def _find_repeated_blocks(
    lines: list[int], common_lines: set[int], partners: Iterator[dict]
) -> Iterator[list[int]]:
    """Yield the positions of each run of common lines and each block shared with a partner."""
    for is_common, run in groupby(
        range(len(lines)), lambda pos: lines[pos] in common_lines
    ):
        if is_common:
            yield list(run)

    positions_by_line: dict[int, list[int]] = {}
    for pos, line in enumerate(lines):
        positions_by_line.setdefault(line, []).append(pos)
    for partner in partners:
        # Diff only shared lines and the breaks after them, to limit the cost of many partners.
        shared_positions = {
            pos
            for line in set(partner["hashes"])
            for pos in positions_by_line.get(line, ())
        }
        positions = sorted(
            shared_positions
            | {pos + 1 for pos in shared_positions if pos + 1 < len(lines)}
        )
        for block in find_common_blocks(
            [lines[pos] for pos in positions], partner["hashes"]
        ):
            yield positions[block.start : block.stop]


def _remove_marked_lines(documents: DataFrame, removal_masks: DataFrame) -> DataFrame:
    doc_id_col, version_col, mask_col, text_col = (temp_column_name() for _ in range(4))
    join_condition = (F.col("doc_id") == F.col(doc_id_col)) & (
        F.xxhash64("text") == F.col(version_col)
    )
    masked_lines = F.zip_with(
        _split_lines(), mask_col, lambda line, is_duplicate: F.when(~is_duplicate, line)
    )
    deduplicated_text = F.array_join(masked_lines, "\n")
    n_removed_lines = F.array_size(F.array_remove(mask_col, False))
    return (
        documents.join(
            removal_masks.toDF(doc_id_col, version_col, mask_col),
            join_condition,
            "left",
        )
        .withColumn(
            text_col,
            F.when(F.col(mask_col).isNull(), F.col("text")).otherwise(
                deduplicated_text
            ),
        )
        .withColumns(
            {
                "text": F.col(text_col),
                "n_removed_lines": F.zeroifnull(n_removed_lines),
                "n_removed_chars": F.zeroifnull(F.length("text") - F.length(text_col)),
            }
        )
        .drop(doc_id_col, version_col, mask_col, text_col)
    )
