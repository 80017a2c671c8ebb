"""Document fingerprints from which the paragraphs that differ between two versions can be recovered.

A fingerprint is an invertible Bloom lookup table (IBLT) of the document's paragraph digests (Eppstein, Goodrich,
Uyeda and Varghese, "What's the difference?", SIGCOMM 2011). Each digest is added to one cell in each of three
subtables of ``width`` cells. Subtracting two tables cancels the shared paragraphs. The difference can be
decoded by peeling if it has at most about twice ``width`` digests, regardless of document length.

A paragraph is a non-blank line, and a document is treated as a set of paragraphs: order and duplicates are
ignored. A null text has no paragraphs. All functions build column expressions and require no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    btrim,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    pmod,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from wardlake.functions.columns import constant

SKETCH_WIDTH = 16
WIDTH_GROWTH_FACTOR = 4
_N_SUBTABLES = 3
_PEELING_ROUNDS = 20
# After this many retries, the cell count far exceeds the paragraph count of any text Spark can store.
_MAX_RETRIES = 16
_COMPARISON_SCHEMA = "struct<removed: array<bigint>, added: array<bigint>, likeness: double, width: bigint>"


def paragraph_digests(text: Column) -> Column:
    """Return the distinct ``xxhash64`` digests of a text's paragraphs, excluding line endings."""
    lines = split(replace(coalesce(text, lit("")), lit("\r\n"), lit("\n")), "\n")
    paragraphs = F.filter(lines, lambda line: btrim(line, lit(" \t\x0b\x0c\r")) != "")
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def fingerprint(text: Column, width: int = SKETCH_WIDTH) -> Column:
    """Serialize a text's IBLT as ``width:paragraphs``, then ``place:n:digests:checks`` for each non-empty cell."""

    def serialize(digests: Column) -> Column:
        cells = _sum_cells(_entries(digests, 1, lit(width).cast("bigint")))
        cell_strings = transform(
            cells,
            lambda cell: concat_ws(":", cell.place, cell.n, cell.digests, cell.checks),
        )
        return concat_ws(" ", concat_ws(":", lit(width), size(digests)), cell_strings)

    return _let(paragraph_digests(text), serialize)


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Subtract two fingerprints and decode the digests of the paragraphs that differ.

    Returns a struct of the sorted ``removed`` and ``added`` digests, the table ``width``, and ``likeness``: the
    Jaccard similarity of the two paragraph sets, or 1 if both are empty. Returns null if the versions
    differ too much for the width, if the widths differ, or if either fingerprint is null.
    """
    difference = concat(_parse_cells(old, 1), _parse_cells(new, -1))
    n_old = substring_index(substring_index(old, " ", 1), ":", -1).cast("int")
    return when(
        _parse_width(old) == _parse_width(new),
        _peel(difference, n_old, _parse_width(old)),
    )


def compare_versions(
    old: Column, new: Column, old_text: Column, new_text: Column
) -> Column:
    """Like ``compare_fingerprints``, but never null: on failure, rebuild the sketches with increasing widths."""

    def retry_with_wider_sketches(digests: Column) -> Column:
        def try_decode(result: Column, factor: Column) -> Column:
            width = (
                coalesce(_parse_width(old), lit(SKETCH_WIDTH).cast("bigint")) * factor
            )
            difference = concat(
                _entries(digests.old, 1, width), _entries(digests.new, -1, width)
            )
            return coalesce(result, _peel(difference, size(digests.old), width))

        factors = constant(
            [WIDTH_GROWTH_FACTOR**attempt for attempt in range(1, _MAX_RETRIES + 1)],
            "array<bigint>",
        )
        return aggregate(factors, lit(None).cast(_COMPARISON_SCHEMA), try_decode)

    digests = _struct(old=paragraph_digests(old_text), new=paragraph_digests(new_text))
    return coalesce(
        compare_fingerprints(old, new), _let(digests, retry_with_wider_sketches)
    )


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return transform(array(value), body)[0]


def _cell(
    index: Column, count: Column, digest_xor: Column, checksum_xor: Column
) -> Column:
    """Build an IBLT cell from its index, digest count, XOR of digests and XOR of their checksums."""
    return _struct(place=index, n=count, digests=digest_xor, checks=checksum_xor)


def _checksum(digest: Column) -> Column:
    return xxhash64(digest, lit(_N_SUBTABLES))


def _entries(digests: Column, sign: int, width: Column) -> Column:
    """Return the cell entries that insert ``digests`` into a table, or delete them if ``sign`` is -1."""

    def build_cells(digest: Column) -> Column:
        indices = (
            pmod(xxhash64(digest, lit(table)), width) + width * table
            for table in range(_N_SUBTABLES)
        )
        return array(
            *(_cell(index, lit(sign), digest, _checksum(digest)) for index in indices)
        )

    return flatten(transform(digests, build_cells))


def _sum_cells(entries: Column) -> Column:
    """Aggregate entries by cell index and drop the cells that cancel out."""

    def merge_cells(acc: Column, cell: Column) -> Column:
        digest_xor = acc.digests.bitwiseXOR(cell.digests)
        checksum_xor = acc.checks.bitwiseXOR(cell.checks)
        return _cell(acc.place, acc.n + cell.n, digest_xor, checksum_xor)

    def sum_runs(ordered: Column) -> Column:
        def find_run_boundaries(offset: int) -> Column:
            def is_boundary(i: Column) -> Column:
                return (i < size(ordered)) & ~ordered[i].place.eqNullSafe(
                    get(ordered, i + offset).place
                )

            return F.filter(sequence(lit(0), size(ordered)), is_boundary)

        def sum_run(first: Column, last: Column) -> Column:
            return aggregate(
                F.slice(ordered, first + 2, last - first), ordered[first], merge_cells
            )

        return zip_with(find_run_boundaries(-1), find_run_boundaries(1), sum_run)

    return F.filter(
        _let(sort_array(entries), sum_runs),
        lambda cell: (cell.n != 0) | cell.checks.cast("boolean"),
    )


def _peel(difference: Column, n_old: Column, width: Column) -> Column:
    """Decode an IBLT by repeatedly removing digests in pure (single-digest) cells, which may make others pure."""

    def peel_pure_cells(state: Column, cells: Column) -> Column:
        def find_pure_digests(sign: int) -> Column:
            pure_cells = F.filter(
                cells,
                lambda cell: (cell.n == sign)
                & (cell.checks == _checksum(cell.digests)),
            )
            return array_distinct(pure_cells.digests)

        def update_state(decoded: Column) -> Column:
            return _struct(
                entries=concat(
                    cells,
                    _entries(decoded.removed, -1, width),
                    _entries(decoded.added, 1, width),
                ),
                removed=concat(state.removed, decoded.removed),
                added=concat(state.added, decoded.added),
                has_ended=size(decoded.removed) + size(decoded.added) == 0,
            )

        return _let(
            _struct(removed=find_pure_digests(1), added=find_pure_digests(-1)),
            update_state,
        )

    def run_round(state: Column, _: Column) -> Column:
        peeled = _let(
            _sum_cells(state.entries), lambda cells: peel_pure_cells(state, cells)
        )
        return when(state.has_ended, state).otherwise(peeled)

    def build_result(state: Column) -> Column:
        similarity = coalesce(
            try_divide(n_old - size(state.removed), n_old + size(state.added)), lit(1.0)
        )
        digests = {
            "removed": sort_array(state.removed),
            "added": sort_array(state.added),
        }
        return when(
            size(state.entries) == 0,
            _struct(**digests, likeness=similarity, width=width),
        )

    empty_array = array().cast("array<bigint>")
    initial_state = _struct(
        entries=difference, removed=empty_array, added=empty_array, has_ended=lit(False)
    )
    return aggregate(
        array_repeat(lit(0), _PEELING_ROUNDS), initial_state, run_round, build_result
    )


def _parse_width(serialized: Column) -> Column:
    return substring_index(serialized, ":", 1).cast("bigint")


def _parse_cells(serialized: Column, sign: int) -> Column:
    """Parse a fingerprint's cells, negating their counts if ``sign`` is -1."""

    def build_cell(fields: Column) -> Column:
        return _cell(fields[0], fields[1].cast("int") * sign, fields[2], fields[3])

    cell_strings = F.filter(split(serialized, " "), lambda _, index: index > 0)
    return transform(
        transform(cell_strings, lambda text: split(text, ":").cast("array<bigint>")),
        build_cell,
    )
