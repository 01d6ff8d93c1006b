"""Fuzzy line deduplication: near-equal lines are linked and one line of each group stays.

Lines are compared by their sets of character shingles.  MinHash signatures
are cut into bands; lines that agree on a band are candidates, confirmed by
the exact Jaccard similarity of the full sets, and linked by a distributed
union-find.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trifold.llm import arrays
from trifold.llm.sieve import passes, sieve
from trifold.llm.similar_sets import LEAF, groups_of_the_rest, stars, verified_links
from trifold.operators.components import connected_components
from trifold.session import reliable_checkpoint

CHARS = 5  # a changed letter costs as many shingles, so short ones keep lines of 50 characters linked
BANDS, ROWS = 11, 4  # at similarity 0.8 a pair shares a band with probability 0.997
RECENT = 1 << 18  # lines that a task remembers, so as not to hash equal ones again


def char_shingler(k: int):
    """Shingler for lines: the distinct hashed runs of ``k`` characters of each line."""

    def of(column: pa.Array):
        for _, data, offsets in arrays.text_slices(column):
            hashes, first = arrays.char_shingles(data, offsets, k)
            for a, b in zip(first[:-1], first[1:]):
                yield arrays.distinct(hashes[a:b])

    return of


def signatures(hashes: np.ndarray, sizes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """MinHash signature of ``n`` values for each run of ``sizes`` shingle hashes, from one permutation, and how many are its own.

    The hashes of a line fall into ``n`` bins, and each bin keeps its lowest.
    An empty bin takes the value of the next full one, scrambled by the
    distance, so short lines compare like long ones.
    """
    lines = np.repeat(np.arange(len(sizes)) * n, sizes)
    bins = ((hashes & np.uint64(2**32 - 1)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)  # low bits; high ones order
    empty = np.uint64(2**64 - 1)
    lowest = np.full(len(sizes) * n, empty, np.uint64)
    np.minimum.at(lowest, lines + bins, hashes)
    lowest = lowest.reshape(-1, n)
    own = (lowest != empty).sum(1)
    short = np.flatnonzero((lowest == empty).any(1))
    given = lowest[short]
    filled = given.copy()
    for step in range(1, n):
        bare = filled == empty
        if not bare.any():
            break
        ahead = np.roll(given, -step, 1)
        filled = np.where(bare & (ahead != empty), arrays.mix(ahead, step), filled)
    lowest[short] = filled
    return lowest, own


def line_bands(lines: DataFrame, chars: int, bands: int, rows: int) -> DataFrame:
    """``(id, bands, sketch)`` of ``lines (id, text)``; no row for an empty line.

    ``bands`` holds a hash of every band of the MinHash signature, ``sketch``
    half a byte of each of its values and the number that are not borrowed.
    Of lines with one ``id``, those that a task has seen lately are skipped.
    """

    def run(batches):
        recent = np.arange(RECENT) ^ 1  # holds no id that belongs in its place
        for batch in batches:
            ids = batch.column("id").to_numpy()
            new = np.zeros(len(ids), bool)
            new[np.unique(ids, return_index=True)[1]] = True
            new &= recent[ids & (RECENT - 1)] != ids
            ids = ids[new]
            recent[ids & (RECENT - 1)] = ids
            for row, data, offsets in arrays.text_slices(batch.column("text").filter(pa.array(new))):
                hashes, first = arrays.char_shingles(data, offsets, chars)
                full = np.flatnonzero(np.diff(first))
                if not len(full):
                    continue
                signature, own = signatures(hashes, np.diff(first)[full], bands * rows)
                out = np.zeros((len(full), bands), np.uint64)
                for i in range(bands * rows):
                    out[:, i // rows] = arrays.mix(out[:, i // rows] ^ signature[:, i], i)
                flat = pa.array(out.view(np.int64).ravel())
                ends = pa.array(np.arange(len(full) + 1, dtype=np.int32) * bands)
                sketch = pa.array([m.tobytes() for m in sketches(signature, own)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(ids[row + full]), pa.ListArray.from_arrays(ends, flat), sketch], ["id", "bands", "sketch"])

    return lines.select("id", "text").mapInArrow(run, "id long, bands array<long>, sketch binary")


def sketches(signature: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Rows of bytes: four bits of every value of each signature, two to a byte, then the number of its own values."""
    marks = arrays.mix(signature).astype(np.uint8) & 15
    marks = np.pad(marks, ((0, 0), (0, marks.shape[1] % 2)))
    return np.column_stack([marks[:, ::2] | marks[:, 1::2] << 4, np.minimum(own, 255).astype(np.uint8)])


def alike(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether lines with the sketches ``a`` and ``b`` may have ``similarity``.

    Marks of four bits agree with a probability of the similarity, and by
    chance in one of 16 other cases.  Pairs four standard deviations below
    what is expected are not alike.  Short lines fill few values of their
    own, which widens the margin.
    """
    own = np.maximum(np.minimum(a[..., -1], b[..., -1]), 1)
    differ = a[..., :-1] ^ b[..., :-1]
    agree = (((differ & 15) == 0).mean(-1) + ((differ >> 4) == 0).mean(-1)) / 2
    expected = similarity + (1 - similarity) / 16
    return agree >= expected - 4 * np.sqrt(expected * (1 - expected) / own)


def shared_bands(prints: DataFrame) -> DataFrame:
    """``(node, n)``: the bands of ``prints`` that different lines share, and in how many rows at most.

    Lines are told apart by 16 bits, which keeps this widest of all shuffles
    small.  They are drawn anew for every band, so two lines that agree in
    them by chance still differ in the other bands they share.
    """
    mark = F.pmod(F.xxhash64("id", "node"), F.lit(1 << 16)).cast("int")
    ends = prints.select("id", F.explode("bands").alias("node")).select("node", mark.alias("mark")).groupBy("node")
    return ends.agg(F.min("mark").alias("low"), F.max("mark").alias("high"), F.count("*").alias("n")).where("low < high").select("node", "n")


def lines_of_bands(prints: DataFrame, inside, outside=None) -> DataFrame:
    """``(node, id, sketch)``: the bands of ``prints`` that pass the sieve ``inside`` and not ``outside``."""

    def sift(batches):
        for batch in batches:
            bands = batch.column("bands")
            nodes = bands.flatten().to_numpy()
            hit = passes(inside.value, nodes)
            if outside is not None:
                hit &= ~passes(outside.value, nodes)
            hit = np.flatnonzero(hit)
            row = pc.list_parent_indices(bands).take(pa.array(hit))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[hit]), batch.column("id").take(row), batch.column("sketch").take(row)], ["node", "id", "sketch"])

    return prints.mapInArrow(sift, "node long, id long, sketch binary")


def likely_groups(lines: DataFrame, similarity: float) -> DataFrame:
    """``(members)``: the parts of the groups of ``lines (grp, id, sketch)`` whose sketches agree so well that they may be similar.

    The texts of other lines need not be sent anywhere.  A line may repeat in a group.
    """

    def solve(table):
        grp, ids = (table.column(c).to_numpy() for c in ("grp", "id"))
        new = np.ones(len(ids), bool)
        new[1:] = (grp[1:] != grp[:-1]) | (ids[1:] != ids[:-1])
        grp, ids = grp[new], ids[new]
        marks = np.frombuffer(b"".join(table.column("sketch").filter(pa.array(new)).to_pylist()), np.uint8).reshape(len(ids), -1)
        starts = np.flatnonzero(np.append(True, grp[1:] != grp[:-1]))
        sizes = np.diff(np.append(starts, len(ids)))
        found = []
        for n in np.unique(sizes[sizes > 1]).tolist():
            at = starts[sizes == n][:, None] + np.arange(n)
            near = alike(marks[at][:, :, None], marks[at][:, None], similarity)
            whole = near.all((1, 2))
            found += ids[at[whole]].tolist()
            for names, linked in zip(ids[at[~whole]], near[~whole]) if n > 2 else ():
                part = stars(linked)
                found += [names[part == p].tolist() for p in np.flatnonzero(np.bincount(part) > 1)]
        flat = pa.array([i for f in found for i in f], pa.int64())
        members = pa.StructArray.from_arrays([flat, pa.array(np.zeros(len(flat), np.int64))], ["id", "copy"])
        ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, members)], ["members"])

    def run(batches):
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            held = pa.concat_tables([t for t in (held, pa.Table.from_batches([batch])) if t is not None])
            grp = held.column("grp").to_numpy()
            whole = int(np.searchsorted(grp, grp[-1]))  # the last group may go on in the next batch
            if whole:
                yield solve(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None:
            yield solve(held)

    met = lines.select("grp", "id", "sketch").repartition("grp").sortWithinPartitions("grp", "id")
    return met.mapInArrow(run, "members array<struct<id: long, copy: long>>").distinct()


def document_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, id, text)``: the lines of every text, split at LF; ``id`` is a 64-bit hash, equal for equal lines."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "text"))
    return lines.select("doc_id", "line_no", F.xxhash64("text").alias("id"), "text")


def similar_lines(lines: DataFrame, similarity: float = 0.8, chars: int = CHARS, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``(id, component)`` of the lines that are similar to a different one."""
    prints = reliable_checkpoint(line_bands(lines, chars, bands, rows))
    shared = reliable_checkpoint(shared_bands(prints))
    crowded = shared.where(F.col("n") > LEAF).select("node")
    many = None if crowded.isEmpty() else sieve(crowded)
    met = lines_of_bands(prints, sieve(shared.select("node")), many).withColumnRenamed("node", "grp")
    if many:
        large = reliable_checkpoint(lines_of_bands(prints, many).dropDuplicates(["node", "id"]))
        sizes = large.groupBy("node").agg(F.count("*").alias("n"), F.min_by(F.struct("id", "sketch"), "id").alias("hub")).where("n > 1")
        sizes = reliable_checkpoint(sizes.withColumn("parts", F.when(F.col("n") > LEAF, F.ceil(F.col("n") / (LEAF // 2))).otherwise(1)))
        part = lambda number: F.xxhash64("node", number.cast("long")).alias("grp")
        dealt = large.join(sizes.select("node", "parts"), "node").select(part(F.pmod(F.xxhash64("id", "node"), "parts")), "id", "sketch")
        hubs = sizes.select("node", "hub", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
        met = met.union(dealt).union(hubs.select(part(F.col("part")), "hub.id", "hub.sketch"))
    groups = reliable_checkpoint(likely_groups(met, similarity))
    items = lines.select("id", F.lit(0).cast("long").alias("copy"), "text")
    shingler = char_shingler(chars)
    reach = connected_components(verified_links(groups, items, shingler, similarity, repeated=True))
    if many:
        member = F.struct("id", F.lit(0).cast("long").alias("copy")).alias("member")
        clusters = large.join(sizes.where(F.col("n") > LEAF).select("node"), "node")
        rest = groups_of_the_rest(clusters.select("node", member), reach)
        rest = rest.select(F.xxhash64("members").alias("grp"), F.explode("members.id").alias("id"))
        rest = reliable_checkpoint(likely_groups(rest.join(large.select("id", "sketch").dropDuplicates(["id"]), "id"), similarity))
        more = verified_links(rest, items, shingler, similarity, repeated=True)
        reach = connected_components(reach.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
    return reach


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, line_no, first_doc_id, first_line_no, kept)`` for every line of ``docs`` that is not blank.

    Lines whose character-shingle sets have a Jaccard similarity of at least
    ``similarity``, directly or through other lines, form a group, and so do
    equal lines.  The first of a group, by ``doc_id`` and line number, is
    ``kept``.  Lines shorter than a shingle only match equal ones.  Blank
    lines hold no text to repeat and are left out, as are null texts; rows
    without a ``doc_id`` sort first.  Other columns are ignored.
    """
    lines = document_lines(docs).where(F.trim("text") != "")
    reach = reliable_checkpoint(similar_lines(lines, similarity))
    placed = lines.select("doc_id", "line_no", "id").join(reach, "id", "left")
    placed = reliable_checkpoint(placed.select("doc_id", "line_no", F.coalesce("component", "id").alias("grp")))
    place = F.struct("doc_id", "line_no")
    firsts = placed.groupBy("grp").agg(F.min(place).alias("first"))
    return placed.join(firsts, "grp").select(
        "doc_id", "line_no", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no"),
        place.eqNullSafe(F.col("first")).alias("kept"),
    )


def without_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with every line removed that repeats an earlier one; documents keep their other lines and columns.

    A document that only repeats earlier lines keeps an empty text.  Null
    texts stay null.
    """
    extra = max(docs.columns, key=len) + "_"  # longer than any column, so it clashes with none
    drop = repeated_lines(docs, similarity).where("not kept").groupBy("doc_id").agg(F.collect_set("line_no").alias(extra))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(extra, i))
    text = F.when(F.col(extra).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.join(drop, "doc_id", "left").withColumn("text", text).select(docs.columns)
