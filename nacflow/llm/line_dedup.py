"""Near-duplicate lines found by a segment-partition edit join, in DataFrame operations only.

Lines of one edit distance ``edits`` or less are linked: a line is cut into
``edits + 1`` segments, at least one of which a partner must hold unchanged.
Each line puts its segments in an index by line length and looks up those of
its own substrings that can be such a segment of a line as long or a little
shorter.  Letter counts, which one edit changes by two at most, drop most
chance partners inside the join; the rest are verified with banded
bit-parallel edit distance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nacflow.operators.graph import connected_components
from nacflow.operators.lookup import bounded_broadcast
from nacflow.session import materialize
from nacflow.sources.tables import load_table

EDITS = 2
#: Shorter lines are duplicates only when equal: two edits make another word of them.
NEAR_CHARS = 20
#: Letters counted, the most common first: each is sought in what the ones before leave of a line.
LETTERS = ["etaoinsh", "rldcumfp", "gwybvkxjqz"]
BLANKS = " \t\r\f\v"


def lines_of(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, line_no, line, line_id) for every line that is not blank; line_no counts all lines from 0."""
    split = df.select(F.col(id_col).alias("doc"), F.posexplode(F.split(text_col, "\n")).alias("line_no", "line"))
    return split.where(F.trim("line", F.lit(BLANKS)) != "").withColumn("line_id", F.xxhash64("line"))


def _segment_start(length: Column, i: int, edits: int) -> Column:
    return reduce(lambda at, j: at + F.floor((length + j) / (edits + 1)), range(i), F.lit(1))


def segment_keys(line: Column, edits: int = EDITS) -> list[Column]:
    """The keys under which ``line`` is indexed: one per segment."""
    return list(_keys(line, F.length(line), range(1), edits))


def probe_keys(line: Column, edits: int = EDITS) -> list[Column]:
    """The keys that some segment of a partner, up to ``edits`` characters shorter, must have."""
    return list(_keys(line, F.length(line), range(edits + 1), edits, shifted=True))


def _keys(line: Column, length: Column, shorter: range, edits: int, shifted: bool = False):
    for less in shorter:
        n = length - less
        for i in range(edits + 1):
            start, size = _segment_start(n, i, edits), F.floor((n + i) / (edits + 1))
            # Errors left of the segment shift it by at most i, those right of it by the others at most.
            low, high = max(-i, less - (edits - i)), min(i, less + edits - i)
            for shift in range(low, high + 1) if shifted else [0]:
                part = F.substring(line, (start + shift).cast("int"), size.cast("int"))
                yield F.xxhash64(F.lit(i), n.cast("int"), part)


def with_letter_counts(lines: DataFrame) -> DataFrame:
    """``lines`` with letters0 and letters1: how often each letter occurs, four bits each (modulo 16)."""
    left = lines.withColumn("_left", F.col("line"))
    for i, letters in enumerate(LETTERS):  # a column for each group keeps the expressions short
        rest, packed = F.col("_left"), F.lit(0).cast("long")
        for letter in letters:
            less = F.replace(rest, F.lit(letter), F.lit(""))
            packed = F.shiftleft(packed, 4).bitwiseOR((F.octet_length(rest) - F.octet_length(less)).bitwiseAND(F.lit(15)))
            rest = less
        left = left.withColumns({f"_letters{i}": packed, "_left": rest})
    return left.select(*lines.columns, F.shiftleft("_letters0", 32).bitwiseOR(F.col("_letters1")).alias("letters0"),
                       F.col("_letters2").alias("letters1"))


def letters_apart(a: Column, b: Column) -> Column:
    """Sum of the differences of two packed counts, each the shorter way round."""
    count = lambda packed, i: F.shiftright(packed, 4 * i).bitwiseAND(F.lit(15))
    gaps = [(count(a, i) - count(b, i)).bitwiseAND(F.lit(15)) for i in range(16)]
    return reduce(lambda x, y: x + y, [F.least(g, 16 - g) for g in gaps])


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def banded_distance(a: Column, b: Column, edits: int = EDITS) -> Column:
    """Edit distance of two strings if it is at most ``edits``, else some larger number.

    The columns of the distance table are walked along its diagonal, the
    2 edits + 1 cells around it held as bit vectors of vertical steps up and
    down.  Lengths may differ by at most ``edits`` and must exceed it.
    """
    width, full = 2 * edits + 1, 2 ** (2 * edits + 1) - 1
    m = F.length(a)

    def matches(rows: Column, letter: Column, j: Column) -> Column:  # j from 0: rows j - edits to j + edits
        bits = [F.when((j + at >= edits) & (F.get(rows, F.greatest(j + (at - edits), F.lit(0))) == letter), 1 << at).otherwise(0)
                for at in range(width)]
        return reduce(lambda x, y: x.bitwiseOR(y), bits)

    def step(state: Column, match: Column) -> Column:
        up, down, j = state["up"], state["down"], state["j"]

        def along(diagonal: Column) -> Column:
            right = down.bitwiseOR((F.lit(full) - diagonal.bitwiseOR(up)))
            left = diagonal.bitwiseAND(up)
            below = F.shiftright(diagonal, 1)

            def moved(plus: Column) -> Column:
                row = F.greatest(m - j - 1 + edits, F.lit(0))  # the last row's place in the band
                bit = lambda v: F.call_function("shiftright", v, row).bitwiseAND(F.lit(1))
                cost = F.when(j + edits < m, 1 - F.shiftright(diagonal, width - 1)).otherwise(bit(plus) - bit(left))
                return F.struct(left.bitwiseOR(F.lit(full) - below.bitwiseOR(plus)).alias("up"),
                                below.bitwiseAND(plus).alias("down"), (state["cost"] + cost).alias("cost"),
                                (j + 1).alias("j"))
            return _let(right, moved)
        diagonal = ((match.bitwiseAND(up) + up).bitwiseXOR(up)).bitwiseOR(match).bitwiseOR(down).bitwiseAND(F.lit(full))
        return _let(diagonal, along)

    start = F.struct(F.lit(full - (2 ** edits - 1)).alias("up"), F.lit(0).alias("down"), F.lit(edits).alias("cost"),
                     F.lit(0).alias("j"))
    band = _let(F.split(a, ""), lambda rows: F.transform(F.split(b, ""), lambda letter, j: matches(rows, letter, j)))
    return F.aggregate(band, start, step, lambda s: s["cost"])


def similar_lines(lines: DataFrame, edits: int = EDITS, near_chars: int = NEAR_CHARS) -> DataFrame:
    """Links (src, dst) between the line_ids of different lines within ``edits`` edits.

    ``lines`` has line and line_id; lines under ``near_chars`` characters take no part.
    """
    long = lines.where(F.length("line") >= near_chars)
    index, probes = segment_keys(F.col("line"), edits), probe_keys(F.col("line"), edits)
    keyed = with_letter_counts(long).select("line_id", "letters0", "letters1", *[
        k.alias(f"k{i}") for i, k in enumerate(index + probes)])
    names = keyed.columns[3:]
    once = keyed.groupBy("line_id").agg(*[F.min(c).alias(c) for c in keyed.columns[1:]])
    rows = once.select("line_id", "letters0", "letters1", F.explode(F.array(*[
        F.struct(F.lit(i >= len(index)).alias("probe"), F.col(c).alias("key")) for i, c in enumerate(names)])).alias("k"))
    rows = rows.select("line_id", "letters0", "letters1", "k.probe", "k.key")
    a, b = rows.where("probe").alias("a"), rows.where("not probe").alias("b")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.line_id") != F.col("b.line_id"))
                   & (letters_apart(F.col("a.letters0"), F.col("b.letters0")) <= 2 * edits)
                   & (letters_apart(F.col("a.letters0"), F.col("b.letters0"))
                      + letters_apart(F.col("a.letters1"), F.col("b.letters1")) <= 2 * edits))
    pairs = materialize(pairs.select(F.least("a.line_id", "b.line_id").alias("src"),
                                     F.greatest("a.line_id", "b.line_id").alias("dst")).distinct(), "lines")
    wanted = pairs.select(F.explode(F.array("src", "dst")).alias("line_id")).distinct()
    texts = materialize(long.select("line_id", "line").join(bounded_broadcast(materialize(wanted, "lines")), "line_id",
                                                            "left_semi").dropDuplicates(["line_id"]), "lines")
    checked = (pairs.join(texts.select(F.col("line_id").alias("src"), F.col("line").alias("a")), "src")
               .join(texts.select(F.col("line_id").alias("dst"), F.col("line").alias("b")), "dst")
               # Few bytes but much work: by its size alone this would be planned as one task.
               .repartition(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), "src", "dst"))
    return checked.where((F.abs(F.length("a") - F.length("b")) <= edits)
                         & (banded_distance(F.col("a"), F.col("b"), edits) <= edits)).select("src", "dst")


def line_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = EDITS,
                near_chars: int = NEAR_CHARS) -> DataFrame:
    """One row per line that is not blank: id_col, line_no, first_doc, first_line, kept.

    Equal lines, and lines linked by at most ``edits`` edits, form a group; its
    first line (smallest id, then line_no; null ids last) is named on each of
    its rows and is the only one kept.  Null and blank texts have no lines, a
    repeated document repeats its lines, and other columns play no part.
    Lines count as equal when their 64-bit hashes are.
    """
    lines = lines_of(df, id_col, text_col)
    links = materialize(similar_lines(lines, edits, near_chars), "lines")
    groups = materialize(connected_components(links), "lines")
    places = lines.select("doc", "line_no", "line_id")
    labelled = places.join(groups.withColumnRenamed("node", "line_id"), "line_id", "left").select(
        "doc", "line_no", F.coalesce("comp", "line_id").alias("line_group"))
    place = F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "line_no")
    # Written before the join, so that this can split a very common line over tasks.
    firsts = materialize(labelled.groupBy("line_group").agg(F.min(place).alias("first")), "lines")
    return labelled.join(firsts, "line_group").select(
        F.col("doc").alias(id_col), "line_no", F.col("first.doc").alias("first_doc"),
        F.col("first.line_no").alias("first_line"), (place == F.col("first")).alias("kept"))


def drop_repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with the first line of each group only; a document left without any line goes.

    Blank lines stay where they are, and so do documents that had no line to
    begin with.  Rows with equal ids share their lines' fate.
    """
    gone = (line_groups(df, id_col, text_col).where("not kept")
            .groupBy(F.col(id_col).alias("gone_from")).agg(F.collect_set("line_no").alias("gone_lines")))
    held = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
                     F.col(id_col).alias("at"), F.col(text_col).alias("old"))
    lines = F.split("old", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone_lines")
    joined = held.join(gone, F.col("at") == F.col("gone_from"), "left").withColumn(
        "new", F.when(F.col("gone_lines").isNull(), F.col("old")).otherwise(F.array_join(
            F.transform(left, lambda i: F.get(lines, i)), "\n")))
    return joined.where(F.col("gone_lines").isNull() | (F.trim("new", F.lit(BLANKS + "\n")) != "")).select(
        F.col("row").withField(text_col, F.col("new")).alias("row")).select("row.*")


def repeated_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line of every document with the first line of its near-duplicate group."""
    return line_groups(load_table(spark, sf_dir, "documents"))
