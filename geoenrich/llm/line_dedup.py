"""Removes lines that repeat earlier lines: an exact set-similarity join.

A line goes if an earlier one, by document id and line number, is equal or has a Jaccard
similarity of at least 0.8.  Equal lines are found at any length by a 128-bit key of their
text.  Similarity compares tokens, a line's runs of five words; lines of fewer words have none.

Two similar lines share a token among the first fifth of their tokens, under any order
that all lines follow, and one more for each token by which that prefix is longer.  That is used twice.
First, under the order of their first words' hashes, to find the few lines that can have a partner at
all: only the tokens of a prefix are hashed, and a phrase that many lines contain isn't enough.
Then, among those lines, tokens are counted in a sketch and ordered by rarity, and lines are joined on
the tokens of their prefix, under bounds on their lengths and on the places of the
shared token, with the similarity itself as the last condition.  Each line is first
compared with its likeliest earlier partner, which settles most near copies; for the
rest the join looks for one earlier match and stops there.  So large groups of near
copies do not produce all their pairs.

Everything runs as DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.sources.workspace import checkpoint, passing_tables

RUN = 5
#: How many tokens a line must share to be compared with others at all.
SHARED = 3
#: The largest size of what goes to every task: bits of a membership map, slots of the sketch that counts
#: tokens.  Up to these, both grow with the data; beyond, they rule out less, and the joins do more.
MOST_BITS, MOST_SLOTS = 1 << 28, 1 << 18


def room_for(n: int, most: int) -> int:
    """The power of two at or above ``n``, from 2^16 to ``most``."""
    return min(most, 1 << max(16, (n - 1).bit_length()))


def run_starts(lines: DataFrame) -> DataFrame:
    """Add the hashes of each ``line``'s words as ``words``, and of those that begin a run of five as ``starts``."""
    line = F.col("line")
    for space in "\t\x0b\x0c\r":
        line = F.replace(line, F.lit(space), F.lit(" "))
    lines = lines.withColumn("words", F.transform(F.array_remove(F.split(line, " "), ""), lambda word: F.xxhash64(word)))
    return lines.withColumn("starts", F.slice("words", F.lit(1), F.greatest(F.size("words") - RUN + 1, F.lit(0))))


def run_hash(start: Column, at: Column) -> Column:
    """The hash of the run of five words that begins with the word hash ``start`` at place ``at``."""
    return F.xxhash64(start, *(F.get("words", at + k) for k in range(1, RUN)))


def add_tokens(lines: DataFrame) -> DataFrame:
    """Add the set of hashes of each ``line``'s runs of five words as ``tokens``; shorter lines have none."""
    lines = run_starts(lines)
    return lines.withColumn("tokens", F.array_distinct(F.transform("starts", run_hash))).drop("words", "starts")


def add_prefix(lines: DataFrame) -> DataFrame:
    """Add as ``prefix`` the tokens of each ``line`` that come first when ordered by the hash of their first word.

    Any similar line has at least ``least`` of them in its own prefix.  Tokens with the same first word stay
    together, and as many different first words are taken as the prefix needs tokens, so it is never too short.
    """
    lines = run_starts(lines).withColumn("firsts", F.sort_array(F.array_distinct("starts")))
    last = F.get("firsts", prefix_size(F.size("starts"), SHARED) - 1)
    # A line has at least as many tokens as different first words; of up to four tokens, similar lines share all.
    lines = lines.withColumns({"last": last, "least": F.least(F.size("firsts"), F.lit(SHARED))})
    # Without a last word there are too few different ones, and all tokens count.
    is_early = lambda start: F.col("last").isNull() | (start <= F.col("last"))
    runs = F.transform("starts", lambda start, at: F.when(is_early(start), run_hash(start, at)))
    return lines.withColumn("prefix", F.array_distinct(F.array_compact(runs))).drop("words", "starts", "firsts", "last")


def split_lines(documents: DataFrame) -> DataFrame:
    """One row per line that isn't blank: its place, its text and a 128-bit key of the text."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
    return lines.withColumns({"key": F.xxhash64("line"), "key2": F.xxhash64("line", F.lit(1))})


def prefix_size(n: Column, shared: int = 1) -> Column:
    """How many tokens of a set of ``n`` must be looked at to meet every set with similarity 0.8 in ``shared`` tokens."""
    return n - F.floor((4 * n + 4) / 5).cast("int") + shared


def membership(values: DataFrame) -> Callable[[Column], Column]:
    """A test for the hashes in the only column of ``values``: true for all of them, and for few others.

    The map behind it has a bounded size, so it can go to every task.
    """
    values = checkpoint(values.toDF("value"))
    size = room_for(16 * values.count(), MOST_BITS)
    words = size // 64
    place = F.pmod(F.col("value"), F.lit(size))
    bits = values.groupBy(F.floor(place / 64).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))).alias("bits")
    )
    every = values.sparkSession.range(words).join(bits, F.col("id") == F.col("word"), "left")
    ordered = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    table = checkpoint(every.agg(ordered["bits"].alias("map"))).scalar()

    def test(value: Column) -> Column:
        slot = F.pmod(value, F.lit(size))
        return F.getbit(F.element_at(table, (F.floor(slot / 64) + 1).cast("int")), (slot % 64).cast("int")) == 1

    return test


def token_classes(lines: DataFrame) -> bytes:
    """How often tokens occur in ``lines``: a byte per slot of a count sketch, larger for more.

    The sketch has a bounded size.  Tokens that share a slot share its count, which leaves
    the order the same for all lines and the join exact.
    """
    n = room_for(lines.agg(F.sum(F.size("tokens"))).first()[0] or 0, MOST_SLOTS)
    slots = lines.select(F.explode("tokens").alias("token")).groupBy(F.pmod("token", F.lit(n)).alias("slot"))
    every = lines.sparkSession.range(n).join(slots.agg(F.count("*").alias("n")), F.col("id") == F.col("slot"), "left")
    sized = every.select("id", F.char(1 + F.floor(4 * F.log2(1 + F.coalesce("n", F.lit(0))))).alias("size"))
    text = F.array_join(F.sort_array(F.collect_list(F.struct("id", "size")))["size"], "")
    return sized.agg(text.alias("sizes")).first()["sizes"].encode("latin-1")


def by_rarity(tokens: str, classes: bytes) -> Column:
    """The tokens of a line, rarest first, each with its class in place of its upper 8 bits; ties follow the hashes."""
    size = lambda token: F.substring(F.lit(classes), F.pmod(token, F.lit(len(classes))).cast("int") + 1, 1)
    rank = lambda token: F.shiftleft(F.ascii(size(token).cast("string")).cast("long"), 56)
    ranked = lambda token: rank(token).bitwiseOR(token.bitwiseAND(F.lit((1 << 56) - 1)))
    return F.sort_array(F.transform(tokens, ranked))


def may_have_match(lines: DataFrame) -> Callable[[Column], Column]:
    """A test for the ``key`` of a line: true for all of ``lines`` that are similar to another, and for few others."""
    tokens = with_shared_token(lines.select("key", "least", F.explode("prefix").alias("token")))
    # Equal lines have the same tokens, which count once.
    shared = tokens.distinct().groupBy("key", "least").count()
    return membership(shared.where("count >= least").select("key"))


def lines_with_earlier_match(
    documents: DataFrame, firsts: DataFrame, is_candidate: Callable[[Column], Column]
) -> DataFrame:
    """The ``key`` and ``key2`` of every different line that is similar to an earlier one."""
    texts = split_lines(documents).where(is_candidate(F.col("key")))
    first = firsts.where(is_candidate(F.col("key"))).select("key", "key2", "first")
    with passing_tables(documents.sparkSession) as keep:
        found = texts.join(first, ["key", "key2"]).where(F.struct("doc_id", "line_no").eqNullSafe(F.col("first")))
        found = keep(add_tokens(found.dropDuplicates(["key", "key2"])).select("key", "key2", "first", "tokens"))
        entries = keep(with_shared_token(keep(prefix_entries(found))))
        likely = keep(similar_to_likely_partner(entries, found))
        others = similar_to_any(entries.join(likely, ["key", "key2"], "left_anti"), entries, found, keep)
        return checkpoint(likely.unionByName(others))


def with_shared_token(entries: DataFrame) -> DataFrame:
    """The rows of ``entries`` whose ``token`` also occurs under another ``key``."""
    # One half of the tokens after the other, so only one is on disk at a time.
    halves = []
    for odd in (0, 1):
        half = entries.where(F.col("token").bitwiseAND(F.lit(1)) == odd).groupBy("token")
        halves.append(checkpoint(half.agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a < b").select("token")))
    shared = checkpoint(halves[0].unionByName(halves[1]))
    # The map rules out most rows before the join moves any.
    return entries.where(membership(shared)(F.col("token"))).join(shared, "token", "left_semi")


def prefix_entries(found: DataFrame) -> DataFrame:
    """One row per line and token of its prefix, the tokens ordered by rarity.

    ``size`` counts the line's tokens, ``left`` those from this one on.
    """
    ordered = by_rarity("tokens", token_classes(found))
    size = F.size("tokens")
    prefix = F.slice(ordered, F.lit(1), prefix_size(size))
    entries = found.select("key", "key2", "first", size.alias("size"), F.posexplode(prefix).alias("at", "token"))
    return entries.select("key", "key2", "first", "size", "token", (F.col("size") - F.col("at")).alias("left"))


def with_tokens(rows: DataFrame, found: DataFrame, name: str) -> DataFrame:
    """Add the tokens of the line ``name`` (a column of ``key`` and ``key2``) as ``name_tokens``."""
    sets = found.select(F.struct("key", "key2").alias(name), F.col("tokens").alias(f"{name}_tokens"))
    return rows.join(sets, name)


def is_similar() -> Column:
    """Whether the Jaccard similarity of ``x_tokens`` and ``y_tokens`` is at least 0.8."""
    return 9 * F.size(F.array_intersect("x_tokens", "y_tokens")) >= 4 * (F.size("x_tokens") + F.size("y_tokens"))


def similar_to_likely_partner(entries: DataFrame, found: DataFrame) -> DataFrame:
    """Lines similar to one earlier line: of the first lines with each token of their prefix, the most frequent.

    This settles most near copies at one comparison each, however many copies there are.
    """
    line = F.struct("key", "key2")
    earliest = entries.groupBy("token").agg(F.min(F.struct("first", "key", "key2", "size")).alias("e"))
    fits = (F.col("e.first") < F.col("first")) & (5 * F.least("size", "e.size") >= 4 * F.greatest("size", "e.size"))
    pairs = entries.join(earliest, "token").where(fits).select(line.alias("y"), F.struct("e.key", "e.key2").alias("x"))
    pairs = pairs.groupBy("y", "x").count().groupBy("y").agg(F.max_by("x", F.struct("count", "x")).alias("x"))
    return with_tokens(with_tokens(pairs, found, "x"), found, "y").where(is_similar()).select("y.key", "y.key2")


def similar_to_any(
    entries: DataFrame, earlier: DataFrame, found: DataFrame, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Lines of ``entries`` similar to any earlier line.

    Lengths and places alone rule out most lines; only the others' tokens are moved.
    """
    may_remove = may_match() & (F.col("x.first") < F.col("y.first"))
    near = keep(entries.alias("y").join(earlier.alias("x"), may_remove, "left_semi"))
    partners = keep(earlier.alias("x").join(near.alias("y"), may_remove, "left_semi"))
    line = F.struct("key", "key2")
    is_needed = membership(near.select("key").union(partners.select("key")).distinct())
    needed = found.where(is_needed(F.col("key")))
    y = with_tokens(near.withColumn("y", line), needed, "y")
    x = with_tokens(partners.withColumn("x", line), needed, "x")
    return y.alias("y").join(x.alias("x"), may_remove & is_similar(), "left_semi").select("key", "key2").distinct()


def may_match() -> Column:
    """Whether two different lines ``x`` and ``y`` with a common token can reach the similarity.

    ``left`` counts a line's tokens from the common one on: if it is the first that both
    have, no more than these can be common.
    """
    return (
        (F.col("x.token") == F.col("y.token"))
        & ((F.col("x.key") != F.col("y.key")) | (F.col("x.key2") != F.col("y.key2")))
        & (5 * F.least("x.size", "y.size") >= 4 * F.greatest("x.size", "y.size"))
        & (9 * F.least("x.left", "y.left") >= 4 * (F.col("x.size") + F.col("y.size")))
    )


def line_mark(line_no: Column, key: Column) -> Column:
    """A line's number, with 32 bits of its key below it to tell apart rows that share a ``doc_id``."""
    return F.shiftleft(line_no.cast("long"), 32).bitwiseOR(key.bitwiseAND(F.lit(0xFFFFFFFF)))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Per document with repeated lines, ``doc_id`` and ``removed``: the lines' marks."""
    with passing_tables(documents.sparkSession) as keep:
        prefixes = keep(add_prefix(split_lines(documents)).select("doc_id", "line_no", "key", "key2", "least", "prefix"))
        lines = checkpoint(prefixes.drop("least", "prefix"))
        is_candidate = may_have_match(prefixes)
    firsts = lines.groupBy("key", "key2").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n"))
    firsts = checkpoint(firsts)
    similar = lines_with_earlier_match(documents, firsts, is_candidate).withColumn("similar", F.lit(True))
    marks = firsts.join(similar, ["key", "key2"], "left").where("similar or n > 1").select("key", "key2", "first", "similar")
    again = F.col("similar").isNotNull() | ~F.struct("doc_id", "line_no").eqNullSafe(F.col("first"))
    removed = lines.join(checkpoint(marks), ["key", "key2"]).where(again)
    return removed.groupBy("doc_id").agg(F.collect_set(line_mark(F.col("line_no"), F.col("key"))).alias("removed"))


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with their repeated lines taken out of ``text``, and ``lines_removed``.

    Blank lines always stay; lines of fewer than five words go only if an earlier one is
    equal.  A document of which nothing is left keeps its row with an empty text; null texts stay null.  Rows that
    share a ``doc_id`` have the same place in the order and don't remove each other's
    lines at the same line number.  Other columns are passed on; one named ``lines_removed`` is replaced.
    """
    removed = checkpoint(repeated_lines(documents)).withColumnsRenamed({"doc_id": "_doc_id", "removed": "_removed"})
    own = [c for c in documents.columns if c != "lines_removed"]
    # Only documents that may have lost a line take part in the join, so the other texts aren't moved.
    may_change = membership(removed.select(F.xxhash64("_doc_id")))(F.xxhash64("doc_id"))
    same = documents.where(~may_change).select(*own, F.lit(0).alias("lines_removed"))
    joined = documents.where(may_change).join(removed, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left")
    # Sets of marks are subtracted by hashing, so texts with many removed lines take no longer per line.
    joined = joined.withColumn("_lines", F.split("text", "\n"))
    marks = F.transform("_lines", lambda line, i: line_mark(i, F.xxhash64(line)))
    joined = joined.withColumn("_kept", F.array_except(marks, "_removed"))
    left = F.transform("_kept", lambda mark: F.get("_lines", F.shiftright(mark, 32).cast("int")))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    count = F.when(F.col("_removed").isNull(), 0).otherwise(F.size("_lines") - F.size("_kept"))
    changed = joined.select(*(text.alias("text") if c == "text" else F.col(c) for c in own), count.alias("lines_removed"))
    return same.unionByName(changed)
