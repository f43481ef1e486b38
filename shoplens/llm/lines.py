"""Removes lines that repeat an earlier line, or nearly so, anywhere in the corpus.

Two lines match if the Jaccard similarity of their word sets reaches a bound.
The join is exact.  Words are ordered from rare to frequent; two similar lines
must share a word among the first few of each, so only those are compared.  Set
sizes, the shared word's places and a short signature rule out most pairs
before the words themselves are compared.

A line goes as soon as one earlier match is known, so the pairs within a large
group of similar lines are never listed.  First, a semi-join keeps the lines
that may match any other.  Each of them is then compared with one likely
partner at a time, and only lines still without a match meet all the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.rows import row_key, table
from shoplens.session import new_run_dir

SIMILARITY = 0.8
BUCKETS = 2**14
LEADER_ROUNDS = 2
# Signature parts of 64 bits: few for all lines, more for those that may have a match.
FIRST_PARTS, PARTS = 2, 4
# A line is told by 64 bits of one hash and 16 of another; the latter also end its signature.
LINE = ["h1", "h2"]
H2_MASK = 2**16 - 1


def _split_words(text: Column) -> Column:
    """The words of a text, with empty ones between neighbouring blanks; much faster than a split by ``\\s+``."""
    for blank in "\t\n\v\f\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.split(text, " ")


def _words(lowered: Column) -> Column:
    return F.array_remove(_split_words(lowered), "")


def distinct_lines(docs: DataFrame, *details: str) -> DataFrame:
    """Each different line with a word once, without regard to case: two hashes and where it stands ``first``.

    Documents come in order of ``doc_id``, those without one last.  ``details``
    may name ``line``, to have the text too, in lower case.
    """
    split = F.posexplode(F.split(F.lower("text"), "\n")).alias("place", "line")
    rows = docs.select("doc_id", row_key("doc_id", "text").alias("key"), split)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "place", *details)
    keyed = rows.where(F.col("line").rlike(r"\S")).select(F.xxhash64("line").alias("h1"), F.hash("line").bitwiseAND(F.lit(H2_MASK)).alias("h2"), place.alias("where"))
    return keyed.groupBy(*LINE).agg(F.min("where").alias("first"))


def _bucket(word_hash: Column, buckets: int) -> Column:
    return word_hash.bitwiseAND(F.lit(buckets - 1)).cast("int")


def word_ranks(docs: DataFrame, buckets: int = BUCKETS) -> Column:
    """A constant array: how frequent the words of each hash bucket are, on a logarithmic scale.

    Its size is fixed, a power of two.  Words that share a bucket share a rank,
    which affects the speed of the join only.
    """
    words = docs.select(F.explode(_split_words(F.lower("text"))).alias("word"))
    counts = words.groupBy(_bucket(F.xxhash64("word"), buckets).alias("bucket")).count()
    ranks = [0] * buckets
    for bucket, rank in counts.select("bucket", F.floor(F.log2("count") * 8)).toLocalIterator():
        ranks[bucket] = rank << 48
    return F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<long>")


def _ordered_words(line: Column, ranks: Column, buckets: int) -> Column:
    """The line's distinct words as numbers, rare ones first: rank, then 48 bits of hash."""
    hashes = F.transform(_words(line), lambda word: F.xxhash64(word))

    def number(h: Column) -> Column:
        return F.get(ranks, _bucket(h, buckets)).bitwiseOR(F.shiftrightunsigned(h, 16))

    return F.sort_array(F.array_distinct(F.transform(hashes, number)))


def _overlap_needed(a: Column, b: Column, similarity: float) -> Column:
    return F.ceil((a + b) * similarity / (1 + similarity) - 1e-9)


def _signature(words: Column, part: int, parts: int) -> Column:
    """64 of ``parts`` * 64 bits (``parts`` a power of two): for each bit, whether an odd number of the words falls to it.

    Two lines differ in at most as many bits as there are words in only one of them.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")

    def flip(bits: Column, word: Column) -> Column:
        bit = F.call_function("shiftleft", one, word.bitwiseAND(F.lit(63)).cast("int"))
        if parts > 1:
            bit = F.when(F.shiftright(word, 6).bitwiseAND(F.lit(parts - 1)) == part, bit).otherwise(none)
        return bits.bitwiseXOR(bit)

    return F.aggregate(words, none, flip)


def prefix_words(lines: DataFrame, ranks: Column, similarity: float, *carried: str, parts: int) -> DataFrame:
    """The rare words by which each line is found, with the line's size ``n``, the word's place in it and a signature.

    ``lines`` has ``h1``, ``h2``, ``first`` with the text, and the columns to be
    ``carried`` along.  The entries take more space than all else, so ``h2``
    takes the last bits of the signature, and of a word's number 32 bits are
    kept: words that share them cost a comparison, no match.
    """
    numbered = lines.select(*dict.fromkeys([*LINE, *carried]), _ordered_words(F.col("first.line"), ranks, BUCKETS).alias("words"))
    bits = [_signature(F.col("words"), part, parts) for part in range(parts)]
    # Words that fall to the bits of h2 count for the 16 bits above, so that each still flips one bit.
    moved = F.shiftleft(bits[-1].bitwiseAND(F.lit(H2_MASK)), 16)
    bits[-1] = bits[-1].bitwiseAND(F.lit(~H2_MASK)).bitwiseXOR(moved).bitwiseOR(F.col("h2"))
    sized = numbered.select("*", F.size("words").alias("n"), *(b.alias(f"bits{part}") for part, b in enumerate(bits)))
    prefix = (F.col("n") - F.ceil(F.col("n") * similarity - 1e-9) + 1).cast("int")
    kept = ["h1", *carried, "n", *(f"bits{part}" for part in range(parts))]
    entries = sized.select(*kept, F.posexplode(F.slice("words", F.lit(1), prefix)).alias("at", "word"))
    return entries.withColumn("word", F.col("word").bitwiseAND(F.lit(2**32 - 1)))


def _distance(parts: int) -> Column:
    """In how many bits the signatures of ``a`` and ``b`` differ."""
    differing = [F.col(f"a.bits{part}").bitwiseXOR(F.col(f"b.bits{part}")) for part in range(parts)]
    differing[-1] = differing[-1].bitwiseAND(F.lit(~H2_MASK))
    return sum(map(F.bit_count, differing[1:]), F.bit_count(differing[0]))


def _may_match(similarity: float, parts: int) -> Column:
    """Whether entries ``a`` and ``b`` of one word can belong to similar lines; the cheapest test comes first."""
    n_a, n_b = F.col("a.n"), F.col("b.n")
    left_a, left_b = n_a - F.col("a.at"), n_b - F.col("b.at")
    needed = _overlap_needed(n_a, n_b, similarity)
    return (
        (F.col("a.word") == F.col("b.word"))
        & (F.bit_count(F.col("a.bits0").bitwiseXOR(F.col("b.bits0"))) <= n_a * ((1 - similarity) / similarity) + 1e-9)
        & (_distance(parts) <= n_a + n_b - 2 * needed)
        & (F.least(n_a, n_b) >= needed)
        & (F.least(left_a, left_b) >= needed - F.least("a.at", "b.at"))
    )


def lines_with_partners(docs: DataFrame, ranks: Column, similarity: float) -> DataFrame:
    """The different lines that may be similar to another one, by everything but the words themselves."""
    distinct = distinct_lines(docs, "line")
    entries = prefix_words(distinct, ranks, similarity, parts=FIRST_PARTS)
    last = f"bits{FIRST_PARTS - 1}"
    other = (F.col("a.h1") != F.col("b.h1")) | (F.col(f"a.{last}") != F.col(f"b.{last}"))
    h2 = F.col(last).bitwiseAND(F.lit(H2_MASK)).cast("int")
    # Never NULL: a check for NULL on one side only would keep the two sides from sharing a shuffle.
    h2 = F.coalesce(h2, F.lit(0)).alias("h2")
    found = entries.alias("a").join(entries.alias("b"), _may_match(similarity, FIRST_PARTS) & other, "left_semi").select("h1", h2).distinct()
    # Not a semi-join: that would move below the grouping of equal lines and meet every copy.
    return distinct.join(found, LINE)


def _verified(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The lines ``h1``, ``h2`` of ``pairs`` that are similar to their partner ``b1``, ``b2``."""
    partners = lines.select(F.col("h1").alias("b1"), F.col("h2").alias("b2"), F.col("first.line").alias("partner"))
    both = pairs.join(lines.select(*LINE, F.col("first.line").alias("line")), LINE).join(partners, ["b1", "b2"])
    a, b = F.array_distinct(_words(F.col("line"))), F.array_distinct(_words(F.col("partner")))
    similar = F.size(F.array_intersect(a, b)) >= _overlap_needed(F.size(a), F.size(b), similarity)
    return both.where(similar).select(*LINE).distinct()


def later_matches(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``h1``, ``h2`` of each different line that is similar to an earlier, different one, even one that goes itself."""
    spark, ranks = docs.sparkSession, word_ranks(docs)
    folder = new_run_dir(spark, "similar-lines")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    lines = stored(lines_with_partners(docs, ranks, similarity), "lines")
    place = F.col("first").dropFields("line").alias("place")
    entries = stored(prefix_words(lines.select("*", place), ranks, similarity, "h2", "place", parts=PARTS), "words")
    earlier = F.col("b.place") < F.col("a.place")
    partner = [F.col("b.h1").alias("b1"), F.col("b.h2").alias("b2")]
    open_entries, matched = entries, None
    for n in range(LEADER_ROUNDS):
        # The first round takes each word's earliest line, later ones any other.
        order = F.struct("place") if n == 0 else F.struct(F.xxhash64(F.lit(n), *LINE))
        leaders = entries.groupBy("word").agg(F.min(F.struct(order.alias("order"), *(c for c in entries.columns if c != "word"))).alias("b"))
        likely = open_entries.alias("a").join(leaders.select("word", "b.*").alias("b"), _may_match(similarity, PARTS) & earlier)
        best = likely.groupBy("a.h1", "a.h2").agg(F.min(F.struct(_distance(PARTS).alias("distance"), *partner)).alias("b"))
        found = stored(_verified(best.select(*LINE, "b.b1", "b.b2"), lines, similarity), f"round-{n}")
        matched = found if matched is None else matched.union(found)
        open_entries = entries.join(matched, LINE, "left_anti")
    rest = open_entries.alias("a").join(entries.alias("b"), _may_match(similarity, PARTS) & earlier).select("a.h1", "a.h2", *partner).distinct()
    return matched.union(stored(_verified(rest, lines, similarity), "rest"))


def kept_places(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per document (``key`` of its row) the places, from 0, of the lines with words that have no earlier match."""
    later = later_matches(docs, similarity).withColumn("later", F.lit(True))
    kept = distinct_lines(docs).join(later, LINE, "left").where(F.col("later").isNull())
    return kept.groupBy("first.key").agg(F.sort_array(F.collect_list("first.place")).alias("kept_places"))


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with each ``text`` reduced to its lines without an earlier match.

    Blank lines stay.  NULL texts stay NULL; a text whose lines all go becomes
    empty.  Rows equal in ``doc_id`` and ``text`` count as one document and
    keep the same lines.  Other columns aren't touched.
    """
    rows = docs.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("key"))
    split = F.transform(F.split("row.text", "\n"), lambda line, place: F.struct(place.alias("place"), line.alias("line")))
    blank = F.transform(F.filter(split, lambda x: ~x["line"].rlike(r"\S")), lambda x: x["place"])
    places = F.sort_array(F.concat(blank, F.coalesce("kept_places", F.array().cast("array<int>"))))
    # One element that holds both arrays, so that the text is split once and not for each line.
    whole = F.array(F.struct(F.split("row.text", "\n").alias("lines"), places.alias("places")))
    text = F.transform(whole, lambda x: F.array_join(F.transform(x["places"], lambda place: x["lines"][place]), "\n"))[0]
    columns = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return rows.join(kept_places(docs, similarity), "key", "left").select(*columns)


def find_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of a data folder: how many lines have words, and the places (from 0) of those that stay."""
    docs = table(spark, data_dir, "documents")
    with_words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(r"\S")))
    rows = docs.select("doc_id", row_key("doc_id", "text").alias("key"), with_words.alias("n_lines"))
    none = F.array().cast("array<int>")
    return rows.join(kept_places(docs), "key", "left").select("doc_id", "n_lines", F.coalesce("kept_places", none).alias("kept_places"))
