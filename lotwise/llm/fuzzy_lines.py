"""Removal of lines that repeat, word for word or nearly, anywhere in a corpus."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.components import connected_components
from lotwise.llm.saved import saved, small, unused

#: Lines count as the same from this share of common shingles.
LEAST = 0.8
#: A word ends at white space, punctuation or a symbol, and after each character of scripts without spaces.
BREAK = r"\x00-/:-@\[-`{-\u00bf\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2000-\u2bff\u3000-\u9fff"
#: 16 characters from the line's start and from each start of a word.
SHINGLE = rf"(?:^|[{BREAK}])(?=(\S.{{0,15}}))"
#: In words of 16 characters and more, also from each character after the 15th: so every character is in a shingle.
LONG_WORD = rf"(?:^|[{BREAK}])[^{BREAK}]{{16}}"
#: Every long word is in a stretch like this one, which is much faster to look for in a line with a space before it.
LONG_STRETCH = " [^ ]{16}"
LONG_WORD_SHINGLE = rf"(?:^|[{BREAK}]|(?<=[^{BREAK}]{{15}}))(?=(\S.{{0,15}}))"
#: A line's signature is its smallest shingle hashes; any two of them are a band.
SIGNATURE = 4


def shingles(line: str) -> Column:
    """Distinct hashes of a line's shingles, ascending."""
    plain, long = (F.regexp_extract_all(line, F.lit(pattern), F.lit(1)) for pattern in (SHINGLE, LONG_WORD_SHINGLE))
    has_long_word = F.concat(F.lit(" "), line).rlike(LONG_STRETCH) & F.col(line).rlike(LONG_WORD)
    found = F.when(has_long_word, long).otherwise(plain)
    return F.sort_array(F.array_distinct(F.transform(found, lambda shingle: F.xxhash64(shingle))))


def lines_of(documents: DataFrame) -> DataFrame:
    """(key, place, line, id) for every line with a letter or digit; equal lines have the same id."""
    lines = documents.select("key", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return lines.where(F.col("line").rlike(r"[\p{L}\p{N}]")).withColumn("id", F.xxhash64("line"))


def alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (id, other) and whether they have at least LEAST of their shingles in common."""
    both = pairs.join(sets, "id").join(sets.select(F.col("id").alias("other"), F.col("set").alias("other_set")), "other")
    common = F.size(F.array_intersect("set", "other_set"))
    return both.select("id", "other", (common >= LEAST * (F.size("set") + F.size("other_set") - common)).alias("alike"))


def near_links(documents: DataFrame, signed: DataFrame) -> DataFrame:
    """Pairs of ids that connect all candidate lines with at least LEAST of their shingles in common.

    Lines that share a band are candidates; a line with a single shingle has that one as its band. Each is
    compared with one line of its band, so that a large group of near copies takes one comparison for each
    of them and not for each pair. Bands in which some line is unlike that one are searched in full.
    """
    bands = [F.when(F.col(f"s{b}").isNotNull() | F.lit(b == 1), F.xxhash64(f"s{a}", f"s{b}")) for a, b in combinations(range(SIGNATURE), 2)]
    keyed = signed.where("s0 is not null").select("id", F.explode(F.array(*bands)).alias("band")).where("band is not null")
    shared = keyed.groupBy("band").agg(F.min("id").alias("other"), F.count("*").alias("n")).where("n > 1").select("band", "other")
    placed = saved(keyed.join(small(saved(shared)), "band"))
    wanted = saved(signed.join(placed.select("id").distinct(), "id").select("id", "key", "place"))
    sets = saved(lines_of(documents).join(small(wanted), ["id", "key", "place"]).select("id", shingles("line").alias("set")))
    compared = saved(alike(placed.where("id <> other").select("id", "other").distinct(), sets))
    links = compared.where("alike").select("id", "other")
    mixed = placed.join(compared.where("not alike"), ["id", "other"]).select("band").distinct()
    rest = saved(placed.join(mixed, "band", "left_semi").select("id", F.col("band").alias("key")))
    if rest.isEmpty():
        return links
    return links_between(saved(sets.join(rest.select("id").distinct(), "id").dropDuplicates(["id"])), rest, links)


def ranked_shingles(sets: DataFrame) -> DataFrame:
    """(id, size, weight, rare) for lines that share shingles with others.

    ``rare`` has the shared ones among the rarest shingles of a line, as (left, shingle); ``left`` counts the line's
    shingles from there on. ``weight`` is high for lines made of shingles that many lines have.
    """
    parts = sets.select("id", F.size("set").alias("size"), F.explode("set").alias("shingle"))
    counts = parts.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ranked = F.sort_array(F.collect_list(F.struct("n", "shingle")))
    lines = parts.join(counts, "shingle").groupBy("id", "size").agg(ranked.alias("ranked"), F.sum(F.log("n")).alias("weight"))
    # Shingles of one line only are the rarest, so the shared ones are the last of all.
    left = F.transform("ranked", lambda part, i: F.struct((F.size("ranked") - i).alias("left"), part["shingle"].alias("shingle")))
    rare = F.filter(left, lambda part: part["left"] >= F.round(LEAST * F.col("size"), 6))
    return lines.select("id", "size", (F.col("weight") / F.col("size")).alias("weight"), rare.alias("rare"))


def links_between(sets: DataFrame, bands: DataFrame, links: DataFrame) -> DataFrame:
    """Links that connect all like lines among ``sets`` (id, set), and all that ``links`` connect.

    Edited copies of a text are often unlike each other but like the text itself. So each line is first compared
    with the most usual line of each of its ``bands`` (id, key) and rare shingles, which connects most of a large group.

    Two like lines that aren't connected then have one of their rarest shingles in common. At the first such
    shingle, both lines have enough shingles left for all that they must share; other pairs aren't compared.
    """
    lines = saved(ranked_shingles(sets))
    rare = lines.select("id", "size", F.inline("rare"))
    keyed = bands.union(rare.select("id", "shingle")).join(lines.select("id", "size", "weight"), "id")
    usual = keyed.groupBy("key").agg(F.max(F.struct("weight", "id", "size")).alias("usual"), F.count("*").alias("n")).where("n > 1")
    near = keyed.join(small(saved(usual.select("key", F.col("usual.id").alias("other"), F.col("usual.size").alias("other_size")))), "key")
    near = near.where("id <> other").where(F.least("size", "other_size") >= LEAST * F.greatest("size", "other_size"))
    central = alike(saved(near.select("id", "other").distinct()), sets).where("alike").select("id", "other")
    groups = connected_components(links.union(central))

    found = rare.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    found = saved(found.select("id", "size", "left", "shingle", "component"))
    shared = LEAST / (1 + LEAST)
    shorter = found.where(F.col("left") >= F.round(2 * shared * F.col("size"), 6))
    heads = shorter.groupBy("shingle", "component", "size").agg(F.max("left").alias("left"))
    longer = found.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("size", "left", "component")), F.col("id").alias("other"))
    fits = (F.col("size") <= F.col("other_size")) & (F.col("size") >= LEAST * F.col("other_size"))
    enough = F.least("left", "other_left") >= F.round(shared * (F.col("size") + F.col("other_size")), 6)
    pairs = heads.join(longer, "shingle").where((F.col("component") != F.col("other_component")) & fits & enough)
    pairs = pairs.drop("left").join(shorter, ["shingle", "component", "size"]).where(enough)
    pairs = saved(pairs.select(F.least("id", "other").alias("id"), F.greatest("id", "other").alias("other")).distinct())
    return groups.toDF("id", "other").union(alike(pairs, sets).where("alike").select("id", "other"))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(key, dropped): for each document with lines to drop, their places from 0."""
    signed = lines_of(documents).withColumn("set", shingles("line"))
    signed = signed.select("id", "key", "place", *(F.get("set", F.lit(i)).alias(f"s{i}") for i in range(SIGNATURE)))
    firsts = [F.min("key").alias("key"), F.min_by("place", "key").alias("place"), F.count("*").alias("n")]
    signed = saved(signed.groupBy("id").agg(*firsts, *(F.min(f"s{i}").alias(f"s{i}") for i in range(SIGNATURE))))
    groups = connected_components(near_links(documents, signed))
    members = saved(signed.join(groups.withColumnRenamed("node", "id"), "id").select("id", "key", "place", "component"))
    stays = members.groupBy("component").agg(F.min("key").alias("key"), F.min_by("id", "key").alias("id")).select("id", F.lit(True).alias("stays"))
    near = members.join(stays, "id", "left").select("id", "key", "place", F.coalesce("stays", F.lit(False)).alias("stays"))
    copied = signed.where("n > 1").join(members.select("id"), "id", "left_anti").select("id", "key", "place", F.lit(True).alias("stays"))
    judged = saved(near.union(copied).select("id", F.col("key").alias("first"), F.col("place").alias("first_place"), "stays"))
    found = lines_of(documents).join(small(judged), "id")
    dropped = found.where(~(F.col("stays") & F.col("first").eqNullSafe(F.col("key")) & (F.col("place") == F.col("first_place"))))
    return dropped.groupBy("key").agg(F.collect_set("place").alias("dropped"))


def without_repeated_lines(documents: DataFrame, key: str, text: str, removed: str = "lines_removed") -> DataFrame:
    """``documents`` with each group of equal or nearly equal lines cut down to one line.

    The line that stays is in the document with the smallest key. Lines without a letter or digit
    always stay. Every row stays, with all its columns and the number of lines removed; a text may
    end up empty, and a null text stays null. Rows that share both key and text are one document. Lines are told
    apart by 64-bit hashes: among a billion lines, the odds that any two are mixed up are one to forty.
    """
    document = F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("text"))
    rows = documents.select(document.alias("key"), F.col(text).alias("text"))
    owner, dropped = unused(documents, "_owner"), unused(documents, "_dropped")
    places = small(saved(repeated_lines(rows).toDF(owner, dropped)), dropped)
    joined = documents.join(places, document.eqNullSafe(F.col(owner)), "left")
    left = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(dropped, i))
    count = F.when(F.col(dropped).isNull(), 0).otherwise(F.size(dropped))
    shown = F.when(F.col(dropped).isNull(), F.col(text)).otherwise(F.array_join(left, "\n"))
    return joined.select(*(shown.alias(text) if c == text else F.col(c) for c in documents.columns), count.alias(removed))
