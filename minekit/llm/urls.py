"""URL rules looked up in a cascade of Bloom filters, without a join.

A rule is a host and the start of a path, such as `example.org/es/`. Each URL has a
few possible keys of that form. A first filter holds the listed keys. The second
holds those unlisted keys of the corpus that pass the first, the third the listed
keys that pass the second, and so on until nothing passes wrongly. As the levels
are built over all keys of the corpus, every answer about them is exact.

The filters have about as many bits as listed keys times log2(corpus keys / listed
keys), so they go to the tasks as constants. Everything runs as Spark SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minekit.runtime import cut_lineage, read_table

#: Host, start of the path, and verdict.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: One filter: its bits in words of 64, their number, and how many bits a key sets.
Filter = tuple[Column, int, int]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased (A to Z) host and path of a URL; both empty where it is null or has no `://`."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def _keys(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """What a rule that fits the URL could be called, for every shape of rule in the list."""
    shapes = sorted({(h.count(".") + 1, len(p)) for h, p, _ in rules})
    key = [F.when(F.length(path) >= n, F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, n))) for labels, n in shapes]
    return F.array_distinct(F.array_compact(F.array(*key))) if key else F.array().cast("array<string>")


def _places(key: Column, level: int, bits: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(hashes)]


def _passes(key: Column, level: int, level_filter: Filter) -> Column:
    words, bits, hashes = level_filter
    test = F.lit(True)
    for place in _places(key, level, bits, hashes):
        test = test & (F.getbit(F.get(words, (F.floor(place / 64)).cast("int")), (place % 64).cast("int")) == 1)
    return test


def cascade(keys: DataFrame) -> list[Filter]:
    """Filters that tell the listed keys from all others of a table (key string, listed boolean)."""
    keys = cut_lineage(keys)
    total = dict(keys.groupBy("listed").count().collect())
    listed, other = total.get(True, 0), total.get(False, 0)
    levels: list[Filter] = []
    inside, rate = keys, min(0.5, listed / (math.sqrt(2) * other)) if other else 0.5
    while True:
        mine = inside.where(F.col("listed") == F.lit(len(levels) % 2 == 0))
        n = mine.count()
        if not n:
            return levels
        hashes = max(1, round(-math.log2(rate)))
        bits = 64 * math.ceil(n * hashes / math.log(2) / 64)
        place = F.explode(F.array(*_places(F.col("key"), len(levels), bits, hashes)))
        words = mine.select(place.alias("place")).groupBy(F.floor(F.col("place") / 64).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))
        found = dict(words.collect())
        packed = F.split(F.lit(",".join(str(found.get(i, 0)) for i in range(bits // 64))), ",").cast("array<bigint>")
        levels.append((packed, bits, hashes))
        # Keys of this level all pass; what matters next are the others that pass too.
        inside = inside.where(_passes(F.col("key"), len(levels) - 1, levels[-1]))
        rate = 0.5


def contains(levels: list[Filter], key: Column) -> Column:
    """Whether a key is listed: decided by the first level that it does not pass."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(range(len(levels))):
        answer = F.when(_passes(key, level, levels[level]), answer).otherwise(level % 2 == 1)
    return answer


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, the longest rule that fits (`host/path`, else null) and its verdict, in a struct `judged`.

    A rule fits its host and all subdomains where the path starts with the rule's.
    Of equally long rules the one with the longer host wins. URLs without a rule,
    null ones among them, get the `default` verdict.
    """
    spark = pages.sparkSession
    listed = spark.createDataFrame([(h + p, v == "block") for h, p, v in rules], "key string, blocked boolean")
    host, path = host_and_path(pages[url].cast("string"))
    seen = pages.select(F.explode(_keys(host, path, rules)).alias("key"), F.lit(False).alias("listed"))
    universe = seen.union(listed.select("key", F.lit(True))).groupBy("key").agg(F.max("listed").alias("listed"))
    known, blocked = cascade(universe), cascade(listed.withColumnRenamed("blocked", "listed"))

    fitting = F.filter(_keys(host, path, rules), lambda key: contains(known, key))
    longest = F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key), F.instr(key, "/"), key.alias("key"))))["key"]
    verdict = F.when(longest.isNull(), default).when(contains(blocked, longest), "block").otherwise("allow")
    return pages.withColumn("judged", F.struct(host.alias("host"), path.alias("path"), longest.alias("rule"), verdict.alias("verdict")))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url")).select("page_id", "judged.*")
