"""Token, pair and PMI statistics over a corpus of lines.

Input is a DataFrame of distinct lines with ``line_id`` and ``text`` (see
``minekit.sources.corpus``). With ``N`` the number of lines, ``n(x)`` the
number of lines containing token ``x`` and ``n(x, y)`` the number containing
both, ``PMI(x, y) = log10(n(x, y) * N / (n(x) * n(y)))`` with no smoothing; the
ratio inside the logarithm is called ``lift``.

Pair work is quadratic in the distinct tokens of a line, so three rewrites keep
it down:

1. pairs are generated once per unordered pair (``x < y``) and mirrored at the end;
2. for a count threshold ``t``, tokens in fewer than ``t`` lines are dropped
   before pairing, since ``n(x, y) <= min(n(x), n(y))``;
3. lookups restrict lines to the requested tokens before pairing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minekit.functions.text import distinct_sorted_tokens, tokenize
from minekit.operators.pair_blocks import pair_counts, pair_number
from minekit.runtime import cut_lineage, one_row, task_count

# Counted once per line beside its tokens, so that N comes with n(x); no token is empty.
LINE_KEY = ""


def check_threshold(threshold) -> int:
    if isinstance(threshold, bool) or not isinstance(threshold, int) or threshold < 1:
        raise ValueError(f"threshold must be a positive integer, got {threshold!r}")
    return threshold


def line_tokens(lines: DataFrame) -> DataFrame:
    """line_id, tokens: ordered tokens of every line, repeats kept."""
    return lines.select("line_id", tokenize(F.col("text")).alias("tokens"))


def line_token_sets(lines: DataFrame) -> DataFrame:
    """line_id, tokens: each line's distinct tokens in ascending order."""
    return lines.select("line_id", distinct_sorted_tokens(tokenize(F.col("text"))).alias("tokens"))


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """line_id, position (0-based), token: one row per token occurrence."""
    return line_tokens(lines).select(
        "line_id", F.posexplode("tokens").alias("position", "token")
    )


def line_count(lines: DataFrame) -> DataFrame:
    """One row: line_count = N, blank and token-free lines included."""
    return lines.agg(F.count(F.lit(1)).alias("line_count"))


def token_counts(lines: DataFrame) -> DataFrame:
    """token, occurrences: every occurrence counted, repeats within a line too."""
    return (
        line_tokens(lines)
        .select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def token_line_counts(sets: DataFrame) -> DataFrame:
    """token, line_count = n(x), from per-line token sets."""
    return (
        sets.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def line_keys(sets: DataFrame) -> DataFrame:
    """line_id, token: each line's distinct tokens, plus ``LINE_KEY`` once for the line itself."""
    return sets.select("line_id", F.explode(F.array_union(F.array(F.lit(LINE_KEY)), F.col("tokens"))).alias("token"))


def lines_in(counts: DataFrame) -> DataFrame:
    """N as one row ``_n``, from the line count of ``LINE_KEY``; 0 without lines."""
    own = counts.filter(F.col("token") == LINE_KEY)
    return one_row(own.agg(F.coalesce(F.max("line_count"), F.lit(0)).alias("_n")))


def vocabulary(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """token, line_count = n(x) of every token, and N as one row ``_n``, from one pass over the lines."""
    counts = cut_lineage(line_keys(sets).groupBy("token").agg(F.count(F.lit(1)).alias("line_count")))
    return counts.filter(F.col("token") != LINE_KEY), lines_in(counts)


def token_line_probabilities(lines: DataFrame) -> DataFrame:
    """token, line_count = n(x), probability = n(x) / N."""
    counts, n = vocabulary(line_token_sets(lines))
    return counts.crossJoin(n).select(
        "token", "line_count", (F.col("line_count") / F.col("_n")).alias("probability")
    )


def top_tokens(lines: DataFrame, k: int = 50) -> DataFrame:
    """rank, token, line_count, probability for the ``k`` tokens in most lines.

    Ties are broken by ascending token. The ordering runs as a top-k (no full
    sort), and only ``k`` rows reach the ranking window.
    """
    if k < 1:
        raise ValueError("k must be positive")
    top = (
        token_line_probabilities(lines)
        .orderBy(F.desc("line_count"), F.asc("token"))
        .limit(k)
    )
    from pyspark.sql import Window

    order = Window.orderBy(F.desc("line_count"), F.asc("token"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "token", "line_count", "probability"
    )


# Positions per block when a line's pairs are spread over tasks.
PAIR_BLOCK = 64
def spread_pairs(df: DataFrame, arr: str, line_col: str = "line_id", keep: tuple = ()) -> DataFrame:
    """``a``, ``b`` for every two positions i < j of each row's array.

    Pair work is quadratic in the array length, and one long line can hold
    millions of pairs. Each row is cut into blocks of ``PAIR_BLOCK`` first
    positions and the blocks are hash-spread over a fixed number of tasks, so
    no task holds more than a block's share of one line however long the line,
    and small inputs that sit in one partition still pair in parallel.
    """
    n_tasks = task_count(df.sparkSession)
    size = F.size(F.col(arr))
    last_block = F.floor((size - 2) / PAIR_BLOCK).cast("int")
    blocks = (
        df.filter(size >= 2)
        .select(line_col, *keep, F.col(arr).alias("_arr"), F.explode(F.sequence(F.lit(0), last_block)).alias("_blk"))
        .repartition(n_tasks, line_col, "_blk")
    )
    start = F.col("_blk") * PAIR_BLOCK
    stop = F.least(start + PAIR_BLOCK, F.size("_arr") - 1) - 1
    firsts = blocks.select(*keep, "_arr", F.explode(F.sequence(start, stop)).alias("_i"))
    return firsts.select(
        *keep,
        F.get(F.col("_arr"), F.col("_i")).alias("a"),
        F.explode(F.slice(F.col("_arr"), F.col("_i") + 2, F.size(F.col("_arr")))).alias("b"),
    )


def unordered_pairs(sets: DataFrame, tokens: str = "tokens", keep: tuple = ()) -> DataFrame:
    """token1 < token2 for every two distinct tokens of each line's sorted token array."""
    return spread_pairs(sets, tokens, keep=keep).select(
        *keep, F.col("a").alias("token1"), F.col("b").alias("token2")
    )


def mirror_pairs(pairs: DataFrame, value_cols: list[str], swap: dict[str, str] | None = None) -> DataFrame:
    """Both directions of each unordered pair row, in one pass over the input.

    ``swap`` names columns that trade places along with token1 and token2.
    """
    swap = dict(swap or {})
    swap.setdefault("token1", "token2")
    swap.setdefault("token2", "token1")
    names = list(dict.fromkeys(["token1", "token2", *value_cols, *swap.keys()]))
    forward = F.struct(*[F.col(c).alias(c) for c in names])
    backward = F.struct(*[F.col(swap.get(c, c)).alias(c) for c in names])
    return pairs.select(F.inline(F.array(forward, backward))).select(*names)


def pair_position_counts(lines: DataFrame, min_count: int = 1) -> DataFrame:
    """token1, token2, position_pairs: sum over lines of copies(x) * copies(y), x != y.

    Per-line copy counts group on (line_id, token), which the line partitioning
    already satisfies. Tokens are replaced by integer ids so the pair
    aggregate, the only large shuffle, works on one 64-bit key per pair; only
    the counted pairs are decoded back to tokens.
    """
    occ = line_tokens(lines).select("line_id", F.explode("tokens").alias("token"))
    copies = cut_lineage(occ.groupBy("line_id", "token").agg(F.count(F.lit(1)).alias("copies")))
    ids = cut_lineage(token_ids(copies.select("token").distinct()))
    per_line = (
        copies.join(ids, "token")
        .groupBy("line_id")
        .agg(F.array_sort(F.collect_list(F.struct("id", "copies"))).alias("tc"))
    )
    pairs = spread_pairs(per_line, "tc")
    counted = (
        pairs.groupBy(pair_key(F.col("a.id"), F.col("b.id")).alias("pair"))
        .agg(F.sum(F.col("a.copies") * F.col("b.copies")).alias("position_pairs"))
        .filter(F.col("position_pairs") >= min_count)
    )
    return mirror_pairs(decode_pairs(counted, ids), ["position_pairs"]).select("token1", "token2", "position_pairs")


def frequent_token_sets(sets: DataFrame, frequent: DataFrame) -> DataFrame:
    """Each line's sorted tokens restricted to ``frequent`` (a one-column ``token`` table).

    ``frequent`` is broadcast when a count proves it small; the semi join then
    keeps the line partitioning and regrouping by line needs no shuffle.
    """
    occ = sets.select("line_id", F.explode("tokens").alias("token"))
    kept = occ.join(frequent.select("token"), "token", "left_semi")
    return (
        kept.groupBy("line_id")
        .agg(F.array_sort(F.collect_list("token")).alias("tokens"))
        .filter(F.size("tokens") >= 2)
    )


def token_ids(tokens: DataFrame) -> DataFrame:
    """token, id: dense integer ids 1..V in token order for a table of distinct tokens.

    Pair work then hashes and shuffles one 64-bit key per pair instead of two
    strings. Ids come from a distributed global ranking, not a one-task window.
    """
    from minekit.operators.ranking import global_positions

    ranked = global_positions(tokens.select("token"), [F.col("token")], "id")
    return ranked.select("token", F.col("id").cast("int").alias("id"))


def encoded_sets(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """line_id, ids: each line's tokens that have an id, as a sorted id array (lines with two or more)."""
    occ = sets.select("line_id", F.explode("tokens").alias("token"))
    joined = occ.join(ids, "token")
    return (
        joined.groupBy("line_id")
        .agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .filter(F.size("ids") >= 2)
    )


def pair_key(a, b):
    """One 64-bit key for an id pair: ``a`` in the high 32 bits, ``b`` in the low 32."""
    return F.shiftleft(a.cast("bigint"), 32).bitwiseOR(b.cast("bigint"))


def decode_pairs(keyed: DataFrame, ids: DataFrame, key: str = "pair", counts: bool = False) -> DataFrame:
    """Replace ``key`` by token1, token2 through the id table (broadcast when small).

    With ``counts``, the table's line_count comes along as token1_count and token2_count.
    """

    def names(end: str, name: str) -> DataFrame:
        count = [F.col("line_count").alias(f"{name}_count")] if counts else []
        return ids.select(F.col("id").alias(end), F.col("token").alias(name), *count)

    low = F.lit(0xFFFFFFFF)
    split = keyed.select(
        "*", F.shiftright(F.col(key), 32).cast("int").alias("_a"), F.col(key).bitwiseAND(low).cast("int").alias("_b")
    ).drop(key)
    return (
        split.join(names("_a", "token1"), "_a")
        .join(names("_b", "token2"), "_b")
        .drop("_a", "_b")
    )


def cooccurrence_unordered(sets: DataFrame, vocab: DataFrame, threshold: int, with_counts: bool = False) -> DataFrame:
    """token1 < token2, cooc_count = n(x, y) >= threshold, with frequency pruning; on request token1_count and token2_count too.

    Only tokens in at least ``threshold`` lines get ids and take part in pairs.
    Ids follow token order, so id order equals token order within a pair.
    """
    check_threshold(threshold)
    ids = cut_lineage(token_ids(vocab.filter(F.col("line_count") >= threshold).select("token")))
    counted = pair_counts(encoded_sets(sets, ids), ids.count(), threshold)
    keyed = counted.select(pair_key(F.col("a"), F.col("b")).alias("pair"), F.col("n").alias("cooc_count"))
    if with_counts:
        return decode_pairs(keyed, cut_lineage(ids.join(vocab, "token")), counts=True)
    return decode_pairs(keyed, ids).select("token1", "token2", "cooc_count")


def cooccurrence_counts(lines: DataFrame, threshold: int = 50) -> DataFrame:
    """token1, token2, cooc_count for every ordered pair x != y with n(x, y) >= threshold."""
    sets = line_token_sets(lines)
    vocab = token_line_counts(sets)
    return mirror_pairs(cooccurrence_unordered(sets, vocab, threshold), ["cooc_count"])


def lift_expr(cooc: str, n_lines: str, nx: str, ny: str):
    """n(x, y) * N / (n(x) * n(y)) in doubles; ``lift_order`` compares exactly."""
    num = F.col(cooc).cast("double") * F.col(n_lines).cast("double")
    den = F.col(nx).cast("double") * F.col(ny).cast("double")
    return num / den


# Long division for lift: digits per step, and steps that tell any two fractions apart
# whose denominators are below 10^26, which means up to 10^13 lines.
_STEP_DIGITS = 12
_STEPS = 5


def lift_order(cooc: Column, nx: Column, ny: Column) -> Column:
    """An array that sorts like the exact fraction n(x, y) / (n(x) * n(y)), and so like lift.

    N is the same for all pairs of a corpus. The array holds the fraction's decimal
    digits in groups; equal fractions have equal digits.
    """
    scale = F.lit(10**_STEP_DIGITS).cast("decimal(13,0)")
    den = (nx.cast("decimal(13,0)") * ny.cast("decimal(13,0)")).cast("decimal(26,0)")
    rest, digits = cooc.cast("decimal(26,0)"), []
    for _ in range(_STEPS):
        scaled = rest * scale
        digits.append(F.call_function("div", scaled, den))
        rest = (scaled % den).cast("decimal(26,0)")
    return F.array(*digits)


def pmi_expr(lift):
    return F.when(lift > 0, F.log10(lift))


def pmi_unordered(lines: DataFrame, threshold: int = 50) -> DataFrame:
    """token1 < token2 with cooc_count >= threshold, both token counts, lift and pmi."""
    check_threshold(threshold)
    sets = line_token_sets(lines)
    vocab, n = vocabulary(sets)
    joined = cooccurrence_unordered(sets, vocab, threshold, with_counts=True).crossJoin(n)
    lift = lift_expr("cooc_count", "_n", "token1_count", "token2_count")
    return joined.select(
        "token1",
        "token2",
        "cooc_count",
        "token1_count",
        "token2_count",
        lift.alias("lift"),
        F.log10(lift).alias("pmi"),
    )


def pmi(lines: DataFrame, threshold: int = 50) -> DataFrame:
    """token1, token2, pmi, cooc_count, token1_count, token2_count for both directions
    of every pair with n(x, y) >= threshold; pmi(x, y) equals pmi(y, x) exactly."""
    one_way = pmi_unordered(lines, threshold)
    return mirror_pairs(
        one_way,
        ["pmi", "cooc_count"],
        swap={"token1_count": "token2_count", "token2_count": "token1_count"},
    ).select("token1", "token2", "pmi", "cooc_count", "token1_count", "token2_count")


def pmi_ranked(lines: DataFrame, threshold: int = 50, k: int = 100) -> DataFrame:
    """rank, token1 < token2, counts and pmi of the ``k`` unordered pairs of highest lift."""
    from pyspark.sql import Window

    by_lift = lift_order(F.col("cooc_count"), F.col("token1_count"), F.col("token2_count"))
    keys = [F.desc("_lift"), F.asc("token1"), F.asc("token2")]
    top = pmi_unordered(lines, threshold).withColumn("_lift", by_lift).orderBy(*keys).limit(k)
    order = Window.orderBy(*keys)
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "token1",
        "token2",
        "cooc_count",
        "token1_count",
        "token2_count",
        "pmi",
    )


def distinct_pair_count(lines: DataFrame) -> DataFrame:
    """One row: distinct_pairs, the number of ordered pairs x != y sharing a line.

    Counted over unordered pairs and doubled; no pruning is possible here.
    """
    sets = line_token_sets(lines)
    ids = cut_lineage(token_ids(token_line_counts(sets).select("token")))
    return _distinct_pairs(sets, ids)


def _distinct_pairs(sets: DataFrame, ids: DataFrame) -> DataFrame:
    return pair_number(encoded_sets(sets, ids), ids.count()).select((F.col("pairs") * 2).alias("distinct_pairs"))


def distinct_token_count(lines: DataFrame) -> DataFrame:
    """One row: distinct_tokens."""
    return token_line_counts(line_token_sets(lines)).agg(
        F.count(F.lit(1)).alias("distinct_tokens")
    )


def corpus_profile(lines: DataFrame) -> DataFrame:
    """One row: lines, empty_lines, token_occurrences, distinct_tokens, distinct_pairs."""
    # The corpus is tokenized once; all figures come from the stored words.
    per_line = line_tokens(lines).select("line_id", F.size("tokens").alias("n"), distinct_sorted_tokens(F.col("tokens")).alias("tokens"))
    per_line = cut_lineage(per_line)
    basic = per_line.agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("n") == 0, 1).otherwise(0)).cast("bigint").alias("empty_lines"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("token_occurrences"),
    )
    # One vocabulary pass serves both distinct counts: the id table has a row per token.
    sets = per_line.select("line_id", "tokens")
    ids = cut_lineage(token_ids(token_line_counts(sets).select("token")))
    vocabulary = ids.agg(F.count(F.lit(1)).alias("distinct_tokens"))
    return (
        basic.crossJoin(one_row(vocabulary))
        .crossJoin(one_row(_distinct_pairs(sets, ids)))
        .select("lines", "empty_lines", "token_occurrences", "distinct_tokens", "distinct_pairs")
    )


def pmi_by_group(lines: DataFrame, group: str, threshold: int) -> DataFrame:
    """PMI within each value of ``group``: ``group``, token1, token2, pmi, cooc_count,
    token1_count, token2_count, with N, n(x) and n(x, y) counted over that group's lines.

    Pairs aggregate on (group, 64-bit id pair) with partial aggregation, so a
    group holding a large share of the lines is split across tasks like any
    other work; only tokens frequent within their own group are paired.
    """
    check_threshold(threshold)
    sets = lines.select("line_id", group, distinct_sorted_tokens(tokenize(F.col("text"))).alias("tokens"))
    occ = sets.select("line_id", group, F.explode("tokens").alias("token"))
    vocab = cut_lineage(occ.groupBy(group, "token").agg(F.count(F.lit(1)).alias("line_count")))
    frequent = cut_lineage(vocab.filter(F.col("line_count") >= threshold).select(group, "token"))
    ids = cut_lineage(token_ids(frequent.select("token").distinct()))
    kept = occ.join(frequent, [group, "token"], "left_semi").join(ids, "token")
    enc = (
        kept.groupBy("line_id", group)
        .agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .filter(F.size("ids") >= 2)
    )
    counted = (
        spread_pairs(enc, "ids", keep=(group,))
        .groupBy(group, pair_key(F.col("a"), F.col("b")).alias("pair"))
        .agg(F.count(F.lit(1)).alias("cooc_count"))
        .filter(F.col("cooc_count") >= threshold)
    )
    pairs = decode_pairs(counted, ids)
    sizes = lines.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    joined = (
        pairs.join(vocab.select(group, F.col("token").alias("token1"), F.col("line_count").alias("token1_count")),
                   [group, "token1"])
        .join(vocab.select(group, F.col("token").alias("token2"), F.col("line_count").alias("token2_count")),
              [group, "token2"])
        .join(sizes, group)
    )
    lift = lift_expr("cooc_count", "_n", "token1_count", "token2_count")
    one_way = joined.select(group, "token1", "token2", "cooc_count", "token1_count", "token2_count",
                            F.log10(lift).alias("pmi"))
    return mirror_pairs(
        one_way, ["pmi", "cooc_count", group], swap={"token1_count": "token2_count", "token2_count": "token1_count"}
    ).select(group, "token1", "token2", "pmi", "cooc_count", "token1_count", "token2_count")


def next_words(lines: DataFrame, k: int = 5) -> DataFrame:
    """token, rank, follower, follow_count, probability: the ``k`` words that most often come right after each word.

    Every place counts, whatever separates the two words. A probability is the share of
    the places where any word follows. Counts are summed up before they are shuffled, and a word
    passes at most ``k`` followers per task to the final ranking.
    """
    tokens = line_tokens(lines).where(F.size("tokens") > 1)
    places = F.arrays_zip(
        F.slice("tokens", F.lit(1), F.size("tokens") - 1).alias("token"), F.slice("tokens", F.lit(2), F.size("tokens") - 1).alias("follower")
    )
    counts = cut_lineage(tokens.select(F.inline(places)).toDF("token", "follower").groupBy("token", "follower").agg(F.count(F.lit(1)).alias("follow_count")))
    totals = counts.groupBy("token").agg(F.sum("follow_count").alias("_followed"))
    order = Window.partitionBy("token").orderBy(F.desc("follow_count"), F.asc("follower"))
    top = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return top.join(totals, "token").select("token", "rank", "follower", "follow_count", (F.col("follow_count") / F.col("_followed")).alias("probability"))
