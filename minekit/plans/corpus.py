"""Corpus jobs: each reads ``play_lines`` from a data folder and returns one table.

Every job works on the distinct lines of the corpus (repeated load rows count
once, null text is an empty line). The SQL constants state the same results in
DuckDB over the raw tables and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minekit.operators import text as ops
from minekit.operators import usage
from minekit.runtime import job_dir
from minekit.sources.corpus import CORPUS_COLUMNS, read_corpus
from minekit.sources.word_index import WordIndex

PMI_THRESHOLD = 50
TOP_TOKENS = 50
TOP_PAIRS = 100


def read_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct line_id: line_id, play_id, line_no, speaker, text ('' for null)."""
    return read_corpus(spark, data_dir, columns=CORPUS_COLUMNS)


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, position, token for every token occurrence of the corpus."""
    return ops.tokenize_lines(read_corpus(spark, data_dir))


def corpus_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: line_count = N."""
    return ops.line_count(read_corpus(spark, data_dir, columns=("line_id",)))


def corpus_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """token, occurrences."""
    return ops.token_counts(read_corpus(spark, data_dir))


def corpus_token_line_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """token, line_count, probability."""
    return ops.token_line_probabilities(read_corpus(spark, data_dir))


def corpus_distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: distinct_tokens."""
    return ops.distinct_token_count(read_corpus(spark, data_dir))


def corpus_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: distinct_pairs (ordered, so always even)."""
    return ops.distinct_pair_count(read_corpus(spark, data_dir))


def corpus_top_tokens(spark: SparkSession, data_dir: str, k: int = TOP_TOKENS) -> DataFrame:
    """rank, token, line_count, probability of the ``k`` tokens in most lines."""
    return ops.top_tokens(read_corpus(spark, data_dir), k)


def corpus_pair_position_counts(spark: SparkSession, data_dir: str, min_count: int = 1) -> DataFrame:
    """token1, token2, position_pairs."""
    return ops.pair_position_counts(read_corpus(spark, data_dir), min_count)


def corpus_cooccurrence_counts(
    spark: SparkSession, data_dir: str, threshold: int = PMI_THRESHOLD
) -> DataFrame:
    """token1, token2, cooc_count with n(x, y) >= threshold, both directions."""
    return ops.cooccurrence_counts(read_corpus(spark, data_dir), threshold)


def corpus_pmi(
    spark: SparkSession, data_dir: str, threshold: int = PMI_THRESHOLD, out_dir: str | None = None
) -> DataFrame:
    """Write the PMI table (replacing an earlier run) and return it as read back.

    Columns: token1, token2, pmi, cooc_count, token1_count, token2_count.
    """
    ops.check_threshold(threshold)
    path = job_dir(spark, "corpus_pmi", data_dir, out_dir) + f"/t={threshold}"
    ops.pmi(read_corpus(spark, data_dir), threshold).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def corpus_pmi_ranked(
    spark: SparkSession, data_dir: str, threshold: int = PMI_THRESHOLD, k: int = TOP_PAIRS
) -> DataFrame:
    """rank, token1, token2, cooc_count, token1_count, token2_count, pmi of the top ``k`` pairs by lift."""
    return ops.pmi_ranked(read_corpus(spark, data_dir), threshold, k)


def corpus_pmi_by_play(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    """play_id, token1, token2, pmi, cooc_count, token1_count, token2_count: PMI within each play.

    N, n(x) and n(x, y) count the lines of one play, so plays of very
    different sizes can be compared; pairs need ``threshold`` shared lines in
    the play.
    """
    lines = read_corpus(spark, data_dir, columns=("line_id", "play_id", "text"))
    return ops.pmi_by_group(lines, "play_id", threshold)


def next_word_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five words most likely to follow each word of the corpus, written as a table for later lookups."""
    path = job_dir(spark, "next_word_table", data_dir, out_dir) + "/table"
    ops.next_words(read_corpus(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def word_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """token, line_id, occurrences, first_position: the lines of every word, stored for lookups by word."""
    return WordIndex.write(read_corpus(spark, data_dir), job_dir(spark, "word_index", data_dir, out_dir)).table()


def similar_words(spark: SparkSession, data_dir: str, threshold: int = PMI_THRESHOLD) -> DataFrame:
    """token, rank, similar_token, similarity: the five words used most like each frequent word."""
    return usage.similar_words(read_corpus(spark, data_dir), threshold)


def play_typical_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """play_id, rank, token, lines_in_play, lines_in_corpus, score: the ten words that set each play apart."""
    lines = read_corpus(spark, data_dir, columns=("line_id", "play_id", "text"))
    return usage.typical_words(lines, "play_id").withColumnRenamed("lines_in_group", "lines_in_play")


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: lines, empty_lines, token_occurrences, distinct_tokens, distinct_pairs."""
    return ops.corpus_profile(read_corpus(spark, data_dir))


# DuckDB: distinct lines and their tokens (capital dotted I lower-cases to i + U+0307, as in Java).
CORPUS_TOKENS_SQL = r"""
lines AS (
  SELECT line_id, any_value(play_id) AS play_id, any_value(line_no) AS line_no,
         any_value(speaker) AS speaker, any_value(coalesce(text, '')) AS text
  FROM play_lines GROUP BY line_id
),
toks AS (
  SELECT line_id,
         regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[a-z]+(?:''[a-z]+)?') AS tokens
  FROM lines
),
sets AS (SELECT line_id, list_distinct(tokens) AS tokens FROM toks),
occ AS (SELECT DISTINCT line_id, unnest(tokens) AS token FROM sets),
vocab AS (SELECT token, count(*)::BIGINT AS line_count FROM occ GROUP BY token),
n AS (SELECT count(*)::BIGINT AS n FROM lines)
"""

READ_CORPUS_LINES_SQL = "WITH" + CORPUS_TOKENS_SQL + """
SELECT line_id, play_id, line_no, speaker, text FROM lines
"""

TOKENIZE_LINES_SQL = "WITH" + CORPUS_TOKENS_SQL + """
SELECT line_id, (generate_subscripts(tokens, 1) - 1)::INT AS position, unnest(tokens) AS token FROM toks
"""

LINE_COUNT_SQL = "WITH" + CORPUS_TOKENS_SQL + "SELECT n AS line_count FROM n"

TOKEN_COUNTS_SQL = "WITH" + CORPUS_TOKENS_SQL + """
SELECT token, count(*)::BIGINT AS occurrences FROM (SELECT unnest(tokens) AS token FROM toks) GROUP BY token
"""

TOKEN_LINE_PROBABILITIES_SQL = "WITH" + CORPUS_TOKENS_SQL + """
SELECT token, line_count, line_count / n AS probability FROM vocab, n
"""

DISTINCT_TOKENS_SQL = "WITH" + CORPUS_TOKENS_SQL + "SELECT count(*)::BIGINT AS distinct_tokens FROM vocab"

_UNORDERED_PAIRS_SQL = """
pairs AS (
  SELECT a.line_id, a.token AS token1, b.token AS token2
  FROM occ a JOIN occ b ON a.line_id = b.line_id AND a.token < b.token
)
"""

DISTINCT_PAIRS_SQL = "WITH" + CORPUS_TOKENS_SQL + "," + _UNORDERED_PAIRS_SQL + """
SELECT (2 * count(*))::BIGINT AS distinct_pairs FROM (SELECT DISTINCT token1, token2 FROM pairs)
"""

TOP_TOKENS_SQL = "WITH" + CORPUS_TOKENS_SQL + """
SELECT row_number() OVER (ORDER BY line_count DESC, token)::INT AS rank, token, line_count,
       line_count / n AS probability
FROM vocab, n ORDER BY line_count DESC, token LIMIT 50
"""

PAIR_POSITION_COUNTS_SQL = "WITH" + CORPUS_TOKENS_SQL + """,
copies AS (
  SELECT line_id, token, count(*) AS c FROM (SELECT line_id, unnest(tokens) AS token FROM toks)
  GROUP BY line_id, token
)
SELECT a.token AS token1, b.token AS token2, sum(a.c * b.c)::BIGINT AS position_pairs
FROM copies a JOIN copies b ON a.line_id = b.line_id AND a.token <> b.token
GROUP BY a.token, b.token
"""

_COOC_SQL = """
frequent AS (SELECT token FROM vocab WHERE line_count >= 50),
focc AS (SELECT occ.* FROM occ JOIN frequent USING (token)),
cooc AS (
  SELECT a.token AS token1, b.token AS token2, count(*)::BIGINT AS cooc_count
  FROM focc a JOIN focc b ON a.line_id = b.line_id AND a.token <> b.token
  GROUP BY a.token, b.token HAVING count(*) >= 50
)
"""

COOCCURRENCE_COUNTS_SQL = "WITH" + CORPUS_TOKENS_SQL + "," + _COOC_SQL + "SELECT * FROM cooc"

CORPUS_PMI_SQL = "WITH" + CORPUS_TOKENS_SQL + "," + _COOC_SQL + """
SELECT c.token1, c.token2,
       log10((c.cooc_count::DOUBLE * n.n) / (v1.line_count::DOUBLE * v2.line_count)) AS pmi,
       c.cooc_count, v1.line_count AS token1_count, v2.line_count AS token2_count
FROM cooc c JOIN vocab v1 ON v1.token = c.token1 JOIN vocab v2 ON v2.token = c.token2, n
"""

PMI_RANKED_SQL = "WITH" + CORPUS_TOKENS_SQL + "," + _COOC_SQL + """,
scored AS (
  SELECT c.token1, c.token2, c.cooc_count, v1.line_count AS token1_count, v2.line_count AS token2_count,
         (c.cooc_count::DOUBLE * n.n) / (v1.line_count::DOUBLE * v2.line_count) AS lift
  FROM cooc c JOIN vocab v1 ON v1.token = c.token1 JOIN vocab v2 ON v2.token = c.token2, n
  WHERE c.token1 < c.token2
)
SELECT row_number() OVER (ORDER BY lift DESC, token1, token2)::INT AS rank, token1, token2,
       cooc_count, token1_count, token2_count, log10(lift) AS pmi
FROM scored ORDER BY lift DESC, token1, token2 LIMIT 100
"""

CORPUS_SUMMARY_SQL = "WITH" + CORPUS_TOKENS_SQL + "," + _UNORDERED_PAIRS_SQL + """
SELECT (SELECT n FROM n) AS lines,
       (SELECT count(*) FROM toks WHERE len(tokens) = 0)::BIGINT AS empty_lines,
       (SELECT coalesce(sum(len(tokens)), 0) FROM toks)::BIGINT AS token_occurrences,
       (SELECT count(*) FROM vocab)::BIGINT AS distinct_tokens,
       (SELECT 2 * count(*) FROM (SELECT DISTINCT token1, token2 FROM pairs))::BIGINT AS distinct_pairs
"""

# DuckDB: PMI within each play, threshold 20.
CORPUS_PMI_BY_PLAY_SQL = "WITH" + CORPUS_TOKENS_SQL + """,
pocc AS (SELECT DISTINCT o.line_id, l.play_id, o.token FROM occ o JOIN lines l USING (line_id)),
pvocab AS (SELECT play_id, token, count(*)::BIGINT AS line_count FROM pocc GROUP BY play_id, token),
psize AS (SELECT play_id, count(*)::BIGINT AS n FROM lines GROUP BY play_id),
pfocc AS (SELECT p.* FROM pocc p JOIN pvocab v USING (play_id, token) WHERE v.line_count >= 20),
pcooc AS (
  SELECT a.play_id, a.token AS token1, b.token AS token2, count(*)::BIGINT AS cooc_count
  FROM pfocc a JOIN pfocc b ON a.line_id = b.line_id AND a.token <> b.token
  GROUP BY a.play_id, a.token, b.token HAVING count(*) >= 20
)
SELECT c.play_id, c.token1, c.token2,
       log10((c.cooc_count::DOUBLE * s.n) / (v1.line_count::DOUBLE * v2.line_count)) AS pmi,
       c.cooc_count, v1.line_count AS token1_count, v2.line_count AS token2_count
FROM pcooc c
JOIN pvocab v1 ON v1.play_id = c.play_id AND v1.token = c.token1
JOIN pvocab v2 ON v2.play_id = c.play_id AND v2.token = c.token2
JOIN psize s ON s.play_id = c.play_id
"""

NEXT_WORD_TABLE_SQL = "WITH" + CORPUS_TOKENS_SQL + """,
places AS (SELECT unnest(tokens[:-2]) AS token, unnest(tokens[2:]) AS follower FROM toks WHERE len(tokens) > 1),
counts AS (SELECT token, follower, count(*)::BIGINT AS follow_count FROM places GROUP BY token, follower)
SELECT token, (row_number() OVER (PARTITION BY token ORDER BY follow_count DESC, follower))::INT AS rank, follower, follow_count,
       follow_count / sum(follow_count) OVER (PARTITION BY token) AS probability
FROM counts QUALIFY rank <= 5
"""

WORD_INDEX_SQL = "WITH" + CORPUS_TOKENS_SQL + """,
places AS (SELECT line_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) - 1 AS position FROM toks)
SELECT token, line_id, count(*)::BIGINT AS occurrences, min(position)::INT AS first_position FROM places GROUP BY token, line_id
"""

SIMILAR_WORDS_SQL = "WITH" + CORPUS_TOKENS_SQL + "," + _COOC_SQL + """,
weights AS (
  SELECT c.token1 AS token, c.token2 AS partner,
         log10((c.cooc_count::DOUBLE * n.n) / (v1.line_count::DOUBLE * v2.line_count)) AS weight
  FROM cooc c JOIN vocab v1 ON v1.token = c.token1 JOIN vocab v2 ON v2.token = c.token2, n
  WHERE c.cooc_count * n.n > v1.line_count * v2.line_count
),
lengths AS (SELECT token, sqrt(sum(weight * weight)) AS length FROM weights GROUP BY token),
products AS (
  SELECT a.token, b.token AS similar_token, sum(a.weight * b.weight) AS product
  FROM weights a JOIN weights b ON a.partner = b.partner AND a.token <> b.token GROUP BY a.token, b.token
),
cosines AS (
  SELECT token, similar_token, product / (l1.length * l2.length) AS similarity
  FROM products JOIN lengths l1 USING (token) JOIN lengths l2 ON l2.token = similar_token
)
SELECT token, (row_number() OVER (PARTITION BY token ORDER BY round(similarity, 9) DESC, similar_token))::INT AS rank, similar_token, similarity
FROM cosines QUALIFY rank <= 5
"""

PLAY_TYPICAL_WORDS_SQL = "WITH" + CORPUS_TOKENS_SQL + """,
plays AS (SELECT play_id, count(*) AS p FROM lines GROUP BY play_id),
held AS (SELECT play_id, token, count(*) AS a FROM occ JOIN lines USING (line_id) GROUP BY play_id, token),
cells AS (
  SELECT play_id, token, a AS lines_in_play, line_count AS lines_in_corpus,
         [a, line_count - a, p - a, n - line_count - p + a] AS found,
         [line_count * p / n, line_count * (n - p) / n, (n - line_count) * p / n, (n - line_count) * (n - p) / n] AS expected
  FROM held JOIN plays USING (play_id) JOIN vocab USING (token), n WHERE a * n > line_count * p
),
scored AS (
  SELECT play_id, token, lines_in_play, lines_in_corpus,
         2 * list_sum([CASE WHEN found[i] = 0 THEN 0 ELSE found[i] * ln(found[i] / expected[i]) END FOR i IN [1, 2, 3, 4]]) AS score
  FROM cells
)
SELECT play_id, (row_number() OVER (PARTITION BY play_id ORDER BY round(score, 9) DESC, token))::INT AS rank,
       token, lines_in_play, lines_in_corpus, score
FROM scored QUALIFY rank <= 10
"""
