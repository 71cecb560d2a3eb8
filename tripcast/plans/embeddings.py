"""Jobs over pretrained and learned vectors: parsing, frozen tables, retrieval and re-ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import encoding as en
from tripcast.operators import lists as li
from tripcast.operators import retrieval as rt
from tripcast.operators import vectors as ve
from tripcast.plans.common import stay_table, with_stays
from tripcast.sources.files import store_partitioned
from tripcast.sources.tables import CITY_VECTOR_SCHEMA, Tables
from tripcast.sources.workspace import materialize, new_output_dir, write_and_reload

DEFAULT_RUN = "fm_prev_city"
FOLDS = [0, 1, 2, 3, 4]


def read_word_vectors(spark: SparkSession, folder: str, d: int = 25) -> DataFrame:
    """One vector per token, later lines winning; writes the table and the dropped-line count."""
    lines = Tables(spark, folder).word_vectors()
    out = new_output_dir(spark, "read_word_vectors")
    ve.dropped_lines(lines, d).write.parquet(f"{out}/dropped_lines")
    return write_and_reload(ve.read_word_vectors(lines, d), f"{out}/vectors")


def _dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(en.fit_dictionaries(stay_table(spark, folder)))


def country_vectors_by_name(spark: SparkSession, folder: str, d: int = 25) -> DataFrame:
    """Frozen country table: row ``code + 1`` holds the vector named like the country."""
    vectors = ve.read_word_vectors(Tables(spark, folder).word_vectors(), d)
    return ve.vectors_by_name(_dictionary(spark, folder), vectors, "hotel_country", d)


def city_vectors_by_id_token(spark: SparkSession, folder: str, d: int = 25) -> DataFrame:
    """Frozen city table: code ``i`` holds the vector of the token ``str(i)``."""
    vectors = ve.read_word_vectors(Tables(spark, folder).word_vectors(), d)
    return ve.vectors_by_id_token(ve.code_range(_dictionary(spark, folder)), vectors, d)


def city_vectors_by_position(spark: SparkSession, folder: str, d: int = 25) -> DataFrame:
    """Frozen city table: code ``i`` holds the file's ``i``-th vector."""
    vectors = ve.read_word_vectors(Tables(spark, folder).word_vectors(), d)
    return ve.vectors_by_position(ve.code_range(_dictionary(spark, folder)), vectors, d)


def store_city_vectors(spark: SparkSession, folder: str, run: str = DEFAULT_RUN, fold: int = 0) -> DataFrame:
    """Write the learned vectors partitioned by run and fold; read back one run and fold."""
    path = f"{new_output_dir(spark, 'store_city_vectors')}/city_vectors"
    store_partitioned(Tables(spark, folder).city_vectors(), path, ["run", "fold"])
    back = spark.read.schema(CITY_VECTOR_SCHEMA).parquet(path)
    return back.filter((F.col("run") == run) & (F.col("fold") == fold)).select("role", "city_id", "bias", "vector")


def context_rows(stays: DataFrame, fold: int | None) -> DataFrame:
    """Scored rows with their previous stay's city: validation rows of ``fold`` and hidden rows.

    A test trip is scored once, on its first hidden stay that has a previous one.
    """
    from pyspark.sql import Window

    prev = F.lag("city_id", 1).over(Window.partitionBy("utrip_id").orderBy("dcount"))
    first_hidden = F.min(F.when((F.col("submission") == 1) & (F.col("dcount") > 0), F.col("dcount"))).over(Window.partitionBy("utrip_id"))
    rows = stays.withColumns({"ctx_city": prev, "_first_hidden": first_hidden})
    hidden = (F.col("submission") == 1) & (F.col("dcount") == F.col("_first_hidden"))
    if fold is None:
        cond = hidden
    else:
        valid = (F.col("fold") == fold) & (F.col("istest") == 0) & (F.col("icount") == 0) & (F.col("n") >= 4)
        cond = valid | hidden
    return rows.filter(cond & F.col("ctx_city").isNotNull()).select("utrip_id", "ctx_city")


def score_by_dot(spark: SparkSession, folder: str, run: str = DEFAULT_RUN, fold: int = 0, k: int = 50) -> DataFrame:
    """Top cities per scored row by context-item dot product plus bias."""
    rows = context_rows(stay_table(spark, folder), fold)
    return rt.score_by_dot(rows, Tables(spark, folder).city_vectors(), run, fold, k)


def average_fold_probabilities(spark: SparkSession, folder: str, run: str = DEFAULT_RUN, k: int = 50) -> DataFrame:
    """Hidden rows' top cities by the mean of the five fold models' probabilities."""
    rows = context_rows(stay_table(spark, folder), None)
    return rt.average_folds(rows, Tables(spark, folder).city_vectors(), run, FOLDS, k, "probabilities")


def average_fold_logits(spark: SparkSession, folder: str, run: str = DEFAULT_RUN, k: int = 50) -> DataFrame:
    """Hidden rows' top cities by the softmax of the five fold models' mean logit."""
    rows = context_rows(stay_table(spark, folder), None)
    return rt.average_folds(rows, Tables(spark, folder).city_vectors(), run, FOLDS, k, "logits")


def rerank_candidates(spark: SparkSession, folder: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Second-stage scores of every list's own cities from the learned vectors."""
    t = Tables(spark, folder)
    stays = stay_table(spark, folder)
    prev_city = stays.filter(F.col("icount") == 1).select("utrip_id", F.col("city_id").alias("ctx_city"))
    return rt.rerank(li.distinct_lists(t.candidate_lists()), prev_city, t.city_vectors(), run)


READ_WORD_VECTORS_SQL = """
WITH parts AS (
  SELECT line_no, string_split_regex(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '\\s+') AS f FROM word_vectors
), valid AS (
  SELECT line_no, f[1] AS token, [TRY_CAST(x AS DOUBLE) FOR x IN f[2:]] AS nums FROM parts
  WHERE len(f) = 26 AND f[1] <> ''
), ok AS (
  SELECT * FROM valid WHERE list_bool_and([x IS NOT NULL FOR x IN nums])
)
SELECT token, line_no, CAST(nums AS FLOAT[]) AS vector FROM ok
QUALIFY row_number() OVER (PARTITION BY token ORDER BY line_no DESC) = 1
"""

_VECTORS_AND_DICTIONARY = with_stays(
    """
, parts AS (
  SELECT line_no, string_split_regex(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '\\s+') AS f FROM word_vectors
), valid AS (
  SELECT line_no, f[1] AS token, [TRY_CAST(x AS DOUBLE) FOR x IN f[2:]] AS nums FROM parts
  WHERE len(f) = 26 AND f[1] <> ''
), vecs AS (
  SELECT token, line_no, CAST(nums AS FLOAT[]) AS vector FROM valid
  WHERE list_bool_and([x IS NOT NULL FOR x IN nums])
  QUALIFY row_number() OVER (PARTITION BY token ORDER BY line_no DESC) = 1
), cities AS (
  SELECT city_id, CAST(row_number() OVER (ORDER BY city_id) AS INTEGER) AS code FROM (SELECT DISTINCT city_id FROM clean)
), countries AS (
  SELECT hotel_country AS country, CAST(row_number() OVER (ORDER BY hotel_country COLLATE "binary") AS INTEGER) AS row
  FROM (SELECT DISTINCT hotel_country FROM clean WHERE hotel_country IS NOT NULL)
), codes AS (SELECT code FROM cities UNION ALL SELECT 0)
"""
)

COUNTRY_VECTORS_BY_NAME_SQL = _VECTORS_AND_DICTIONARY + """
, by_lower AS (
  SELECT lower(token) AS key, vector FROM vecs QUALIFY row_number() OVER (PARTITION BY lower(token) ORDER BY line_no DESC) = 1
), rows AS (SELECT row, country FROM countries UNION ALL SELECT 0, NULL)
SELECT r.row, r.country, b.vector IS NOT NULL AS matched,
       coalesce(b.vector, CAST(list_transform(range(25), lambda x: 0.0) AS FLOAT[])) AS vector
FROM rows r LEFT JOIN by_lower b ON b.key = r.country
"""

CITY_VECTORS_BY_ID_TOKEN_SQL = _VECTORS_AND_DICTIONARY + """
SELECT c.code, v.vector IS NOT NULL AS matched,
       coalesce(v.vector, CAST(list_transform(range(25), lambda x: 0.0) AS FLOAT[])) AS vector
FROM codes c LEFT JOIN vecs v ON v.token = CAST(c.code AS VARCHAR)
"""

CITY_VECTORS_BY_POSITION_SQL = _VECTORS_AND_DICTIONARY + """
, pos AS (SELECT token, vector, row_number() OVER (ORDER BY line_no) - 1 AS code FROM vecs)
SELECT c.code, p.token, coalesce(p.vector, CAST(list_transform(range(25), lambda x: 0.0) AS FLOAT[])) AS vector
FROM codes c LEFT JOIN pos p ON p.code = c.code
"""

STORE_CITY_VECTORS_SQL = """
SELECT role, city_id, bias, vector FROM city_vectors WHERE run = 'fm_prev_city' AND fold = 0
"""

_SCORED_ROWS = with_stays(
    """
, fwd0 AS (SELECT *, lag(city_id) OVER (PARTITION BY utrip_id ORDER BY dcount) AS ctx_city,
         min(CASE WHEN submission = 1 AND dcount > 0 THEN dcount END) OVER (PARTITION BY utrip_id) AS first_hidden FROM clean
), fwd AS (SELECT * EXCLUDE (submission), CASE WHEN submission = 1 AND dcount = first_hidden THEN 1 ELSE 0 END AS submission
           FROM fwd0
), cv AS (SELECT DISTINCT * FROM city_vectors WHERE run = 'fm_prev_city')
"""
)

SCORE_BY_DOT_SQL = _SCORED_ROWS + """
, rows AS (
  SELECT utrip_id, ctx_city FROM fwd
  WHERE ((fold = 0 AND istest = 0 AND icount = 0 AND n >= 4) OR submission = 1) AND ctx_city IS NOT NULL
), scored AS (
  SELECT r.utrip_id, i.city_id,
         list_sum(list_transform(list_zip(c.vector, i.vector), lambda p: CAST(p[1] AS DOUBLE) * CAST(p[2] AS DOUBLE))) + i.bias AS score
  FROM rows r JOIN cv c ON c.role = 'context' AND c.fold = 0 AND c.city_id = r.ctx_city
  JOIN cv i ON i.role = 'item' AND i.fold = 0
)
SELECT utrip_id, CAST(rank AS INTEGER) AS rank, city_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY utrip_id ORDER BY score DESC, city_id) AS rank FROM scored
) WHERE rank <= 50
"""

_FOLD_LOGITS = _SCORED_ROWS + """
, rows AS (SELECT utrip_id, ctx_city FROM fwd WHERE submission = 1 AND ctx_city IS NOT NULL
), logits AS (
  SELECT r.utrip_id, c.fold, i.city_id,
         list_sum(list_transform(list_zip(c.vector, i.vector), lambda p: CAST(p[1] AS DOUBLE) * CAST(p[2] AS DOUBLE))) + i.bias AS z
  FROM rows r JOIN cv c ON c.role = 'context' AND c.city_id = r.ctx_city
  JOIN cv i ON i.role = 'item' AND i.fold = c.fold
)
"""

AVERAGE_FOLD_PROBABILITIES_SQL = _FOLD_LOGITS + """
, shifted AS (SELECT *, exp(z - max(z) OVER (PARTITION BY utrip_id, fold)) AS e FROM logits
), probs AS (
  SELECT utrip_id, fold, city_id, e / sum(e) OVER (PARTITION BY utrip_id, fold) AS p FROM shifted
), agg AS (SELECT utrip_id, city_id, sum(p) / 5 AS prob FROM probs GROUP BY ALL)
SELECT utrip_id, CAST(rank AS INTEGER) AS rank, city_id, prob FROM (
  SELECT *, row_number() OVER (PARTITION BY utrip_id ORDER BY prob DESC, city_id) AS rank FROM agg
) WHERE rank <= 50
"""

AVERAGE_FOLD_LOGITS_SQL = _FOLD_LOGITS + """
, full_rows AS (SELECT utrip_id FROM logits GROUP BY utrip_id HAVING count(DISTINCT fold) = 5),
mean AS (SELECT utrip_id, city_id, avg(z) AS z FROM logits WHERE utrip_id IN (SELECT utrip_id FROM full_rows) GROUP BY ALL),
shifted AS (SELECT *, exp(z - max(z) OVER (PARTITION BY utrip_id)) AS e FROM mean),
probs AS (SELECT utrip_id, city_id, e / sum(e) OVER (PARTITION BY utrip_id) AS prob FROM shifted)
SELECT utrip_id, CAST(rank AS INTEGER) AS rank, city_id, prob FROM (
  SELECT *, row_number() OVER (PARTITION BY utrip_id ORDER BY prob DESC, city_id) AS rank FROM probs
) WHERE rank <= 50
"""

RERANK_CANDIDATES_SQL = _SCORED_ROWS + """
, lists AS (SELECT DISTINCT utrip_id, family, run, fold, split, city_ids, scores FROM candidate_lists
), long AS (
  SELECT utrip_id, family, run, fold, split, CAST(i AS INTEGER) AS rank, city_ids[i] AS city_id,
         hash(city_ids, scores) AS h, coalesce(fold, 0) AS f
  FROM lists, range(1, least(len(city_ids), len(scores)) + 1) r(i)
), prev AS (SELECT utrip_id, city_id AS ctx_city FROM clean WHERE icount = 1
), z AS (
  SELECT l.*, list_sum(list_transform(list_zip(c.vector, i.vector), lambda p: CAST(p[1] AS DOUBLE) * CAST(p[2] AS DOUBLE))) AS z
  FROM long l JOIN prev USING (utrip_id)
  JOIN cv c ON c.role = 'context' AND c.fold = l.f AND c.city_id = prev.ctx_city
  JOIN cv i ON i.role = 'item' AND i.fold = l.f AND i.city_id = l.city_id
), m AS (SELECT *, max(z) OVER (PARTITION BY utrip_id, family, run, fold, split, h) AS mz FROM z)
SELECT utrip_id, family, run, fold, split, rank, city_id,
       exp(z - mz) / sum(exp(z - mz)) OVER (PARTITION BY utrip_id, family, run, fold, split, h) + 1e-6 AS p
FROM m
"""
