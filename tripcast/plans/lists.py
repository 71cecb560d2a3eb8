"""Jobs over the candidate lists that ranking models wrote: reshape, blend, audit and score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.operators import encoding as en
from tripcast.operators import ensemble as eb
from tripcast.operators import lists as li
from tripcast.operators import metrics as me
from tripcast.operators.transitions import to_wide
from tripcast.plans.common import stay_table, with_stays
from tripcast.sources.files import (
    LONG_LIST_SCHEMA,
    load_partitioned,
    read_candidate_files,
    store_partitioned,
    write_candidate_files,
    write_submission,
)
from tripcast.sources.tables import Tables
from tripcast.sources.workspace import materialize, new_output_dir, write_and_reload


def _given(spark: SparkSession, folder: str, split: str | None = None) -> DataFrame:
    lists = Tables(spark, folder).candidate_lists()
    return lists if split is None else lists.filter(F.col("split") == split)


def _lists(spark: SparkSession, folder: str, shared: bool = False, split: str | None = None) -> DataFrame:
    lists = li.distinct_lists(_given(spark, folder, split))
    return materialize(lists) if shared else lists


def _averaged(spark: SparkSession, folder: str, split: str | None = None) -> DataFrame:
    # Counting the lists as they are given reads no arrays.
    return li.average_fold_lists(_lists(spark, folder, split=split), tasks=li.tasks_for(_given(spark, folder, split)))


def candidates_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed city with its rank and score."""
    return li.to_long(_lists(spark, folder))


def wide_candidate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate lists as other models exchange them: wide CSV files, written and read back.

    The feed-forward family uses columns ``rec0.., prob0..``, the others
    ``city_id_1.., city_score_1..``.
    """
    lists = _lists(spark, folder, shared=True)
    out = new_output_dir(spark, "wide_candidate_files")
    dense = F.col("family") == "mlp"
    write_candidate_files(lists.where(dense), f"{out}/rec", "rec")
    write_candidate_files(lists.where(~dense), f"{out}/city_id", "city_id")
    return read_candidate_files(spark, f"{out}/rec", "rec").unionByName(read_candidate_files(spark, f"{out}/city_id", "city_id"))


def average_fold_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each family's lists averaged per trip and city, absent cities counting zero."""
    return _averaged(spark, folder)


def blended_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate city per trip and split with its blended score and rank."""
    return li.blended_scores(_averaged(spark, folder))


def blend_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Top four blended cities per test trip, written as the submission file.

    The trips lacking a family's list are written beside the submission.
    """
    t = Tables(spark, folder)
    lists = _lists(spark, folder, shared=True, split="test")
    blended = li.blended_scores(li.average_fold_lists(lists))
    wide = to_wide(blended.filter(F.col("rank") <= 4).select("utrip_id", "rank", "city_id"), 4)
    out = new_output_dir(spark, "blend_submission")
    li.missing_family_lists(t.bookings_test(), lists).write.parquet(f"{out}/missing_lists")
    return write_submission(wide, f"{out}/submission", 4)


def mix_stages(spark: SparkSession, folder: str, a: float = 0.0, b: float = 0.0) -> DataFrame:
    """Sigmoid-gated mix of recurrent, transformer and mlp scores."""
    return li.mix_stages(_averaged(spark, folder), a, b)


def softmax_lists(spark: SparkSession, folder: str, scale: float = 1.0) -> DataFrame:
    """Probabilities over each list's own cities."""
    return li.softmax_lists(_lists(spark, folder), scale)


def exclude_cities_from_lists(spark: SparkSession, folder: str, cities: tuple[int, ...] = (0, -1)) -> DataFrame:
    """Lists without the padding (0) and rare-bucket (-1) cities, ranks renumbered."""
    return li.exclude_cities(_lists(spark, folder), list(cities))


def restrict_vocabulary(spark: SparkSession, folder: str, size: int = 1000) -> DataFrame:
    """Lists restricted to the cities whose dictionary code is below ``size``."""
    dictionary = en.fit_dictionaries(stay_table(spark, folder), ["city_id"])
    vocabulary = dictionary.filter(F.col("code") < size).select(F.col("value").cast("long").alias("city_id"))
    return li.restrict_to(_lists(spark, folder), vocabulary)


def candidate_list_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lists with a defect, written beside the lists."""
    audit = li.audit_lists(Tables(spark, folder).candidate_lists())
    return write_and_reload(audit, f"{new_output_dir(spark, 'candidate_list_audit')}/audit")


def missing_candidate_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Test trips without a list from some family."""
    t = Tables(spark, folder)
    return li.missing_family_lists(t.bookings_test(), t.candidate_lists())


def list_hit_rate(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Top-k accuracy of each model's validation lists."""
    return me.list_hit_rate(_lists(spark, folder), stay_table(spark, folder), k)


def list_ndcg(spark: SparkSession, folder: str) -> DataFrame:
    """NDCG at five of each model's validation lists."""
    return me.list_ndcg(_lists(spark, folder), stay_table(spark, folder))


def list_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean negative log probability of the true city per model."""
    return me.list_log_loss(_lists(spark, folder), stay_table(spark, folder))


def hit_rate_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """Top-4 accuracy of each family's averaged lists and of the blend on shared trips."""
    lists = _lists(spark, folder, shared=True, split="valid")
    averaged = li.average_fold_lists(lists)
    return me.hit_rate_by_family(averaged, li.blended_scores(averaged), lists, stay_table(spark, folder))


def hit_rate_by_trip_length(spark: SparkSession, folder: str) -> DataFrame:
    """Top-4 accuracy of the blend per trip length and overall."""
    blended = li.blended_scores(_averaged(spark, folder, "valid"))
    return me.hit_rate_by_trip_length(blended, stay_table(spark, folder))


def tune_blend_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Top-4 accuracy of the blend for every triple of family weights in steps of two percent."""
    return eb.tune_blend_weights(_lists(spark, folder), stay_table(spark, folder))


def store_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the long lists with their targets, partitioned by run and split, and read them back."""
    truth = me.last_stays(stay_table(spark, folder)).select("utrip_id", "truth")
    # Targets join the lists, not the many more rows that these become.
    lists = _lists(spark, folder).repartition(li.tasks_for(_given(spark, folder)), "utrip_id").join(truth, "utrip_id", "left")
    lists = lists.withColumn("target", F.when(F.col("split") == "valid", F.col("truth")).cast("long"))
    out = new_output_dir(spark, "store_predictions")
    store_partitioned(li.to_long(lists, carry=["target"]), f"{out}/predictions", ["run", "split"])
    stored = T.StructType([*LONG_LIST_SCHEMA, T.StructField("target", T.LongType())])
    return load_partitioned(spark, f"{out}/predictions", stored).select(*stored.names)


_DISTINCT_LISTS = "lists AS (SELECT DISTINCT utrip_id, family, run, fold, split, city_ids, scores FROM candidate_lists)"

_LONG_BODY = (
    _DISTINCT_LISTS
    + """, long AS (
  SELECT utrip_id, family, run, fold, split, CAST(i AS INTEGER) AS rank, city_ids[i] AS city_id, scores[i] AS score,
         list_position(city_ids, city_ids[i]) = i AS first_pos, hash(city_ids, scores) AS h
  FROM lists, range(1, least(len(city_ids), len(scores)) + 1) r(i)
), avg_lists AS (
  SELECT family, split, utrip_id, city_id,
         sum(score) / CASE family WHEN 'transformer' THEN 5.0 ELSE 1.0 END AS score
  FROM long WHERE first_pos GROUP BY family, split, utrip_id, city_id
), per_city AS (
  SELECT split, utrip_id, city_id,
         coalesce(sum(score) FILTER (WHERE family = 'recurrent'), 0) AS recurrent,
         coalesce(sum(score) FILTER (WHERE family = 'transformer'), 0) AS transformer,
         coalesce(sum(score) FILTER (WHERE family = 'mlp'), 0) AS mlp
  FROM avg_lists GROUP BY ALL
), blended AS (
  SELECT split, utrip_id, city_id, 0.32 * recurrent + 0.34 * transformer + 0.34 * mlp AS blended
  FROM per_city
), blended_ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY split, utrip_id ORDER BY round(blended, 12) DESC, city_id) AS INTEGER) AS rank
  FROM blended
)
"""
)
_LONG = "WITH " + _LONG_BODY

CANDIDATES_TO_LONG_SQL = _LONG + "SELECT utrip_id, family, run, fold, split, rank, city_id, score FROM long"
AVERAGE_FOLD_LISTS_SQL = _LONG + "SELECT * FROM avg_lists"
BLENDED_SCORES_SQL = _LONG + "SELECT * FROM blended_ranked"
MIX_STAGES_SQL = _LONG + """
SELECT split, utrip_id, city_id, (recurrent + 0.5 * transformer + 0.5 * mlp) / 2.0 AS mixed FROM per_city
"""
BLEND_SUBMISSION_SQL = _LONG + """
SELECT utrip_id,
  max(city_id) FILTER (WHERE rank = 1) AS city_id_1, max(city_id) FILTER (WHERE rank = 2) AS city_id_2,
  max(city_id) FILTER (WHERE rank = 3) AS city_id_3, max(city_id) FILTER (WHERE rank = 4) AS city_id_4
FROM blended_ranked WHERE split = 'test' GROUP BY utrip_id
"""
SOFTMAX_LISTS_SQL = _LONG + """
, keyed AS (SELECT *, max(score) OVER (PARTITION BY utrip_id, family, run, fold, split, h) AS m FROM long)
SELECT utrip_id, family, run, fold, split, rank, city_id,
       exp(score - m) / sum(exp(score - m)) OVER (PARTITION BY utrip_id, family, run, fold, split, h) AS p
FROM keyed
"""
EXCLUDE_CITIES_FROM_LISTS_SQL = _LONG + """
SELECT utrip_id, family, run, fold, split,
       CAST(row_number() OVER (PARTITION BY utrip_id, family, run, fold, split, h ORDER BY rank) AS INTEGER) AS rank,
       city_id, score
FROM long WHERE city_id NOT IN (0, -1)
"""

MISSING_CANDIDATE_LISTS_SQL = """
SELECT t.utrip_id, f.family
FROM (SELECT DISTINCT utrip_id FROM bookings_test) t,
     (VALUES ('recurrent'), ('mlp'), ('transformer')) f(family)
WHERE NOT EXISTS (SELECT 1 FROM candidate_lists c
                  WHERE c.utrip_id = t.utrip_id AND c.family = f.family AND c.split = 'test')
"""

CANDIDATE_LIST_AUDIT_SQL = """
WITH g AS (
  SELECT utrip_id, family, run, fold, split, count(*) AS copies,
         count(DISTINCT (city_ids, scores)) AS versions, min(len(city_ids)) AS len0,
         bool_or(len(list_distinct(city_ids)) < len(city_ids)) AS repeated_city,
         bool_or(coalesce(list_bool_or([scores[i] > scores[i - 1] FOR i IN range(2, len(scores) + 1)]), false)) AS ascending_scores,
         bool_or(len(city_ids) <> len(scores)) AS mismatch
  FROM candidate_lists GROUP BY utrip_id, family, run, fold, split
)
SELECT utrip_id, family, run, fold, split, copies, versions,
       CAST(CASE WHEN versions = 1 THEN len0 END AS INTEGER) AS length, repeated_city, ascending_scores,
       CASE WHEN versions = 1 THEN len0 < 50 END AS short, mismatch
FROM g
WHERE copies > 1 OR repeated_city OR ascending_scores OR coalesce(versions = 1 AND len0 < 50, false) OR mismatch
"""

_TRUTH = with_stays(
    """
, truth AS (SELECT utrip_id, city_id AS truth, n FROM clean WHERE icount = 0),
lists AS (SELECT DISTINCT utrip_id, family, run, fold, split, city_ids, scores FROM candidate_lists),
scored AS (
  SELECT l.*, t.truth, t.n, coalesce(list_position(city_ids, truth), 0) AS pos
  FROM lists l JOIN truth t USING (utrip_id) WHERE split = 'valid'
)
"""
)

LIST_HIT_RATE_SQL = _TRUTH + """
SELECT family, run, fold, count(*) AS lists, count(*) FILTER (WHERE pos BETWEEN 1 AND 4) AS hits,
       hits / count(*) AS accuracy
FROM scored GROUP BY ALL
"""

LIST_NDCG_SQL = _TRUTH + """
SELECT family, run, fold, count(*) AS lists,
       avg(CASE WHEN pos BETWEEN 1 AND 5 THEN 1 / log2(pos + 1) ELSE 0 END) AS ndcg,
       avg(CASE WHEN pos BETWEEN 1 AND 5 THEN 1 / log2(pos + 1) ELSE 0 END) / 2.948459 AS ndcg_all_slots
FROM scored GROUP BY ALL
"""

LIST_LOG_LOSS_SQL = _TRUTH + """
SELECT family, run, fold, count(*) AS lists,
       avg(-ln(greatest(CASE WHEN pos > 0 THEN coalesce(scores[pos], 0) ELSE 0 END, 1e-15))) AS log_loss,
       count(*) FILTER (WHERE pos = 0) AS absent
FROM scored GROUP BY ALL
"""

_BLEND_WITH_TRUTH = with_stays(
    ", "
    + _LONG_BODY.strip()
    + """
, truth AS (SELECT utrip_id, city_id AS truth, n FROM clean WHERE icount = 0)
"""
)

HIT_RATE_BY_FAMILY_SQL = _BLEND_WITH_TRUTH + """
, vtrips AS (SELECT utrip_id FROM lists WHERE split = 'valid' GROUP BY utrip_id HAVING count(DISTINCT family) = 3),
trips AS (SELECT v.utrip_id, t.truth FROM vtrips v JOIN truth t USING (utrip_id)),
fam_top AS (
  SELECT family AS model, utrip_id, city_id FROM avg_lists WHERE split = 'valid'
  QUALIFY row_number() OVER (PARTITION BY family, utrip_id ORDER BY round(score, 12) DESC, city_id) <= 4
),
tops AS (
  SELECT * FROM fam_top
  UNION ALL SELECT 'blend', utrip_id, city_id FROM blended_ranked WHERE split = 'valid' AND rank <= 4
),
models AS (SELECT * FROM (VALUES ('recurrent'), ('mlp'), ('transformer'), ('blend')) m(model))
SELECT m.model, count(*) AS trips,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tops x
                                      WHERE x.model = m.model AND x.utrip_id = t.utrip_id AND x.city_id = t.truth)) AS hits,
       hits / count(*) AS accuracy
FROM trips t, models m GROUP BY m.model
"""

HIT_RATE_BY_TRIP_LENGTH_SQL = _BLEND_WITH_TRUTH + """
, vt AS (SELECT DISTINCT utrip_id FROM blended_ranked WHERE split = 'valid'),
scored AS (
  SELECT t.n, EXISTS (SELECT 1 FROM blended_ranked b WHERE b.split = 'valid' AND b.utrip_id = v.utrip_id
                      AND b.rank <= 4 AND b.city_id = t.truth) AS hit
  FROM vt v JOIN truth t USING (utrip_id)
)
SELECT CAST(n AS INTEGER) AS n, count(*) AS trips, count(*) FILTER (WHERE hit) AS hits, hits / count(*) AS accuracy
FROM scored GROUP BY ROLLUP (n)
"""

TUNE_BLEND_WEIGHTS_SQL = _BLEND_WITH_TRUTH + """
, valid AS (SELECT utrip_id, family, count(*) AS n FROM lists WHERE split = 'valid' GROUP BY ALL),
trips AS (
  SELECT utrip_id, truth FROM valid JOIN truth USING (utrip_id) GROUP BY ALL HAVING count(DISTINCT family) = 3
), means AS (
  SELECT utrip_id, family, city_id, sum(score / valid.n) AS s
  FROM long JOIN valid USING (utrip_id, family) WHERE split = 'valid' AND first_pos GROUP BY utrip_id, family, city_id
), cities AS (
  SELECT utrip_id, city_id, coalesce(sum(s) FILTER (WHERE family = 'recurrent'), 0) AS r,
         coalesce(sum(s) FILTER (WHERE family = 'transformer'), 0) AS t, coalesce(sum(s) FILTER (WHERE family = 'mlp'), 0) AS m
  FROM means JOIN trips USING (utrip_id) GROUP BY utrip_id, city_id
), grid AS (
  SELECT 2 * a AS rp, 2 * b AS tp, 100 - 2 * a - 2 * b AS mp FROM range(51) x(a), range(51) y(b) WHERE a + b <= 50
), best AS (
  SELECT rp, tp, utrip_id, city_id FROM cities, grid
  QUALIFY row_number() OVER (PARTITION BY rp, tp, utrip_id
                             ORDER BY round((rp * r + tp * t + mp * m) / 100, 12) DESC, city_id) <= 4
), found AS (
  SELECT rp, tp, count(*) AS hits FROM best JOIN trips USING (utrip_id) WHERE city_id = truth GROUP BY rp, tp
)
SELECT rp AS recurrent_pct, tp AS transformer_pct, mp AS mlp_pct, (SELECT count(*) FROM trips) AS trips,
       coalesce(f.hits, 0) AS hits, coalesce(f.hits, 0) / nullif((SELECT count(*) FROM trips), 0) AS accuracy,
       row_number() OVER (ORDER BY coalesce(f.hits, 0) DESC, rp, tp) AS place
FROM grid LEFT JOIN found f USING (rp, tp)
"""
