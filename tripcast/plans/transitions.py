"""Jobs of the counted-transition ranker: candidates, cross-validation and submission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import backtest as bt
from tripcast.operators import transitions as tn
from tripcast.plans.common import stay_table, with_stays
from tripcast.sources.files import write_submission
from tripcast.sources.tables import Tables
from tripcast.sources.workspace import append_metrics, new_output_dir


def next_city_top4_slice(spark: SparkSession, folder: str, fold: int = 0) -> DataFrame:
    """Validation rows of ``fold``, hits of the previous city's four most frequent next cities."""
    return tn.top4_slice(stay_table(spark, folder, shared=True), fold)


def next_city_candidates(
    spark: SparkSession, folder: str, fold: int = 0, context: str = "prev_city", k: int = 50
) -> DataFrame:
    """First-stage candidate lists for validation and hidden rows."""
    return tn.next_city_candidates(stay_table(spark, folder, shared=True), fold, context, k)


def oof_hit_rate_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Top-4 accuracy of out-of-fold transition predictions by test flag and stay position."""
    return tn.hit_rate_slices(stay_table(spark, folder, shared=True), 4)


def cross_validate_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Top-4 accuracy of the previous-city ranker on every fold and in total."""
    return tn.cross_validate(stay_table(spark, folder, shared=True), 4)


def context_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy for each history context and list length on every fold, appended to a metrics table."""
    return append_metrics(tn.context_sweep(stay_table(spark, folder, shared=True)), "context_sweep")


def monthly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Top-4 accuracy of every month's trips, by a transition ranker that knows only what had arrived before the month."""
    bookings = Tables(spark, folder).bookings()
    return bt.monthly_backtest(bookings.withColumn("istest", F.lit(0)))


def transition_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Submission file of the four likeliest next cities of every hidden stay."""
    wide = tn.transition_submission(stay_table(spark, folder, shared=True), 4)
    out = new_output_dir(spark, "transition_submission")
    return write_submission(wide, f"{out}/submission", 4)


NEXT_CITY_TOP4_SLICE_SQL = with_stays(
    """
, fwd AS (
  SELECT *, lag(city_id) OVER (PARTITION BY utrip_id ORDER BY dcount) AS prev_city FROM clean
), counts AS (
  SELECT prev_city, city_id, count(*) AS cnt FROM fwd
  WHERE fold <> 0 AND dcount > 0 AND istest = 0 GROUP BY ALL
), kept AS (
  SELECT prev_city, city_id FROM counts
  QUALIFY row_number() OVER (PARTITION BY prev_city ORDER BY cnt DESC, city_id) <= 4
), v AS (
  SELECT * FROM fwd WHERE fold = 0 AND istest = 0 AND icount = 0 AND n >= 4
)
SELECT count(*) AS trips,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM kept k WHERE k.prev_city = v.prev_city AND k.city_id = v.city_id)) AS hits,
       CAST(hits AS DOUBLE) / nullif(count(*), 0) AS accuracy
FROM v
"""
)

_CANDIDATES_BODY = """
, fwd0 AS (
  SELECT *, CAST(lag(city_id) OVER (PARTITION BY utrip_id ORDER BY dcount) AS VARCHAR) AS prev_city,
         min(CASE WHEN submission = 1 AND dcount > 0 THEN dcount END) OVER (PARTITION BY utrip_id) AS first_hidden FROM clean
), fwd AS (SELECT * EXCLUDE (submission), CASE WHEN submission = 1 AND dcount = first_hidden THEN 1 ELSE 0 END AS submission
           FROM fwd0
), train AS (SELECT * FROM fwd WHERE fold <> {f} AND dcount > 0 AND istest = 0
), counts AS (
  SELECT prev_city AS ctx, city_id, count(*) AS cnt,
         count(*) / sum(count(*)) OVER (PARTITION BY prev_city) AS score
  FROM train GROUP BY prev_city, city_id
), ctx_ranked AS (
  SELECT ctx, city_id, score, row_number() OVER (PARTITION BY ctx ORDER BY cnt DESC, city_id) AS r FROM counts
), pop AS (
  SELECT city_id, row_number() OVER (ORDER BY count(*) DESC, city_id) AS pr FROM train GROUP BY city_id
), scored AS (
  SELECT utrip_id, CASE WHEN submission = 1 THEN 'test' ELSE 'valid' END AS split, prev_city AS ctx
  FROM fwd WHERE (fold = {f} AND istest = 0 AND icount = 0 AND n >= 4) OR submission = 1
), cand AS (
  SELECT s.utrip_id, s.split, c.city_id, c.score, 0 AS src, c.r AS pos
  FROM scored s JOIN ctx_ranked c ON c.ctx IS NOT DISTINCT FROM s.ctx WHERE c.r <= {k}
  UNION ALL
  SELECT s.utrip_id, s.split, p.city_id, 0.0, 1, p.pr FROM scored s, pop p
  WHERE p.pr <= {k} AND NOT EXISTS (
    SELECT 1 FROM ctx_ranked c WHERE c.ctx IS NOT DISTINCT FROM s.ctx AND c.r <= {k} AND c.city_id = p.city_id)
), ranked AS (
  SELECT utrip_id, split, CAST(row_number() OVER (PARTITION BY utrip_id ORDER BY src, pos) AS INTEGER) AS rank,
         city_id, score FROM cand
)
"""

NEXT_CITY_CANDIDATES_SQL = with_stays(
    _CANDIDATES_BODY.format(f=0, k=50) + "SELECT * FROM ranked WHERE rank <= 50"
)

TRANSITION_SUBMISSION_SQL = with_stays(
    """
, fwd0 AS (
  SELECT *, lag(city_id) OVER (PARTITION BY utrip_id ORDER BY dcount) AS prev_city,
         min(CASE WHEN submission = 1 AND dcount > 0 THEN dcount END) OVER (PARTITION BY utrip_id) AS first_hidden FROM clean
), fwd AS (SELECT * EXCLUDE (submission), CASE WHEN submission = 1 AND dcount = first_hidden THEN 1 ELSE 0 END AS submission
           FROM fwd0
), train AS (SELECT * FROM fwd WHERE dcount > 0 AND istest = 0
), counts AS (SELECT prev_city, city_id, count(*) AS cnt FROM train GROUP BY ALL
), pop AS (SELECT city_id, row_number() OVER (ORDER BY count(*) DESC, city_id) AS pr FROM train GROUP BY city_id
), scored AS (SELECT utrip_id, prev_city FROM fwd WHERE submission = 1 AND prev_city IS NOT NULL
), cand AS (
  SELECT s.utrip_id, c.city_id, 0 AS src, row_number() OVER (PARTITION BY s.utrip_id ORDER BY c.cnt DESC, c.city_id) AS pos
  FROM scored s JOIN counts c ON c.prev_city = s.prev_city
  UNION ALL
  SELECT s.utrip_id, p.city_id, 1, p.pr FROM scored s, pop p
  WHERE p.pr <= 4 AND NOT EXISTS (SELECT 1 FROM counts c WHERE c.prev_city = s.prev_city AND c.city_id = p.city_id
                                   AND c.city_id IN (SELECT city_id FROM counts c2 WHERE c2.prev_city = s.prev_city
                                                     QUALIFY row_number() OVER (ORDER BY c2.cnt DESC, c2.city_id) <= 4))
), ranked AS (
  SELECT utrip_id, city_id, row_number() OVER (PARTITION BY utrip_id ORDER BY src, pos) AS rank FROM cand
)
SELECT utrip_id,
  max(city_id) FILTER (WHERE rank = 1) AS city_id_1, max(city_id) FILTER (WHERE rank = 2) AS city_id_2,
  max(city_id) FILTER (WHERE rank = 3) AS city_id_3, max(city_id) FILTER (WHERE rank = 4) AS city_id_4
FROM ranked GROUP BY utrip_id
"""
)

OOF_HIT_RATE_SLICES_SQL = with_stays(
    """
, fwd AS (
  SELECT *, CAST(lag(city_id) OVER (PARTITION BY utrip_id ORDER BY dcount) AS VARCHAR) AS ctx FROM clean
), per_fold AS (
  SELECT fold, ctx, city_id, count(*) AS cnt FROM fwd WHERE dcount > 0 AND istest = 0 GROUP BY ALL
), held AS (
  SELECT f.f, p.ctx, p.city_id, sum(p.cnt) AS cnt
  FROM per_fold p, (SELECT range AS f FROM range(5)) f WHERE p.fold <> f.f GROUP BY ALL
), ctx_top AS (
  SELECT f, ctx, city_id, row_number() OVER (PARTITION BY f, ctx ORDER BY cnt DESC, city_id) AS r FROM held
), pop AS (
  SELECT f, city_id, row_number() OVER (PARTITION BY f ORDER BY sum(cnt) DESC, city_id) AS pr FROM held GROUP BY f, city_id
), oof AS (
  SELECT utrip_id, fold, ctx, city_id, istest, icount FROM fwd
  WHERE n >= 4 AND submission = 0 AND ((istest = 0 AND icount <= 1) OR (istest = 1 AND icount = 1))
), cand AS (
  SELECT o.utrip_id, o.icount, c.city_id, 0 AS src, c.r AS pos
  FROM oof o JOIN ctx_top c ON c.f = o.fold AND c.ctx IS NOT DISTINCT FROM o.ctx WHERE c.r <= 4
  UNION ALL
  SELECT o.utrip_id, o.icount, p.city_id, 1, p.pr FROM oof o JOIN pop p ON p.f = o.fold
  WHERE p.pr <= 4 AND NOT EXISTS (SELECT 1 FROM ctx_top c WHERE c.f = o.fold AND c.ctx IS NOT DISTINCT FROM o.ctx
                                  AND c.r <= 4 AND c.city_id = p.city_id)
), top4 AS (
  SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY utrip_id, icount ORDER BY src, pos) <= 4
), scored AS (
  SELECT o.istest, o.icount,
         CAST(EXISTS (SELECT 1 FROM top4 t WHERE t.utrip_id = o.utrip_id AND t.icount = o.icount
                      AND t.city_id = o.city_id) AS BIGINT) AS hit
  FROM oof o
)
SELECT istest, icount, count(*) AS rows, sum(hit) AS hits, sum(hit) / count(*) AS accuracy
FROM scored GROUP BY CUBE (istest, icount)
"""
)

# Every month's stays are cleaned anew from the rows that had arrived by then.
MONTHLY_BACKTEST_SQL = with_stays(
    """
, own AS (
  SELECT * FROM bookings QUALIFY row_number() OVER (
    PARTITION BY row_id ORDER BY loaded_at DESC, user_id DESC, checkin DESC NULLS LAST, checkout DESC NULLS LAST,
    city_id DESC NULLS LAST, device_class DESC NULLS LAST, affiliate_id DESC NULLS LAST, booker_country DESC NULLS LAST,
    hotel_country DESC NULLS LAST, utrip_id DESC) = 1
), every AS (
  SELECT *, count(*) OVER (PARTITION BY utrip_id) AS n, lag(city_id) OVER t AS ctx, lead(row_id) OVER t IS NULL AS ends
  FROM own WHERE checkin IS NOT NULL AND checkout IS NOT NULL AND city_id IS NOT NULL AND checkout > checkin
  WINDOW t AS (PARTITION BY utrip_id ORDER BY checkin, row_id)
), scored AS (
  SELECT CAST(date_trunc('month', checkin) AS DATE) AS month, utrip_id, ctx, city_id AS truth FROM every WHERE ends AND n >= 4
), known AS (
  SELECT m.month, b.* FROM bookings b JOIN (SELECT DISTINCT month FROM scored) m ON b.loaded_at < m.month
  QUALIFY row_number() OVER (
    PARTITION BY m.month, row_id ORDER BY loaded_at DESC, user_id DESC, checkin DESC NULLS LAST, checkout DESC NULLS LAST,
    city_id DESC NULLS LAST, device_class DESC NULLS LAST, affiliate_id DESC NULLS LAST, booker_country DESC NULLS LAST,
    hotel_country DESC NULLS LAST, utrip_id DESC) = 1
), moves AS (
  SELECT month, city_id, lag(city_id) OVER (PARTITION BY month, utrip_id ORDER BY checkin, row_id) AS ctx,
         row_number() OVER (PARTITION BY month, utrip_id ORDER BY checkin, row_id) AS place
  FROM known WHERE checkin IS NOT NULL AND checkout IS NOT NULL AND city_id IS NOT NULL AND checkout > checkin
), counts AS (SELECT month, ctx, city_id, count(*) AS cnt FROM moves WHERE place > 1 GROUP BY ALL
), top AS (
  SELECT *, row_number() OVER (PARTITION BY month, ctx ORDER BY cnt DESC, city_id) AS r FROM counts QUALIFY r <= 4
), popular AS (
  SELECT month, city_id, row_number() OVER (PARTITION BY month ORDER BY sum(cnt) DESC, city_id) AS r FROM counts GROUP BY month, city_id QUALIFY r <= 4
), candidates AS (
  SELECT s.month, s.utrip_id, s.truth, t.city_id, 0 AS source, t.r FROM scored s JOIN top t ON t.month = s.month AND t.ctx = s.ctx
  UNION ALL
  SELECT s.month, s.utrip_id, s.truth, p.city_id, 1, p.r FROM scored s JOIN popular p ON p.month = s.month
  WHERE NOT EXISTS (SELECT 1 FROM top t WHERE t.month = s.month AND t.ctx = s.ctx AND t.city_id = p.city_id)
), four AS (
  SELECT *, row_number() OVER (PARTITION BY month, utrip_id ORDER BY source, r) AS place FROM candidates QUALIFY place <= 4
), hits AS (SELECT month, count(*) AS hits FROM four WHERE city_id = truth GROUP BY month
)
SELECT s.month, coalesce((SELECT sum(cnt) FROM counts c WHERE c.month = s.month), 0) AS train_rows, count(*) AS trips,
       coalesce(any_value(h.hits), 0) AS hits, coalesce(any_value(h.hits), 0) / count(*) AS accuracy
FROM scored s LEFT JOIN hits h ON h.month = s.month GROUP BY s.month
"""
)
