"""Walk-forward study jobs: on stored study runs, or end to end from the bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebreak.operators import walkforward as W
from rangebreak.plans.common import SQL_VENDOR_DAILY, sql_round as r2, vendor_daily
from rangebreak.plans.research import study_trades
from rangebreak.sources.tables import read_table
from rangebreak.workspace import shared_dir


def study_run_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades of the stored all-symbol study runs."""
    runs = read_table(spark, data_dir, "trade_runs").filter(F.col("strategy") == "ORB_STUDY").select("run_id")
    return (read_table(spark, data_dir, "trade_log").join(runs, "run_id", "left_semi")
            .select("run_id", "ticker", "date", "pnl_net"))


class Study:
    """The steps of one walk-forward study over a trade table (run_id, ticker, date, pnl_net).

    Trades are summed by month first. That table and the per-fold, per-ticker metrics have months
    times tickers rows, never bars or trades; each is checkpointed once and read by all later steps.
    """

    def __init__(self, trades: DataFrame, daily: DataFrame):
        self.daily = daily
        self._steps: dict[str, DataFrame] = {}
        self.monthly = self._keep("monthly", lambda: W.monthly_trades(trades))
        self.folds = W.walk_forward_folds(self.monthly)
        self.tickers = W.fold_tickers(self.monthly)

    def _keep(self, name: str, build) -> DataFrame:
        if name not in self._steps:
            self._steps[name] = build().checkpoint()
        return self._steps[name]

    def price_metrics(self) -> DataFrame:
        return self._keep("price", lambda: W.fold_price_metrics(self.daily, self.folds, self.tickers))

    def trade_metrics(self) -> DataFrame:
        return self._keep("trade", lambda: W.fold_trade_metrics(self.monthly, self.folds, self.tickers))

    def eligibility(self) -> DataFrame:
        return self._keep("eligible", lambda: W.fold_eligibility(self.trade_metrics()))

    def picks(self) -> DataFrame:
        return self._keep("picks", lambda: W.criterion_picks(self.price_metrics(), self.trade_metrics(),
                                                              self.eligibility()))

    def out_of_sample(self) -> DataFrame:
        return W.out_of_sample(self.picks(), self.monthly)

    def baseline(self) -> DataFrame:
        return W.equal_weight_baseline(self.monthly, self.eligibility(), self.tickers)

    def random_baseline(self, draws: int, seed: int) -> DataFrame:
        totals = W.random_totals(self.monthly, self.eligibility(), self.tickers, draws, seed)
        return W.random_pick_baseline(self.summary(), totals)

    def summary(self) -> DataFrame:
        return W.criteria_summary(self.out_of_sample(), self.baseline())


def _stored(spark: SparkSession, data_dir: str) -> Study:
    shared_dir(spark)
    return Study(study_run_trades(spark, data_dir), vendor_daily(spark, data_dir))


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir).folds


def fold_price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir).price_metrics()


def fold_trade_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir).trade_metrics()


def fold_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir).eligibility()


def criterion_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir).picks()


def out_of_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir).out_of_sample()


def equal_weight_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir).baseline()


def criteria_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir).summary()


def random_pick_baseline(spark: SparkSession, data_dir: str, draws: int = 10_000, seed: int = 1) -> DataFrame:
    """Whether a selection criterion did better than luck: its total beside those of random monthly picks."""
    return _stored(spark, data_dir).random_baseline(draws, seed)


def criteria_study_run(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The whole study from the bars: all-symbol trades (as one run), folds, picks, out-of-sample
    results, baseline and the summary per criterion."""
    shared_dir(spark)
    t = study_trades(spark, data_dir, store_dir) \
        .select(F.lit(0).cast("bigint").alias("run_id"), "ticker", "date", F.col("pnl").alias("pnl_net"))
    return Study(t, vendor_daily(spark, data_dir, store_dir)).summary()


# Reference SQL (DuckDB dialect, over views named like the landed tables) stating what the study jobs
# return on the stored study runs; tests compare each job with its statement.
SQL_STUDY = SQL_VENDOR_DAILY + """, st AS (
  SELECT run_id, ticker, date, pnl_net FROM trade_log
  WHERE run_id IN (SELECT run_id FROM trade_runs WHERE strategy = 'ORB_STUDY')
), folds AS (
  SELECT run_id, strftime(m, '%Y-%m') AS test_month, lb AS lookback_start, last_day(prev) AS lookback_end,
         m AS test_start, last_day(m) AS test_end
  FROM (SELECT run_id, m, row_number() OVER w AS i, count(*) OVER (PARTITION BY run_id) AS n,
               lag(m, 6) OVER w AS lb, lag(m, 1) OVER w AS prev
        FROM (SELECT DISTINCT run_id, CAST(date_trunc('month', date) AS DATE) AS m FROM st)
        WINDOW w AS (PARTITION BY run_id ORDER BY m))
  WHERE n >= 8 AND i >= 7
), tickers AS (SELECT DISTINCT run_id, ticker FROM st
), price AS (
  SELECT run_id, test_month, ticker, coalesce(v, 0) AS avg_volume, coalesce(dv, 0) AS avg_dollar_volume,
         coalesce(rp, 0) AS avg_range_pct, coalesce(dv / 1e8 * rp, 0) AS score
  FROM (SELECT f.run_id, f.test_month, k.ticker, avg(d.volume) AS v, avg(d.volume * d.close) AS dv,
               avg((d.high - d.low) / greatest(d.close, 1e-2) * 100) AS rp
        FROM folds f JOIN tickers k USING (run_id)
        LEFT JOIN vdaily d ON d.ticker = k.ticker AND d.date BETWEEN f.lookback_start AND f.lookback_end
        GROUP BY f.run_id, f.test_month, k.ticker)
), trade AS (
  SELECT run_id, test_month, ticker,
         CASE WHEN n >= 3 THEN n ELSE 0 END AS trades,
         CASE WHEN n >= 3 THEN """ + r2("tot") + """ ELSE 0 END AS pnl,
         CASE WHEN n >= 3 THEN """ + r2("100.0 * w / n", 1) + """ ELSE 0 END AS win_rate,
         CASE WHEN n >= 3 THEN """ + r2("CASE WHEN coalesce(gl, 0) = 0 THEN 999 ELSE coalesce(gw, 0) / abs(gl) END") + \
    """ ELSE 0 END AS profit_factor
  FROM (SELECT f.run_id, f.test_month, k.ticker, count(s.date) AS n, sum(s.pnl_net) AS tot,
               count(*) FILTER (WHERE s.pnl_net > 0) AS w, sum(s.pnl_net) FILTER (WHERE s.pnl_net > 0) AS gw,
               sum(s.pnl_net) FILTER (WHERE s.pnl_net <= 0) AS gl
        FROM folds f JOIN tickers k USING (run_id)
        LEFT JOIN st s ON s.run_id = f.run_id AND s.ticker = k.ticker
                      AND s.date BETWEEN f.lookback_start AND f.lookback_end
        GROUP BY f.run_id, f.test_month, k.ticker)
), elig AS (
  SELECT run_id, test_month, ticker, trades, CAST(CASE WHEN mx >= 5 THEN 5 ELSE 3 END AS INTEGER) AS tier
  FROM (SELECT *, max(trades) OVER (PARTITION BY run_id, test_month) AS mx FROM trade)
  WHERE (mx >= 5 AND trades >= 5) OR (mx < 5 AND mx > 0 AND trades > 0)
), picks AS (
  SELECT run_id, test_month, criterion, ticker, value FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, test_month, criterion ORDER BY value DESC, ticker) AS r
    FROM (
      SELECT p.run_id, p.test_month, p.ticker, c.criterion,
             CASE c.criterion WHEN 'dollar_volume' THEN p.avg_dollar_volume WHEN 'range_pct' THEN p.avg_range_pct
                              ELSE p.score END AS value
      FROM price p, (VALUES ('dollar_volume'), ('range_pct'), ('score')) AS c(criterion)
      WHERE EXISTS (SELECT 1 FROM elig e WHERE e.run_id = p.run_id AND e.test_month = p.test_month)
      UNION ALL
      SELECT t.run_id, t.test_month, t.ticker, c.criterion,
             CASE c.criterion WHEN 'win_rate' THEN t.win_rate WHEN 'profit_factor' THEN t.profit_factor
                              ELSE t.pnl END
      FROM trade t, (VALUES ('win_rate'), ('profit_factor'), ('pnl')) AS c(criterion)
      WHERE EXISTS (SELECT 1 FROM elig e WHERE e.run_id = t.run_id AND e.test_month = t.test_month
                    AND e.ticker = t.ticker)))
  WHERE r = 1
), oos AS (
  SELECT p.run_id, p.test_month, p.criterion, p.ticker, """ + r2("coalesce(sum(s.pnl_net), 0)") + """ AS pnl,
         count(s.date) AS trades
  FROM picks p LEFT JOIN st s ON s.run_id = p.run_id AND s.ticker = p.ticker
                              AND strftime(s.date, '%Y-%m') = p.test_month
  GROUP BY p.run_id, p.test_month, p.criterion, p.ticker
), baseline AS (
  SELECT f.run_id, f.test_month, """ + r2("coalesce(m.pnl, 0) / k.k") + """ AS pnl
  FROM (SELECT DISTINCT run_id, test_month FROM elig) f
  LEFT JOIN (SELECT run_id, strftime(date, '%Y-%m') AS test_month, sum(pnl_net) AS pnl FROM st GROUP BY ALL) m
    USING (run_id, test_month)
  JOIN (SELECT run_id, count(*) AS k FROM tickers GROUP BY run_id) k USING (run_id)
), summary AS (
  SELECT run_id, criterion, months, total_pnl, total_pnl / months AS avg_pnl, months_pos, months_neg,
         100.0 * months_pos / months AS win_pct,
         criterion <> 'baseline' AND row_number() OVER (PARTITION BY run_id, criterion <> 'baseline'
                                                        ORDER BY total_pnl DESC, ord) = 1 AS best,
         criterion <> 'baseline' AND row_number() OVER (PARTITION BY run_id, criterion <> 'baseline'
                                                        ORDER BY total_pnl, ord) = 1 AS worst
  FROM (SELECT run_id, criterion, count(*) AS months, """ + r2("sum(pnl)") + """ AS total_pnl,
               count(*) FILTER (WHERE pnl > 0) AS months_pos, count(*) FILTER (WHERE pnl <= 0) AS months_neg,
               list_position(['dollar_volume', 'range_pct', 'score', 'win_rate', 'profit_factor', 'pnl'],
                             criterion) AS ord
        FROM (SELECT run_id, test_month, criterion, pnl FROM oos
              UNION ALL SELECT run_id, test_month, 'baseline', pnl FROM baseline)
        GROUP BY run_id, criterion)
)"""

WALK_FORWARD_FOLDS_SQL = "WITH " + SQL_STUDY + " SELECT * FROM folds"
FOLD_PRICE_METRICS_SQL = "WITH " + SQL_STUDY + " SELECT * FROM price"
FOLD_TRADE_METRICS_SQL = "WITH " + SQL_STUDY + " SELECT * FROM trade"
FOLD_ELIGIBILITY_SQL = "WITH " + SQL_STUDY + " SELECT * FROM elig"
CRITERION_PICKS_SQL = "WITH " + SQL_STUDY + " SELECT * FROM picks"
OUT_OF_SAMPLE_SQL = "WITH " + SQL_STUDY + " SELECT * FROM oos"
EQUAL_WEIGHT_BASELINE_SQL = "WITH " + SQL_STUDY + " SELECT * FROM baseline"
CRITERIA_SUMMARY_SQL = "WITH " + SQL_STUDY + " SELECT * FROM summary"
