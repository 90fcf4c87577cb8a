"""Reports on attacks and outages, and choices made from the record of past days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loganomaly.operators import attacks
from loganomaly.operators.reports import flagged
from loganomaly.plans.analysis import setting_scores
from loganomaly.plans.common import features_all, scored_all
from loganomaly.session import materialize, prepare, work_dir
from loganomaly.sources import store, tables

#: Flagged rows that put a client on the block list, from the strictest list on.
BLOCK_AFTER = [1, 3, 10, 30, 100]


def attack_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged requests of one client at most 30 minutes apart, as one incident with start, end and size."""
    return attacks.incidents(flagged(scored_all(spark, tables_dir)))


def ip_flood_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients whose requests in ten minutes exceed the mean of all by three standard deviations."""
    return attacks.flood_windows(features_all(spark, tables_dir))


def service_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times when unusually many different clients got server errors at once."""
    return attacks.outages(features_all(spark, tables_dir))


def client_history_features(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every valid request with the recent requests and errors of its client, written by landing date."""
    columns = ["file_id", "line_no", "batch_date", "ip", "event_time", "label", "requests_10m", "errors_10m", "seconds_since_previous"]
    rows = attacks.client_history(features_all(spark, tables_dir, keep=["file_id", "line_no"])).select(*columns)
    path = f"{root.rstrip('/') if root else work_dir(spark, 'client-history')}/client_history"
    store.write_batches(rows, path, dates=tables.access_logs(spark, tables_dir).select("batch_date"))
    return spark.read.parquet(path).withColumnRenamed("date", "batch_date").select(*columns)


def choose_detector_setting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each labelled date the stored setting with the best F1 on all earlier ones, and how it did that day.

    F1 values are compared as fractions of whole numbers, so equal ones tie
    exactly; ties go to the smallest setting_id.
    """
    rows, scores = setting_scores(spark, tables_dir)
    rows = rows.where("label in (0, 1)")
    attack = F.col("label") == 1

    def counts(setting, score) -> F.Column:
        found = F.coalesce(score > float(setting["threshold"]), F.lit(False))
        return F.struct(
            F.lit(int(setting["setting_id"])).cast("bigint").alias("setting_id"), F.count_if(found & attack).alias("tp"),
            F.count_if(found & ~attack).alias("fp"), F.count_if(~found & attack).alias("fn"))

    daily = materialize(
        rows.groupBy("batch_date").agg(F.array(*[counts(s, score) for s, score in scores]).alias("all")).select("batch_date", F.inline("all")),
        "setting-counts")
    earlier = Window.partitionBy("setting_id").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)
    whole = "decimal(19,0)"
    past = daily.select("*", *[F.sum(c).over(earlier).cast(whole).alias(f"past_{c}") for c in ("tp", "fp", "fn")]).where("past_tp is not null")
    hits, all_ = 2 * F.col("past_tp"), 2 * F.col("past_tp") + F.col("past_fp") + F.col("past_fn")
    choice = F.struct("setting_id", hits.cast(whole).alias("hits"), F.greatest(all_, F.lit(1)).cast(whole).alias("all"), "tp", "fp", "fn")
    best = F.reduce(
        F.slice("choices", 2, F.size("choices")), F.col("choices")[0],
        lambda a, b: F.when(b["hits"] * a["all"] > a["hits"] * b["all"], b).otherwise(a))
    chosen = past.groupBy("batch_date").agg(F.sort_array(F.collect_list(choice)).alias("choices")).select("batch_date", best.alias("best"))
    tp, fp, fn = (F.col(f"best.{c}") for c in ("tp", "fp", "fn"))
    return chosen.select(
        "batch_date", "best.setting_id", (F.col("best.hits").cast("double") / F.col("best.all").cast("double")).alias("past_f1"),
        tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), F.when(tp > 0, 2.0 * tp / (2 * tp + fp + fn)).otherwise(0.0).alias("f1"))


def block_list_backtest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """What block lists built from past detections would have stopped and lost on each date but the first.

    The lists that hold after the last date are written to ``block_list`` under ``root``.
    """
    prepare(spark)
    per_client = materialize(scored_all(spark, tables_dir).groupBy("batch_date", "ip").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("prediction") == 1).alias("flagged"),
        F.count_if(F.col("label") == 1).alias("attacks"), F.count_if(F.col("label") == 0).alias("normal")), "client-days")
    lists = materialize(attacks.block_lists(per_client, BLOCK_AFTER), "block-lists")
    path = f"{root.rstrip('/') if root else work_dir(spark, 'block-lists')}/block_list"
    lists.select(F.col("client").alias("ip"), "min_flagged", "flagged").write.mode("overwrite").parquet(path)

    dates = tables.access_logs(spark, tables_dir).select("batch_date").distinct()
    dates = materialize(dates.where(F.col("batch_date") > dates.agg(F.min("batch_date")).scalar()), "dates")
    grid = dates.select("batch_date", F.explode(F.array(*map(F.lit, BLOCK_AFTER))).alias("min_flagged"))
    # Clients are added up by the date they enter a list, so the grid meets a few rows for each date.
    entered = lists.groupBy(F.col("min_flagged").alias("of_list"), "listed_after").agg(F.count(F.lit(1)).alias("clients"))
    listed = grid.join(entered, (F.col("min_flagged") == F.col("of_list")) & (F.col("listed_after") < F.col("batch_date")), "left").groupBy(
        "batch_date", "min_flagged").agg(F.coalesce(F.sum("clients"), F.lit(0)).alias("listed"))
    stopped = per_client.join(lists.drop("flagged"), (F.col("ip") == F.col("client")) & (F.col("batch_date") > F.col("listed_after"))).groupBy(
        "batch_date", "min_flagged").agg(
        F.sum("requests").alias("blocked"), F.sum("attacks").alias("attacks_stopped"), F.sum("normal").alias("normal_blocked"))
    attacks_of = per_client.groupBy("batch_date").agg(F.sum("attacks").alias("attacks"))
    joined = listed.join(stopped, ["batch_date", "min_flagged"], "left").join(attacks_of, "batch_date", "left").na.fill(0)
    return joined.select(
        "batch_date", "min_flagged", "listed", "blocked", "attacks_stopped",
        (F.col("attacks") - F.col("attacks_stopped")).alias("attacks_missed"), "normal_blocked")
