"""Jobs that evaluate the score log in a data directory and generate alerts from it.

Rows whose score is missing or outside [0, 1] are excluded. A payment that was scored twice counts
twice, unless the job documents otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.cleaning.enrichment import add_industry, add_labels
from tillwatch.cleaning.rules import clean_rows
from tillwatch.evaluation import capacity, cards, metrics, queues
from tillwatch.functions.codes import fill_missing_category
from tillwatch.functions.scores import is_usable_score
from tillwatch.operators.joins import attach
from tillwatch.operators.ranking import first_per_group
from tillwatch.sources.csv_files import read_csv
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.outputs import output_folder, publish_csv, publish_table
from tillwatch.sources.scratch import with_scratch_cleanup

METRICS_CSV = "metrics_csv"
FLAGGED_CSV = "flagged_csv"

_HAS_TRANSACTION_TIME = "transaction_time IS NOT NULL"


def read_usable_scores(inputs: Inputs) -> DataFrame:
    """Read the score log, keeping rows whose score is in [0, 1]."""
    return inputs.scores().filter(is_usable_score("score"))


def read_labelled_scores(inputs: Inputs) -> DataFrame:
    """Read the valid scores and add each payment's fraud `label`."""
    return add_labels(read_usable_scores(inputs), inputs.reports())


def publish_metrics(scored: DataFrame, out_dir: str) -> DataFrame:
    """Write metrics for the default thresholds to a single CSV file and return its rows."""
    metrics_df = (
        metrics.compute_metrics_by_threshold(scored)
        .coalesce(1)
        .sortWithinPartitions("threshold")
    )
    csv_dir = publish_csv(metrics_df, f"{out_dir}/{METRICS_CSV}")
    return read_csv(
        scored.sparkSession, csv_dir, StructType.fromDDL(metrics.METRICS_SCHEMA)
    )


def threshold_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write recall, precision, workload and amount saved for the thresholds 0, 0.05, ..., 1."""
    return publish_metrics(
        read_labelled_scores(Inputs(spark, data_dir)), output_folder(spark, out_dir)
    )


def capacity_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest thresholds that fit the 'fixed' and 'scaled' review capacities."""
    capacities = {
        "fixed": capacity.fixed_capacity(),
        "scaled": capacity.scaled_capacity(),
    }
    return capacity.find_capacity_thresholds(
        read_usable_scores(Inputs(spark, data_dir)), capacities
    )


def flag_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every scored payment with its label and a flag for analyst review."""
    flagged = capacity.flag_alerts(
        read_labelled_scores(Inputs(spark, data_dir))
    ).selectExpr(
        "score_id",
        "event_id",
        "transaction_amount",
        "label",
        "score AS fraud_probability",
        "threshold",
        "predicted_class",
    )
    publish_csv(flagged, f"{output_folder(spark, out_dir)}/{FLAGGED_CSV}")
    return flagged


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean score with the observed fraud rate in ten bins."""
    return metrics.compute_calibration_bins(
        read_labelled_scores(Inputs(spark, data_dir))
    )


def score_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss of the scores, overall and per month."""
    return metrics.compute_log_loss_by_period(
        read_labelled_scores(Inputs(spark, data_dir))
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, workload and amount saved at every possible threshold."""
    return metrics.compute_metrics_by_score(
        read_labelled_scores(Inputs(spark, data_dir))
    )


def score_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ranking quality with ROC AUC and average precision."""
    return metrics.compute_ranking_metrics(
        read_labelled_scores(Inputs(spark, data_dir))
    )


def segment_alert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert precision, recall and saved and missed amounts per industry and entry mode.

    Each score's segment comes from the first ingested payment with the same `event_id`.
    """
    inputs = Inputs(spark, data_dir)
    payments = inputs.payments().filter("event_id IS NOT NULL")
    deduplicated = first_per_group(payments, ["event_id"], ["ingest_seq"])
    segment_codes = deduplicated.select("event_id", "mcc", "pos_entry_mode")
    scored = add_industry(
        attach(read_labelled_scores(inputs), segment_codes, ["event_id"]),
        inputs.industries(),
    )
    segment_cols = [
        fill_missing_category("mcc_industry"),
        fill_missing_category("pos_entry_mode"),
    ]
    return metrics.compute_metrics_by_segment(scored, segment_cols)


def monthly_review_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each month's highest-scoring payments for the fraud team, partitioned by month."""
    scored = (
        read_usable_scores(Inputs(spark, data_dir))
        .filter(_HAS_TRANSACTION_TIME)
        .filter("event_id IS NOT NULL")
    )
    path = f"{output_folder(spark, out_dir)}/review_queue"
    return publish_table(
        queues.build_review_queue(scored), path, partition_by=["month_end"]
    )


def expected_loss_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the amount saved when reviews are ranked by score and by expected loss."""
    scored = (
        read_labelled_scores(Inputs(spark, data_dir))
        .filter(_HAS_TRANSACTION_TIME)
        .filter("transaction_amount > 0")
    )
    return queues.compute_savings_by_ranking(scored)


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether each month's threshold keeps the next month's alerts within capacity."""
    return capacity.backtest_monthly_thresholds(
        read_labelled_scores(Inputs(spark, data_dir)).filter(_HAS_TRANSACTION_TIME)
    )


def approx_capacity_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score cutoff for each month's review capacity, without a threshold grid."""
    return capacity.estimate_monthly_cutoffs(
        read_usable_scores(Inputs(spark, data_dir)).filter(_HAS_TRANSACTION_TIME)
    )


@with_scratch_cleanup
def card_block_savings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the savings from blocking each card at its first true positive, and totals per outcome.

    Each clean payment counts once, however often it was scored or reported.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    labelled = add_labels(clean_rows(inputs.payments()), inputs.reports())
    outcomes = cards.compute_card_outcomes(labelled, inputs.scores())
    published_outcomes = publish_table(outcomes, f"{out_dir}/card_outcomes")
    publish_table(
        cards.aggregate_by_outcome(published_outcomes), f"{out_dir}/card_outcome_totals"
    )
    return published_outcomes
